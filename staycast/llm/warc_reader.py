"""Read WARC records from ZIP archives (WACZ) by byte range, without extracting the archives.

``read_index`` reads only each archive's ZIP directory and indexes. Filter its rows to select records, then pass them
to ``read_records``, which parallelizes even a single archive across many tasks.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    from_json,
    regexp_extract,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.llm import warc_records, zip_directory
from staycast.llm.files import open_random_access
from staycast.llm.tables import materialize
from staycast.llm.zip_directory import ArchiveError

RANGE_BYTES = 4_000_000
BATCH_ROWS = 200

_INDEX_LINES_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("member_starts", pa.map_(pa.string(), pa.int64())),
        ("lines", pa.string()),
        ("problem", pa.string()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("problem", pa.string()),
    ]
)


def read_index(
    spark: SparkSession, location: str, name_pattern: str = "*.wacz"
) -> DataFrame:
    """Return one row per indexed record under ``location``: ``archive``, ``url``, ``mime``, ``position``, ``length``.

    ``position`` is the byte offset from the start of the archive. Failures are kept as rows with ``problem`` set: a
    corrupt archive, a missing index, a malformed line, or a record whose ZIP member is missing or deflated.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_pattern, recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _read_index_chunks(archive):
                yield pa.RecordBatch.from_pylist(
                    [{"archive": archive, **row}], _INDEX_LINES_SCHEMA
                )

    entry_schema = (
        "url string, mime string, filename string, offset string, length string"
    )
    is_blank_or_comment = "line = '' OR startswith(line, '!') AND entry.offset IS NULL"
    error_sql = "if(position >= 0 AND length > 0, NULL, nvl(problem, 'no stored record for ' || line))"
    return (
        reader.load(location)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_INDEX_LINES_SCHEMA))
        .withColumn("line", explode_outer(split("lines", "\n")))
        .withColumn(
            "entry",
            from_json(regexp_extract("line", r"^\S+ \S+ (.*)", 1), entry_schema),
        )
        .where(f"line IS NULL OR NOT ({is_blank_or_comment})")
        .withColumn(
            "position",
            expr(
                "try_add(member_starts[entry.filename], try_cast(entry.offset AS long))"
            ),
        )
        .withColumn("length", expr("try_cast(entry.length AS long)"))
        .withColumn("problem", expr(error_sql))
        .select("archive", "entry.url", "entry.mime", "position", "length", "problem")
    )


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the WARC record for each row returned by ``read_index``.

    Columns are ``archive``, ``position``, ``headers`` (a map with lowercase keys), ``payload`` (without HTTP
    headers), ``payload_bytes``, ``payload_digest`` (base32 SHA-1 of the bytes read) and ``problem``, which is null for
    a valid record. Revisit records have an empty payload; see ``resolve_revisits``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with open_random_access(archive) as file:
                records = (
                    _read_record(file, entry, with_payload) for entry in archive_entries
                )
                while rows := list(islice(records, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    # Index rows are tiny compared with their records, so set the partition count to stop AQE from coalescing by size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("archive", "position", "length", "problem")
        .repartition(num_partitions, "archive", expr(f"position div {RANGE_BYTES}"))
        .sortWithinPartitions("archive", "position")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload columns and ``original_headers`` from the record it refers to.

    A revisit whose original is missing from ``records`` gets nulls and a ``problem``. Any record whose payload does not
    match the SHA-1 digest declared in its header also gets a ``problem``, but keeps its values.
    """
    records = materialize(records)
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = expr("headers['warc-type'] <=> 'revisit'")
    originals = records.where(~is_revisit).selectExpr(
        "headers['warc-record-id'] AS original",
        "headers AS original_headers",
        *payload_columns,
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_columns)
        .withColumn("original", col("headers")["warc-refers-to"])
    )
    referenced_originals = materialize(
        originals.join(
            revisits.select("original").distinct(), "original"
        ).dropDuplicates(["original"])
    )
    resolved = revisits.join(
        referenced_originals.hint("merge"), "original", "left"
    ).drop("original")
    error_sql = """CASE WHEN problem IS NOT NULL THEN problem
        WHEN payload_digest IS NULL THEN 'the revisited record is absent'
        WHEN headers['warc-payload-digest'] RLIKE '^sha1:[A-Z2-7]{32}$'
             AND headers['warc-payload-digest'] != 'sha1:' || payload_digest THEN 'the payload has another digest'
        END"""
    all_records = records.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return all_records.withColumn("problem", expr(error_sql))


def _read_index_chunks(archive: str) -> Iterator[dict]:
    """Yield an archive's index lines in bounded chunks, each with the offsets of its stored (non-deflated) WARCs."""
    try:
        with open_random_access(archive) as file:
            members = list(zip_directory.iter_members(file))
            stored_members = (
                member for member in members if member.method == zip_directory.STORED
            )
            member_starts = {
                m.name.removeprefix("archive/"): m.start
                for m in stored_members
                if m.name.startswith("archive/")
            }
            indexes = [
                m
                for m in members
                if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes:
                raise ArchiveError("the package has no index")
            for index in indexes:
                chunks, remainder = zip_directory.iter_member_chunks(file, index), b""
                for chunk in _gunzip(chunks) if index.name.endswith(".gz") else chunks:
                    lines, _, remainder = (remainder + chunk).rpartition(b"\n")
                    yield {
                        "member_starts": member_starts,
                        "lines": lines.decode(errors="replace"),
                    }
                yield {
                    "member_starts": member_starts,
                    "lines": remainder.decode(errors="replace"),
                }
    except (ArchiveError, zlib.error) as error:
        yield {"problem": str(error)}


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(warc_records.GZIP)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ArchiveError("the index is cut off")


def _read_record(file: pa.NativeFile, entry: dict, with_payload: bool) -> dict:
    if entry["problem"]:
        return entry
    try:
        if entry["position"] + entry["length"] > file.size():
            raise ArchiveError("the range lies outside the package")
        headers, payload = warc_records.parse_record(
            file.read_at(entry["length"], entry["position"])
        )
    except ArchiveError as error:
        return entry | {"problem": str(error)}
    payload_metadata = {
        "payload_bytes": len(payload),
        "payload_digest": warc_records.payload_digest(payload),
    }
    return (
        entry
        | payload_metadata
        | {"headers": headers, "payload": payload if with_payload else None}
    )
