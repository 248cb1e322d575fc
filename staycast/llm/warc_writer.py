"""Write web pages to WACZ archives (ZIP-packaged WARC files), deduplicating identical payloads."""

import hashlib
import json
import math
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when

from staycast.llm import warc_records
from staycast.llm.arrays import chunk_text_batches
from staycast.llm.files import create_atomically
from staycast.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    materialize,
    stored_result,
)
from staycast.sources import storage

PAGE_ID_HEADER = "Page-ID"
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 2_000_000
RECORD_OVERHEAD_BYTES = 500
GZIP_LEVEL = 3


@stored_result
def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32_000_000,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder; return ``archive`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id becomes a response record and the rest become revisit records.
    Each archive holds about ``archive_bytes`` before compression. A null URL becomes ``about:blank``, and ``date`` is
    the capture timestamp of all records. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input
    produces a folder with no archives.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, output_dir)
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{output_dir} is not empty")
    storage.make_folder(spark, folder)

    rows = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    rows = rows.selectExpr(
        "page_id", "url", "nvl(html, '') AS text", "unhex(sha2(text, 256)) AS content"
    )
    payloads = materialize(
        rows.groupBy("content").agg(
            F.max("page_id").alias("response_id"),
            count("*").alias("pages"),
            F.max(octet_length("text")).alias("size"),
        )
    )
    is_revisited = (col("pages") > 1) & (col("size") >= min_revisit_bytes)
    copies_stored = when(is_revisited, 1).otherwise(col("pages"))
    estimated_bytes = F.sum(
        copies_stored * col("size") + col("pages") * RECORD_OVERHEAD_BYTES
    )
    total_bytes, num_revisited = payloads.agg(
        estimated_bytes, count_if(is_revisited)
    ).first()
    num_archives = math.ceil((total_bytes or 1) / archive_bytes)

    responses = with_join_hint(
        payloads.filter(is_revisited).select("content", "response_id"), num_revisited
    )
    records = rows.join(responses, "content", "left").selectExpr(
        f"int(pmod(xxhash64(page_id), {num_archives})) AS archive",
        "page_id",
        "url",
        "nullif(response_id, page_id) AS refers_to",
        "unhex(sha1(text)) AS sha1",
        "octet_length(text) AS size",
        "if(response_id != page_id, '', text) AS text",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            row
            for chunk in chunk_text_batches(batches, CHUNK_BYTES)
            for row in chunk.to_pylist()
        )
        for archive_id, archive_pages in groupby(stream, lambda row: row["archive"]):
            location = f"{folder}/pages-{archive_id:06d}.wacz"
            yield pa.record_batch(
                {
                    "archive": [location],
                    "records": [_write_package(location, archive_pages, date)],
                }
            )

    sorted_records = records.repartitionById(
        num_archives, "archive"
    ).sortWithinPartitions("archive", "page_id")
    return sorted_records.mapInArrow(write_partition, "archive string, records long")


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _build_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    digest = f"sha1:{warc_records.base32(page['sha1'])}"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.escape_header_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        original_id = _record_id(page["refers_to"], digest)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return headers, (http + page["text"]).encode()


def _write_package(location: str, pages: Iterable[dict], date: str) -> int:
    """Write one WACZ file and return its record count.

    The WARC member is stored rather than deflated, and each record is a separate gzip member, to allow random access.
    """
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with create_atomically(location) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(
            zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True
        ) as member:
            for page in pages:
                headers, block = _build_record(page, date)
                data = zlib.compress(
                    warc_records.format_record(headers, block),
                    GZIP_LEVEL,
                    warc_records.GZIP,
                )
                byte_range = {
                    "filename": WARC_MEMBER.rpartition("/")[2],
                    "offset": size,
                    "length": len(data),
                }
                mime = "text/html" if page["refers_to"] is None else "warc/revisit"
                fields = {
                    "mime": mime,
                    "status": 200,
                    "digest": headers["WARC-Payload-Digest"],
                    **byte_range,
                }
                index_lines.append(
                    warc_records.format_index_line(
                        headers["WARC-Target-URI"], date, fields
                    )
                )
                size += member.write(data)
                checksum.update(data)
        index = "".join(f"{line}\n" for line in sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo(INDEX_MEMBER), index, zipfile.ZIP_DEFLATED)
        contents = [
            (WARC_MEMBER, size, checksum),
            (INDEX_MEMBER, len(index), hashlib.sha256(index)),
        ]
        resources = [
            {
                "name": path.rpartition("/")[2],
                "path": path,
                "bytes": length,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for path, length, digest in contents
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(
            zipfile.ZipInfo("datapackage.json"), json.dumps(manifest, indent=2)
        )
    return len(index_lines)
