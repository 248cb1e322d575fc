"""Write and read a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are tokenized and packed into fixed-length sequences. A seeded permutation assigns each sequence a *slot*, and
shard k holds the slots starting at ``k * shard_sequences`` as little-endian ids with no header. A reader can resume
from any slot by computing its offset. The output directory contains:

- ``shards/shard-000000.bin`` and so on, each written atomically;
- ``index``: a Parquet table with each slot's location, checksum and documents;
- ``layout.json``: the ``ShardLayout``, written first;
- ``manifest.json``: the same content, written last to mark completion.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from staycast.llm.arrays import lengths_to_offsets, chunk_text_batches
from staycast.llm.byte_pairs import BytePairTokenizer
from staycast.llm.feistel import permute
from staycast.llm.files import create_atomically, open_random_access
from staycast.llm.tables import with_join_hint, materialize, select_document_texts
from staycast.operators.ordering import OrderedGroups
from staycast.sources import storage
from staycast.sources.workspace import Workspace

CHUNK_BYTES = 3_000_000
PACK_BYTES = 8_000_000
SEQUENCES_PER_READ = 1024

_PACKED_SCHEMA = "pack long, place long, n_tokens long, documents array<struct<doc_id: long, start: long>>, crc32 long, data binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. ``content_digest`` fingerprints the corpus and tokenizer."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    seed: int
    content_digest: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.shard_sequences)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_token_shards(
    docs: DataFrame,
    rank_file: str,
    output_dir: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 0,
    passes: int = 3,
) -> DataFrame:
    """Write the shards and return their index: ``slot``, ``sequence_no``, ``shard``, ``byte_offset``, ``n_tokens``,
    ``crc32``, and the ``documents`` that start in the sequence, each with its starting token offset.

    Read in ``sequence_no`` order, the sequences contain every document in full, followed by the end-of-text token. A
    null or empty text yields only that token. One sequence per few megabytes of text is padded with end-of-text tokens
    beyond its ``n_tokens``. The output depends only on the documents and settings, not on input partitioning. A rerun
    writes only missing shards, and raises if the directory holds different content. Shards are written in ``passes``
    batches to reduce peak shuffle disk usage. Null or duplicate ids are handled by ``deduplicate_by_id``. Empty input
    produces a manifest with no shards.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("Lengths and counts must be positive")
    spark = docs.sparkSession
    tokenizer = BytePairTokenizer.load(rank_file)
    workspace = Workspace(spark, storage.qualify_path(spark, output_dir))
    with storage.scratch_scope(spark):
        packed = materialize(
            _pack_sequences(select_document_texts(docs), tokenizer, sequence_length)
        )
        num_sequences, digest = packed.agg(
            count("*"), bit_xor(xxhash64("pack", "place", "crc32"))
        ).first()
        settings = (
            sequence_length,
            shard_sequences,
            tokenizer.dtype,
            tokenizer.end_of_text,
            seed,
        )
        layout = ShardLayout(num_sequences, *settings, digest or 0)
        if workspace.has_document("layout.json") and workspace.read_document(
            "layout.json"
        ) != asdict(layout):
            raise FileExistsError(
                f"{output_dir} holds the shards of another corpus or of other settings"
            )
        workspace.write_document("layout.json", asdict(layout))

        slotted = _assign_slots(packed, layout)
        existing_files = set(storage.list_names(spark, workspace.path("shards")))
        missing_shards = [
            shard
            for shard in range(layout.shards)
            if shard_name(shard) not in existing_files
        ]
        for shards in filter(len, np.array_split(missing_shards, passes)):
            _write_shards(slotted, shards.tolist(), workspace.path("shards"))
        columns = [
            "slot",
            "sequence_no",
            "shard",
            "byte_offset",
            "n_tokens",
            "crc32",
            "documents",
        ]
        index = workspace.write_table("index", slotted.select(columns))
    workspace.write_document("manifest.json", asdict(layout))
    return index


def read_token_shards(
    spark: SparkSession, shard_dir: str, start_slot: int = 0
) -> DataFrame:
    """Read sequences from ``start_slot`` onward as ``slot`` and binary ``data``, without reading earlier slots."""
    root = storage.qualify_path(spark, shard_dir)
    layout = ShardLayout(**storage.read_document(spark, f"{root}/manifest.json"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            first_slot = shard * layout.shard_sequences
            stop_slot = min(first_slot + layout.shard_sequences, layout.sequences)
            with open_random_access(f"{root}/shards/{shard_name(shard)}") as file:
                for slot in range(
                    max(first_slot, start_slot), stop_slot, SEQUENCES_PER_READ
                ):
                    slots = np.arange(slot, min(slot + SEQUENCES_PER_READ, stop_slot))
                    data = pa.py_buffer(
                        file.read_at(
                            len(slots) * layout.stride,
                            (slot - first_slot) * layout.stride,
                        )
                    )
                    sequences = pa.Array.from_buffers(
                        pa.binary(layout.stride), len(slots), [None, data]
                    )
                    yield pa.record_batch(
                        {"slot": slots, "data": sequences.cast(pa.binary())}
                    )

    shards = spark.range(max(start_slot, 0) // layout.shard_sequences, layout.shards)
    return shards.mapInArrow(read_partition, "slot long, data binary")


def _pack_sequences(
    texts: DataFrame, tokenizer: BytePairTokenizer, length: int
) -> DataFrame:
    """Hash-partition documents by id into packs, then split each pack's tokens into fixed-length sequences."""
    num_packs = math.ceil(
        (texts.agg(F.sum(octet_length("text") + 32)).first()[0] or 1) / PACK_BYTES
    )
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def tokenize_and_pack(docs: pa.Table) -> pa.Table:
        docs, encoder = docs.sort_by("doc_id"), BytePairTokenizer(
            **tokenizer_broadcast.value
        )
        encoded = [
            encoder.encode(chunk["text"])
            for chunk in chunk_text_batches(docs.to_batches(), CHUNK_BYTES)
        ]
        tokens = np.concatenate([ids for ids, _ in encoded])
        doc_starts = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in encoded])
        )[:-1]
        sequences = np.pad(
            tokens, (0, -len(tokens) % length), constant_values=encoder.end_of_text
        ).reshape(-1, length)
        bounds = np.arange(len(sequences) + 1) * length
        doc_entries = pa.StructArray.from_arrays(
            [docs["doc_id"].to_numpy(), doc_starts % length], ["doc_id", "start"]
        )
        columns = {
            "pack": pa.repeat(docs["pack"][0], len(sequences)),
            "place": np.arange(len(sequences)),
            "n_tokens": np.diff(np.minimum(bounds, len(tokens))),
            "documents": pa.ListArray.from_arrays(
                np.searchsorted(doc_starts, bounds), doc_entries
            ),
            "crc32": [zlib.crc32(sequence) for sequence in sequences],
            "data": [sequence.tobytes() for sequence in sequences],
        }
        return pa.table(columns)

    bucketed = texts.withColumn("pack", pmod(xxhash64("doc_id"), lit(num_packs)))
    return bucketed.groupBy("pack").applyInArrow(tokenize_and_pack, _PACKED_SCHEMA)


def _assign_slots(packed: DataFrame, layout: ShardLayout) -> DataFrame:
    @arrow_udf("long")
    def compute_slot(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_numbers.to_numpy(), layout.sequences, layout.seed)
        )

    pack_offsets = OrderedGroups(
        packed.groupBy("pack").count(), [], ["pack"]
    ).with_earlier(sums={"first": "count"})
    return (
        packed.join(with_join_hint(pack_offsets), "pack")
        .withColumn("sequence_no", col("first") + col("place"))
        .withColumn("slot", compute_slot("sequence_no"))
        .withColumn("shard", expr(f"int(slot div {layout.shard_sequences})"))
        .withColumn("byte_offset", col("slot") % layout.shard_sequences * layout.stride)
    )


def _write_shards(placed: DataFrame, shards: list[int], folder: str) -> None:
    """Stream rows to shard files. Slots are dense, so each shard is an exact range partition and needs no sampling."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["data"], strict=True)
        )
        for shard, sequences in groupby(rows, lambda row: row[0]):
            with create_atomically(f"{folder}/{shard_name(shard)}") as file:
                for _, data in sequences:
                    file.write(data.as_buffer())
            yield pa.record_batch({"shard": [shard]})

    shard_rows = placed.filter(f"shard IN ({', '.join(map(str, shards))})").select(
        "shard", "slot", "data"
    )
    sorted_rows = shard_rows.repartitionById(
        shards[-1] - shards[0] + 1, "shard"
    ).sortWithinPartitions("slot")
    materialize(sorted_rows.mapInArrow(write_partition, "shard long"))
