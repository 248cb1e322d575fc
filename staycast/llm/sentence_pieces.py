"""SentencePiece encoding with seeded BPE-dropout, and decoding. Neither requires a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from staycast.llm.arrays import mix64, chunk_text_batches
from staycast.llm.piece_merges import PieceVocabulary
from staycast.llm.tables import deduplicate_by_id

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 250_000


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, id, position and piece.
    The result is therefore deterministic across clusters and retries, while duplicate texts and per-epoch seeds get
    different segmentations. Without dropout the ids match the SentencePiece library, except that a literal U+2581 is
    encoded as bytes so that it round-trips. Empty text produces an empty list and null text produces null. Texts are
    not truncated, null and duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("Dropout is a probability")
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(PieceVocabulary.load(model_file))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(**vocabulary_broadcast.value)
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            texts = batch["text"].fill_null("")
            pieces = vocabulary.encode(
                texts.to_pylist(), mix64(batch["doc_id"].to_numpy(), seed), dropout
            )
            is_lossless = pc.equal(vocabulary.decode(pieces), texts.cast(pa.binary()))
            pieces = pa.ListArray.from_arrays(
                pieces.offsets, pieces.values, mask=batch["text"].is_null()
            )
            columns = [batch["doc_id"], pieces, pieces.value_lengths(), is_lossless]
            yield pa.record_batch(
                columns, ["doc_id", "piece_ids", "n_pieces", "lossless"]
            )

    deduplicated = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    return deduplicated.mapInArrow(
        encode_batches,
        "doc_id long, piece_ids array<int>, n_pieces int, lossless boolean",
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column of every row.

    A null list decodes to null. Control pieces, null ids and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    vocabulary_broadcast = encoded.sparkSession.sparkContext.broadcast(
        vars(PieceVocabulary.load(model_file))
    )

    @arrow_udf("binary")
    def decode(pieces: pa.Array) -> pa.Array:
        return PieceVocabulary(**vocabulary_broadcast.value).decode(pieces)

    return encoded.withColumn(
        "text", make_valid_utf8(decode("piece_ids").cast("string"))
    )
