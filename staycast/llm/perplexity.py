"""Quality filtering by perplexity under a Kneser-Ney model trained on trusted text, with per-language thresholds.

The model is never broadcast or collected, so it can be of any size. Documents are partitioned into single-language
blocks. Each block's distinct n-grams are joined with the count tables, and the block is scored with the resulting log
probabilities. An n-gram is therefore shuffled once per block rather than once per occurrence, however frequent it is.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    from_json,
    log,
    octet_length,
    pmod,
    to_json,
    when,
    xxhash64,
)

from staycast.llm.arrays import chunk_text_batches
from staycast.llm.kneser_ney import MAX_ORDER, KneserNey, extract_ngrams
from staycast.llm.tables import (
    with_join_hint,
    materialize,
    stored_result,
    select_document_texts,
)
from staycast.operators.keys import lookup, union_all

CHUNK_BYTES = 2_000_000
BLOCK_BYTES = 16_000_000

# Log perplexities are rounded up to this many decimal places before thresholding; equal values are ties.
THRESHOLD_DECIMALS = 4


def train_language_model(trusted: DataFrame, order: int = 5) -> KneserNey:
    """Train one model per ``lang`` on all trusted documents. A null ``lang`` is treated as a separate language."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")

    def count_ngrams(block: pa.Table) -> pa.Table:
        chunks = chunk_text_batches(block.to_batches(), CHUNK_BYTES)
        chunk_counts = (
            pa.Table.from_struct_array(
                pc.value_counts(extract_ngrams(chunk["text"], order)[0])
            )
            for chunk in chunks
        )
        totals = (
            pa.concat_tables(chunk_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        language = pa.repeat(block["lang"][0], len(totals))
        return pa.table(
            {"lang": language, "gram": totals["values"], "count": totals["counts_sum"]}
        )

    blocks = _assign_blocks(trusted).where("text != ''").groupBy("lang", "block")
    counts = blocks.applyInArrow(count_ngrams, "lang string, gram long, count long")
    return KneserNey.from_counts(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")), order
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNey, num_passes: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes`` and the per-byte ``perplexity`` of each document's full text.

    Null or empty text has a null perplexity. Languages missing from the model use a uniform distribution over bytes.
    The corpus is scored in ``num_passes`` parts, which reduces peak shuffle disk usage without changing the result.
    """
    blocks = _assign_blocks(docs)
    parts = [
        _score_blocks(blocks.where(col("block") % num_passes == part), model)
        for part in range(num_passes)
    ]
    perplexity = when(col("n_bytes") > 0, exp(-col("log_p") / (col("n_bytes") + 1)))
    return union_all(parts).select(
        "doc_id",
        _decode_language_key("lang").alias("lang"),
        "n_bytes",
        perplexity.alias("perplexity"),
    )


@stored_result
def classify_quality(
    docs: DataFrame, trusted: DataFrame, order: int = 5, keep_quantile: float = 0.9
) -> DataFrame:
    """Score documents with a model trained on ``trusted`` and flag those to keep.

    Returns the ``compute_perplexities`` columns plus the language's ``threshold`` and a boolean ``keep``. The threshold
    is the ``keep_quantile`` of the perplexities of all documents in the language, and is inclusive. Documents in a
    language with no trusted text are all kept. Null or empty texts are never kept. Null and duplicate ids are handled
    by ``deduplicate_by_id``, and empty input returns no rows.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("The quantile must lie above 0 and be 1 at most")
    scored = compute_perplexities(docs, train_language_model(trusted, order))
    scored = scored.withColumns(
        {
            "key": _encode_language_key("lang"),
            "level": ceil(log("perplexity") * 10**THRESHOLD_DECIMALS),
        }
    )

    # The number of distinct levels is bounded, so these windows run over a histogram rather than over all documents.
    language_window = Window.partitionBy("key")
    cumulative_share = F.sum("count").over(language_window.orderBy("level")) / F.sum(
        "count"
    ).over(language_window)
    histogram = (
        scored.where("level IS NOT NULL")
        .groupBy("key", "level")
        .count()
        .withColumn("share", cumulative_share)
    )
    thresholds = (
        histogram.where(col("share") >= keep_quantile)
        .groupBy("key")
        .agg(F.min("level").alias("limit"))
    )
    return scored.join(with_join_hint(thresholds), "key", "left").selectExpr(
        "doc_id",
        "lang",
        "n_bytes",
        "perplexity",
        f"exp(limit / {10**THRESHOLD_DECIMALS}) AS threshold",
        "coalesce(level <= limit, false) AS keep",
    )


def _encode_language_key(language_col: str) -> Column:
    """Encode a language column as a non-null join key."""
    return to_json(array(language_col))


def _decode_language_key(key: str) -> Column:
    return from_json(key, "array<string>")[0]


def _assign_blocks(docs: DataFrame) -> DataFrame:
    """Encode ``lang`` as a join key and assign each document to a ``block`` of roughly ``BLOCK_BYTES``."""
    texts = select_document_texts(docs, "lang").withColumn(
        "lang", _encode_language_key("lang")
    )
    block_counts = texts.groupBy("lang").agg(
        ceil(F.sum(octet_length("text") + 32) / BLOCK_BYTES).alias("blocks")
    )
    assigned = texts.join(with_join_hint(block_counts), "lang").withColumn(
        "block", pmod(xxhash64("doc_id"), "blocks")
    )
    return assigned.drop("blocks")


def _score_blocks(blocks: DataFrame, model: KneserNey) -> DataFrame:
    order = model.order

    def extract_distinct_ngrams(block: pa.Table) -> pa.Table:
        chunks = chunk_text_batches(block.to_batches(), CHUNK_BYTES)
        ngrams = np.sort(
            pd.unique(
                np.concatenate(
                    [
                        pd.unique(extract_ngrams(chunk["text"], order)[0])
                        for chunk in chunks
                    ]
                )
            )
        )
        return pa.table(
            {
                **{
                    name: pa.repeat(block[name][0], len(ngrams))
                    for name in ("lang", "block")
                },
                "gram": ngrams,
            }
        )

    def score_block(block: pa.Table, log_probs: pa.Table) -> pa.Table:
        ngram_index = pd.Index(log_probs["gram"].to_numpy())
        log_p = log_probs["log_p"].to_numpy()
        doc_log_probs = []
        for chunk in chunk_text_batches(block.to_batches(), CHUNK_BYTES):
            ngrams, offsets = extract_ngrams(chunk["text"], order)
            doc_log_probs.append(
                np.add.reduceat(log_p[ngram_index.get_indexer(ngrams)], offsets[:-1])
            )
        doc_sizes = block.select(["doc_id", "lang"]).append_column(
            "n_bytes", pc.binary_length(block["text"]).cast("int64")
        )
        return doc_sizes.append_column("log_p", [np.concatenate(doc_log_probs)])

    grouped = blocks.groupBy("lang", "block")
    block_ngrams = materialize(
        grouped.applyInArrow(
            extract_distinct_ngrams, "lang string, block long, gram long"
        )
    )
    ngram_log_probs = lookup(
        block_ngrams,
        model.log_probabilities(block_ngrams.select("lang", "gram").distinct()),
        ["lang", "gram"],
    )
    cogrouped = grouped.cogroup(ngram_log_probs.groupBy("lang", "block"))
    return materialize(
        cogrouped.applyInArrow(
            score_block, "doc_id long, lang string, n_bytes long, log_p double"
        )
    )
