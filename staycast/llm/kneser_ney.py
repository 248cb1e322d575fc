"""A per-language interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored in count tables.

The model operates on UTF-8 bytes, so it needs no vocabulary and also detects noise within words. Each n-gram is packed
into a long, with the last symbol in the lowest byte. A context has at most 256 successors and an n-gram at most 256
extensions, so every group stays small regardless of n-gram frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.tables import with_join_hint, materialize
from staycast.operators.keys import union_all

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"
SYMBOLS, MAX_ORDER = 255, 7

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each byte and end marker of the texts, and the per-text offsets."""
    padding = START * (order - 1)
    text_bytes = texts.cast(pa.binary())
    data = np.frombuffer(
        padding + (END + padding).join(text_bytes.to_pylist()) + END, np.uint8
    )
    ngrams = np.zeros(len(data) - order + 1, np.int64)
    for shift in range(order):
        ngrams <<= 8
        ngrams |= data[shift : shift + len(ngrams)]
    return ngrams[data[order - 1 :] != START[0]], lengths_to_offsets(
        pc.binary_length(text_bytes).to_numpy() + 1
    )


@dataclass(frozen=True)
class KneserNey:
    """A fitted model whose ``table`` has one row per ``lang``, n-gram order ``n`` and observed ``context``.

    ``shares`` maps each symbol observed after the context to its discounted probability. ``backoff`` is the remaining
    probability mass, which weights the lower-order model.
    """

    order: int
    table: DataFrame

    @classmethod
    def from_counts(cls, counts: DataFrame, order: int) -> "KneserNey":
        """Fit the model from the ``count`` of each ``gram`` per ``lang``. Lower orders use continuation counts."""
        highest_order = materialize(
            counts.select("lang", lit(order).alias("n"), "gram", "count")
        )
        continuations = (
            _explode_suffixes(highest_order.select("lang", "gram"), order)
            .filter("n > 1")
            .groupBy(
                "lang",
                expr("n - 1 AS shorter"),
                expr("suffix & ((1L << 8 * (n - 1)) - 1) AS ending"),
            )
            .agg(count_distinct("suffix").alias("count"))
            .toDF(*highest_order.columns)
        )
        ngrams = materialize(union_all([highest_order, continuations]))
        discounts = ngrams.groupBy("lang", "n").agg(
            _estimate_discounts().alias("discounts")
        )
        context_total = F.sum("count").over(Window.partitionBy("lang", "n", "context"))
        table = (
            ngrams.join(with_join_hint(discounts), ["lang", "n"])
            .selectExpr(
                "*",
                "gram >> 8 AS context",
                "discounts[int(least(count, 3)) - 1] AS discount",
            )
            .withColumns(
                {
                    "share": expr("count - discount") / context_total,
                    "total": context_total,
                }
            )
            .groupBy("lang", "n", "context")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(gram & 255, share))) AS shares"
                ),
                expr(
                    "aggregate(sort_array(collect_list(discount)), 0D, (a, b) -> a + b) / max(total) AS backoff"
                ),
            )
        )
        return cls(order, materialize(table))

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add ``log_p``, the log probability of the last symbol given its context, to distinct (``lang``, ``gram``) rows."""
        interpolated = f"aggregate(steps, 1D / {SYMBOLS}, (shorter, step) -> step.share + step.backoff * shorter)"
        return (
            _explode_suffixes(ngrams, self.order)
            .withColumn("context", shiftright("suffix", 8))
            .join(self.table, ["lang", "n", "context"], "left")
            .selectExpr(
                "lang",
                "gram",
                "n",
                "nvl(shares[gram & 255], 0D) AS share",
                "nvl(backoff, 1D) AS backoff",
            )
            .groupBy("lang", "gram")
            .agg(
                sort_array(collect_list(struct("n", "share", "backoff"))).alias("steps")
            )
            .selectExpr("lang", "gram", f"ln({interpolated}) AS log_p")
        )


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn("n", explode(lit(list(range(1, order + 1)))))
    return exploded.withColumn("suffix", expr("gram & ((1L << 8 * n) - 1)"))


def _estimate_discounts() -> Column:
    """Estimate the three discounts from the numbers of n-grams that occur one to four times."""
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = array(
        *(
            k - (k + 1) * ratio * try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in (1, 2, 3)
        )
    )
    is_valid = (least(*count_of_counts.values()) > 0) & (array_min(estimates) > 0)
    return when(is_valid, estimates).otherwise(lit(list(FALLBACK_DISCOUNTS)))
