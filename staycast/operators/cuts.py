"""Find split boundaries at given positions in a DataFrame's sort order, without a global sort.

A sample brackets each position between a lower and an upper key (Floyd and Rivest, "Expected Time Bounds for
Selection", 1975). A single scan of the key columns then counts the rows outside the brackets, so only the few
distinct keys inside them need to be sorted.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from staycast.functions.fragments import nan_as_null, number_literal
from staycast.operators.ordering import MAX_SAMPLED_KEYS, OrderedGroups

Key = Sequence[int | float | None]

# Half-width of a bracket, in standard deviations of the sample rank.
_BRACKET_DEVIATIONS = 5


class SplitBoundary(NamedTuple):
    """SQL predicates that match exactly the rows ``before`` a position and the rows from that position ``onward``."""

    before: str
    onward: str


AT_START = SplitBoundary("false", "true")
AT_END = SplitBoundary("true", "false")


def find_split_boundaries(
    df: DataFrame, columns: Sequence[str], row_count: int, positions: Sequence[int]
) -> list[SplitBoundary] | None:
    """Return the split boundary at each position.

    The ``row_count`` rows are ordered by the numeric ``columns``, ascending, with null and NaN last. Returns None if a
    position falls between two rows that tie on all these columns, or in the rare case that a sampled bracket misses it.
    """
    sort_exprs = [nan_as_null(name, df.schema[name].dataType) for name in columns]
    interior_positions = sorted(
        {position for position in positions if 0 < position < row_count}
    )
    keys_df = df.selectExpr(
        *(f"{expr} AS key_{i}" for i, expr in enumerate(sort_exprs))
    )
    keys_by_position = (
        _find_keys_at_positions(keys_df, row_count, interior_positions)
        if interior_positions
        else {}
    )
    if len(keys_by_position) < len(interior_positions):
        return None
    boundaries = {row_count: AT_END, 0: AT_START} | {
        position: _build_boundary(sort_exprs, key)
        for position, key in keys_by_position.items()
    }
    return [boundaries[position] for position in positions]


def _find_keys_at_positions(
    keys_df: DataFrame, row_count: int, positions: Sequence[int]
) -> dict[int, Key]:
    fraction = min(1.0, min(4 * row_count ** (2 / 3), MAX_SAMPLED_KEYS) / row_count)
    sample = (
        keys_df.sample(fraction, seed=0)
        .toArrow()
        .sort_by([(name, "ascending") for name in keys_df.columns])
    )
    margin = math.ceil(_BRACKET_DEVIATIONS * math.sqrt(sample.num_rows) / 2)
    ranks = [position * sample.num_rows // row_count for position in positions]
    opened_sql = _bucket_index_sql(sample, [rank - margin for rank in ranks])
    closed_sql = _bucket_index_sql(sample, [rank + margin for rank in ranks])

    counts = (
        keys_df.selectExpr(
            "*", "0 AS whole", f"{opened_sql} AS opened", f"{closed_sql} AS closed"
        )
        .withColumns(
            {
                name: F.expr(f"IF(opened > closed, {name}, NULL)")
                for name in keys_df.columns
            }
        )
        .groupBy("whole", "opened", "closed", *keys_df.columns)
        .count()
    )
    nulls_last_order = [
        sort_col for name in keys_df.columns for sort_col in (isnull(name), col(name))
    ]
    estimated_bracket_rows = math.ceil(2 * margin * len(positions) / fraction)
    key_offsets = (
        OrderedGroups(
            counts,
            ["whole"],
            ["opened", "closed", *nulls_last_order],
            most_rows=estimated_bracket_rows,
        )
        .with_earlier(sums={"start": "count"})
        .filter("opened > closed")
        .filter(col("start").isin(*positions))
    )
    return {
        start: key
        for start, *key in key_offsets.select("start", *keys_df.columns).collect()
    }


def _bucket_index_sql(sample: pa.Table, ranks: Sequence[int]) -> str:
    """Build SQL that counts the sampled keys at ``ranks`` that sort at or before a row. Ranks may be out of range."""

    def at_or_after_sql(rank: int) -> str:
        if not 0 <= rank < sample.num_rows:
            return str(rank < 0)
        return "NOT " + _sorts_before_sql(
            sample.column_names, [column[rank].as_py() for column in sample.columns]
        )

    return " + ".join(f"int({at_or_after_sql(rank)})" for rank in ranks)


def _build_boundary(sort_exprs: Sequence[str], key: Key) -> SplitBoundary:
    """Build the predicates for both sides of ``key``.

    Each includes a standalone bound on the first column, so that predicate pushdown can skip Parquet row groups.
    """
    before = _sorts_before_sql(sort_exprs, key)
    if key[0] is None:
        return SplitBoundary(before, f"(NOT {before})")
    first_expr = sort_exprs[0]
    bound = _sql_literal(key[0])
    # With NOT instead of IS FALSE, the optimizer would merge the bound into the predicate that cannot be pushed down.
    return SplitBoundary(
        f"({first_expr} <= {bound} AND {before})",
        f"(({first_expr} IS NULL OR {first_expr} >= {bound}) AND {before} IS FALSE)",
    )


def _sorts_before_sql(sort_exprs: Sequence[str], key: Key) -> str:
    condition = "false"
    for expr, bound in reversed(list(zip(sort_exprs, key, strict=True))):
        if bound is None:
            condition = f"({expr} IS NOT NULL OR {condition})"
        else:
            literal = _sql_literal(bound)
            condition = f"({expr} IS NOT NULL AND ({expr} < {literal} OR {expr} = {literal} AND {condition}))"
    return condition


def _sql_literal(number: float) -> str:
    return number_literal(number) if isinstance(number, float) else f"{number}L"
