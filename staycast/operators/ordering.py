"""Row numbers and running aggregates without sending a whole table or group through a single task.

A window function sorts each window partition in one task. Here the sort key is first split into ranges of roughly
equal size, using a bounded sample. Windows then run within each range, and the aggregates of preceding ranges are
joined in from a table with one or two rows per range. The sample only balances the load: results do not depend on it.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType

from staycast.functions.fragments import typed_array, is_floating, nan_as_null, quoted
from staycast.sources.storage import materialize, materialize_and_count

MIN_RANGE_ROWS_SETTING = "spark.staycast.minRowsPerRange"
DEFAULT_MIN_RANGE_ROWS = 50_000
TARGET_RANGE_ROWS = 1_000_000
MAX_RANGES = 50_000
MAX_SAMPLED_KEYS = 1_000_000
SAMPLED_KEYS_PER_RANGE = 200

# Scale factor for floating-point values in a sort hint. Multiplying by a power of two loses no precision.
_SORT_HINT_STEPS = 64
# Larger values may not be exactly representable as doubles, so they are clamped to the ends of the sort hint.
_MAX_SORT_HINT_DIGIT = 2**50
# The low 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_IDS_PER_TASK = 2**33

_RANGE_COLUMN = "_range"
_SORT_KEY_COLUMN = "_sort_key"
_SORT_HINT_COLUMN = "_sort_hint"
_IDENTITY_COLUMN = "_identity"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _nested_literal(json_text: str, data_type: str) -> Column:
    """Build a nested-type literal from JSON. The optimizer parses it only once."""
    return from_json(lit(json_text), data_type, _LOSSLESS_JSON_OPTIONS)


def _choose_range_count(spark: SparkSession, row_count: int) -> int:
    """Choose enough ranges to use every core and keep each sort small, subject to a minimum range size."""
    min_rows = int(spark.conf.get(MIN_RANGE_ROWS_SETTING, str(DEFAULT_MIN_RANGE_ROWS)))
    target_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / TARGET_RANGE_ROWS)
    )
    return max(1, min(target_count, row_count // min_rows, MAX_RANGES))


@dataclass(frozen=True)
class _KeyRanges:
    """A range partitioning of a sort key: ``count`` consecutive ranges separated by the sorted array ``bounds``."""

    key: Column
    count: int
    bounds: Column | None = None
    has_crowded_key: bool = False

    @classmethod
    def sample(cls, df: DataFrame, key: Column, row_count: int) -> "_KeyRanges":
        num_ranges = _choose_range_count(df.sparkSession, row_count)
        if num_ranges == 1:
            return cls(key, num_ranges)
        keys_df = df.select(key.alias("key"))
        fraction = min(
            1.0, min(num_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS) / row_count
        )
        sample_df = keys_df.sample(fraction, seed=0).agg(
            sort_array(collect_list("key")).alias("drawn")
        )
        bounds = F.expr(
            f"transform(sequence(1L, {num_ranges - 1}), i -> get(drawn, int(i * size(drawn) div {num_ranges})))"
        )
        bounds_json = sample_df.select(to_json(bounds, _LOSSLESS_JSON_OPTIONS)).first()[
            0
        ]
        is_skewed = any(
            lower == upper for lower, upper in pairwise(json.loads(bounds_json))
        )
        key_type = keys_df.schema["key"].dataType.simpleString()
        return cls(
            key.cast(key_type),
            num_ranges,
            sort_array(_nested_literal(bounds_json, f"array<{key_type}>")),
            is_skewed,
        )

    def rows_in(self, df: DataFrame, first_range: int, last_range: int) -> DataFrame:
        """Return the rows in ranges ``first_range`` to ``last_range`` inclusive, with a range ID column.

        The binary search over the bounds is unrolled into projections, which support codegen, unlike a lambda.
        """
        if self.count == 1:
            return df.withColumn(_RANGE_COLUMN, lit(0))
        if first_range > 0:
            df = df.filter(get(self.bounds, first_range - 1) <= self.key)
        if last_range < self.count - 1:
            df = df.filter(self.key < get(self.bounds, last_range))
        ranged_df = df.withColumns({_SORT_KEY_COLUMN: self.key, _RANGE_COLUMN: lit(0)})
        key = col(_SORT_KEY_COLUMN)
        low = col(_RANGE_COLUMN)
        for step in (
            2**power for power in reversed(range((self.count - 1).bit_length()))
        ):
            ranged_df = ranged_df.withColumn(
                _RANGE_COLUMN,
                when(get(self.bounds, low + step - 1) <= key, low + step).otherwise(
                    low
                ),
            )
        # The single-element explode blocks predicate pushdown on the range ID, which would inline each step into the next.
        return ranged_df.drop(_SORT_KEY_COLUMN).withColumn(
            _RANGE_COLUMN, explode(array(low))
        )


class OrderedGroups:
    """Running aggregates over groups of any size.

    ``order_by`` is ascending with nulls first; negate a numeric column to sort descending. It must be unique within
    each group, so aggregate duplicate keys beforehand. The input is exposed as ``rows`` and is materialized once,
    unless the upper bound ``most_rows`` shows that it fits in a single range.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str | Column],
        most_rows: int | None = None,
    ):
        is_small = (
            most_rows is not None
            and _choose_range_count(df.sparkSession, most_rows) == 1
        )
        self.rows, row_count = (
            (df, most_rows) if is_small else materialize_and_count(df)
        )
        self._group_by = list(group_by)
        self._order_by = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        order_fields = [
            column.alias(f"order_{i}") for i, column in enumerate(self._order_by)
        ]
        self._ranges = _KeyRanges.sample(
            self.rows,
            struct(struct(*group_by).alias("group"), *order_fields),
            row_count,
        )

    def with_earlier(
        self,
        sums: Mapping[str, str | Column] | None = None,
        maxima: Mapping[str, str | Column] | None = None,
    ) -> DataFrame:
        """Add the named running sums and maxima over each group's preceding rows, excluding the current row.

        For the first row of a group, sums are 0 and maxima are null.
        """
        sums, maxima = sums or {}, maxima or {}
        agg_specs = [(name, F.sum, value) for name, value in sums.items()]
        agg_specs += [(name, F.max, value) for name, value in maxima.items()]

        ranged_df = self._ranges.rows_in(self.rows, 0, self._ranges.count - 1)
        preceding_rows = Window.partitionBy(_RANGE_COLUMN, *self._group_by).orderBy(
            *self._order_by
        )
        preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = {
            name: agg_func(value).over(preceding_rows)
            for name, agg_func, value in agg_specs
        }
        result_df = (
            _repartition_by_range_id(ranged_df, self._ranges.count)
            .withColumns(running_aggs)
            .fillna(0, list(sums))
        )
        if self._ranges.count == 1:
            return result_df.drop(_RANGE_COLUMN)

        # Only a group that contains a range bound can span ranges, so each range has at most two such groups.
        group = struct(*self._group_by)
        lower_group, upper_group = (
            get(self._ranges.bounds, col(_RANGE_COLUMN) + offset)["group"]
            for offset in (-1, 0)
        )
        preceding_ranges = (
            Window.partitionBy("_group")
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *(
                agg_func(name).over(preceding_ranges).alias(name)
                for name, agg_func, _ in agg_specs
            )
        )
        carry_df = (
            ranged_df.filter((group == lower_group) | (group == upper_group))
            .groupBy(_RANGE_COLUMN, group.alias("_group"))
            .agg(*(agg_func(value).alias(name) for name, agg_func, value in agg_specs))
            .select(_RANGE_COLUMN, "_group", carry.alias("_carry"))
        )
        return (
            result_df.withColumn("_group", group)
            .join(broadcast(carry_df), [_RANGE_COLUMN, "_group"], "left")
            .select(
                *self.rows.columns,
                *(
                    (col(name) + coalesce(col("_carry")[name], lit(0))).alias(name)
                    for name in sums
                ),
                *(
                    greatest(col(name), col("_carry")[name]).alias(name)
                    for name in maxima
                ),
            )
        )


def with_rank(
    df: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return (
        OrderedGroups(df, group_by, order_by)
        .with_earlier(sums={output_column: lit(1)})
        .withColumn(output_column, col(output_column) + 1)
    )


def sort_values(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the columns, treating NaN as null."""
    return [F.expr(nan_as_null(name, df.schema[name].dataType)) for name in columns]


class TotalOrder:
    """Global ascending order of all ``size`` rows: by ``leading_columns``, then the other columns, null and NaN last."""

    def __init__(self, df: DataFrame, leading_columns: Sequence[str], size: int):
        self._order = [
            *leading_columns,
            *(name for name in df.columns if name not in leading_columns),
        ]
        ranges = _KeyRanges.sample(df, _nulls_last_sort_key(df, leading_columns), size)
        if ranges.has_crowded_key:
            # With a skewed key, bounds must split equal rows, which requires a row ID that is stable across retries.
            df = materialize(
                df.withColumn(_IDENTITY_COLUMN, monotonically_increasing_id())
            )
            ranges = _KeyRanges.sample(
                df, _nulls_last_sort_key(df, [*self._order, _IDENTITY_COLUMN]), size
            )
        self._rows_in = partial(ranges.rows_in, df)
        range_sizes, self._hint = (
            _collect_range_stats(self._rows_in(0, ranges.count - 1), leading_columns)
            if ranges.count > 1
            else ({}, "0D")
        )
        self._starts = list(
            accumulate(
                (range_sizes.get(i, 0) for i in range(ranges.count - 1)), initial=0
            )
        )

    def numbered(self, output_column: str, start: int, stop: int) -> DataFrame:
        """Return the rows at positions ``start`` to ``stop - 1`` with their position. Only their ranges are shuffled.

        Each task sorts and numbers one range. Spark compares the prefix of the first sort column without fetching the
        rows, so a sort hint goes first and resolves most comparisons. A window would put the range ID first, which
        resolves none.
        """
        first_range = self._range_at(start)
        last_range = self._range_at(max(start, stop - 1))
        ranged_df = self._rows_in(first_range, last_range).repartitionById(
            last_range - first_range + 1, _RANGE_COLUMN
        )
        sort_columns = [
            value.asc_nulls_last() for value in sort_values(ranged_df, self._order)
        ]
        ranged_df = ranged_df.withColumn(
            _SORT_HINT_COLUMN, F.expr(self._hint)
        ).sortWithinPartitions(_SORT_HINT_COLUMN, *sort_columns)
        offset_in_range = monotonically_increasing_id().bitwiseAND(_IDS_PER_TASK - 1)
        range_start = get(
            _nested_literal(json.dumps(self._starts), "array<bigint>"),
            col(_RANGE_COLUMN),
        )
        numbered_df = ranged_df.withColumn(
            output_column, range_start + offset_in_range
        ).drop(_RANGE_COLUMN, _SORT_HINT_COLUMN, _IDENTITY_COLUMN)
        return numbered_df.filter(col(output_column).between(start, stop - 1))

    def _range_at(self, position: int) -> int:
        return bisect_right(self._starts, position) - 1


def _collect_range_stats(
    ranged_df: DataFrame, leading_columns: Sequence[str]
) -> tuple[dict[int, int], str]:
    """In one scan, collect the row count per range and build the sort hint SQL for the numeric prefix of the sort key."""
    types = {name: ranged_df.schema[name].dataType for name in leading_columns}
    numeric_columns = takewhile(
        lambda name: is_floating(types[name]) or isinstance(types[name], IntegralType),
        leading_columns,
    )
    digits = [
        f"(double({quoted(name)}) * {_SORT_HINT_STEPS if is_floating(types[name]) else 1})"
        for name in numeric_columns
    ]
    floor_exprs = [
        f"IF(abs({digit}) < {_MAX_SORT_HINT_DIGIT}, floor({digit}), NULL)"
        for digit in digits
    ]
    min_max_sql = typed_array(
        (f"array(min({expr}), max({expr}))" for expr in floor_exprs), "array<bigint>"
    )
    range_stats = (
        ranged_df.groupBy(_RANGE_COLUMN)
        .agg(F.count("*").alias("size"), F.expr(min_max_sql).alias("spans"))
        .collect()
    )
    digit_bounds = [
        [bound for row in range_stats for bound in row.spans[i] if bound is not None]
        or [0]
        for i in range(len(digits))
    ]
    hint_sql = _sort_hint_sql(
        [
            (digit, min(bounds), max(bounds))
            for digit, bounds in zip(digits, digit_bounds, strict=True)
        ]
    )
    return {row[_RANGE_COLUMN]: row.size for row in range_stats}, hint_sql


def _sort_hint_sql(digits: Sequence[tuple[str, int, int]]) -> str:
    """Build SQL for a value in [0, 1] that is non-decreasing in the sort order of the given double expressions.

    Each ``(expression, min floor, max floor)`` is one digit of a mixed-radix fraction. Digits after a non-integer,
    null or out-of-range value are ignored.
    """
    hint_sql = "0D"
    for digit, low, high in reversed(digits):
        in_range_sql = f"(floor({digit}) - ({low}L) + IF({digit} = floor({digit}), {hint_sql}, 1D)) / {high + 1 - low}D"
        hint_sql = f"CASE WHEN {digit} < {low}D THEN 0D WHEN {digit} < {high + 1}D THEN {in_range_sql} ELSE 1D END"
    return hint_sql


def _repartition_by_range_id(ranged_df: DataFrame, num_ranges: int) -> DataFrame:
    """Put each range in its own partition. Consecutive range IDs are distinct modulo ``num_ranges``, so none collide."""
    return (
        ranged_df.repartitionById(num_ranges, _RANGE_COLUMN)
        if num_ranges > 1
        else ranged_df
    )


def _nulls_last_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a nulls-last struct sort key. Structs sort nulls first, so each value is preceded by an is-null flag."""
    fields = []
    for i, name in enumerate(columns):
        data_type = df.schema[name].dataType
        value = nan_as_null(name, data_type) + (
            " + 0D" if is_floating(data_type) else ""
        )
        fields += [f"isnull({value}) AS missing_{i}", f"{value} AS value_{i}"]
    return F.expr(f"struct({', '.join(fields)})")
