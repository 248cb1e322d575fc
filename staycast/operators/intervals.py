"""Compute sums over many overlapping time windows without a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor

from staycast.functions.times import seconds_since_year_one
from staycast.operators.keys import lookup

# Each block spans 2^4 blocks of the level below. Nine levels cover every minute of the years 1 to 9999.
_LEVEL_BITS = 4
_LEVELS = 9


def sum_per_window(
    windows: DataFrame, events: DataFrame, time_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add to each window the sums of ``measures`` over the events from ``window_begin`` to ``window_end``, inclusive.

    ``time_col`` must be aligned to whole minutes. Events are pre-aggregated into aligned blocks of 1, 16, 256, ...
    minutes, and each window is decomposed into the largest blocks that fit, as in a segment tree. The cost is
    therefore O(events + windows) rather than O(events * windows). No prefix sums are subtracted, so an outlier
    outside a window cannot reduce its precision. Empty windows get null sums.
    """
    level = expr(f"explode(sequence(0, {_LEVELS - 1})) AS level")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    block_sums = (
        events.filter(col(time_col).isNotNull())
        .groupBy(seconds_since_year_one(time_col).alias("second"))
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select("*", level)
        .groupBy(
            "level", expr(f"shiftright(second div 60, level * {_LEVEL_BITS}) AS block")
        )
        .agg(*sum_exprs)
    )

    bound_cols = ["window_begin", "window_end"]
    begin, end = map(seconds_since_year_one, bound_cols)
    window_blocks = (
        windows.select(*bound_cols)
        .filter("window_begin <= window_end")
        .distinct()
        .select(
            *bound_cols,
            ceil(begin / 60).alias("start"),
            (floor(end / 60) + 1).alias("stop"),
            level,
        )
        .selectExpr(*bound_cols, "level", f"explode({_blocks_at_level_sql()}) AS block")
    )
    return lookup(
        windows,
        lookup(window_blocks, block_sums, ["level", "block"])
        .groupBy(*bound_cols)
        .agg(*sum_exprs),
        bound_cols,
        "left",
    )


def _blocks_at_level_sql() -> str:
    """Build SQL for the blocks at ``level`` that lie within minutes [start, stop) but whose parent block does not."""

    def block_bounds_sql(level: str) -> tuple[str, str]:
        bits = f"({level}) * {_LEVEL_BITS}"
        return f"-shiftright(-start, {bits})", f"shiftright(stop, {bits})"

    def range_sql(first: str, stop: str) -> str:
        return f"IF({first} < {stop}, sequence({first}, {stop} - 1), array())"

    first, stop = block_bounds_sql("level")
    covered_first, covered_stop = (
        f"shiftleft({bound}, {_LEVEL_BITS})" for bound in block_bounds_sql("level + 1")
    )
    uncovered_blocks = (
        f"concat({range_sql(first, covered_first)}, {range_sql(covered_stop, stop)})"
    )
    return f"IF({covered_first} < {covered_stop}, {uncovered_blocks}, {range_sql(first, stop)})"
