"""Chronological train/validation/test split."""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from staycast.operators.cuts import (
    AT_END,
    AT_START,
    SplitBoundary,
    find_split_boundaries,
)
from staycast.operators.ordering import TotalOrder
from staycast.schemas import KEY, SLICES

ARRIVAL_ORDER = ("arrivalmonth", "arrivaldayofmonth", "arrivalhour", KEY)


class ArrivalSplit:
    """Split bookings by arrival order, so that models are evaluated on later arrivals than they were trained on.

    Rows are ordered by month, day, hour and ID, then by the remaining columns, with null and NaN last. No rows are
    filtered out, and a split boundary may fall within an hour or between duplicate rows.
    """

    def __init__(
        self, bookings: DataFrame, train_share: float = 0.8, val_share: float = 0.1
    ):
        train_fraction = Fraction(str(train_share))
        val_fraction = Fraction(str(val_share))
        if min(train_fraction, val_fraction) < 0 or train_fraction + val_fraction > 1:
            raise ValueError(
                "The train and val shares must not be negative and must add up to at most 1"
            )
        self._bookings = bookings
        self._size = row_count = bookings.count()
        self._edges = [
            0,
            int(train_fraction * row_count),
            int((train_fraction + val_fraction) * row_count),
            row_count,
        ]

    def rows(self, *slices: str) -> DataFrame:
        """Return the rows of the given slices (all by default) with a ``slice`` column.

        Each row is compared with the two boundary rows, so the table is neither sorted nor shuffled. The slower
        row-numbering fallback is used only when a boundary falls between rows with the same ID and time.
        """
        if self._cuts is None:
            return self.numbered_rows(*slices).drop("row_pos")
        return _with_slice(self._bookings, self._cuts, slices)

    def numbered_rows(self, *slices: str) -> DataFrame:
        """Like ``rows``, but add ``row_pos``, the row's 0-based position in the global order."""
        slice_indices = [SLICES.index(name) for name in slices or SLICES]
        numbered_df = self._order.numbered(
            "row_pos",
            self._edges[min(slice_indices)],
            self._edges[max(slice_indices) + 1],
        )
        boundaries = [
            SplitBoundary(f"row_pos < {position}L", f"row_pos >= {position}L")
            for position in self._edges[1:3]
        ]
        return _with_slice(numbered_df, boundaries, slices)

    @cached_property
    def _cuts(self) -> list[SplitBoundary] | None:
        return find_split_boundaries(
            self._bookings, ARRIVAL_ORDER, self._size, self._edges[1:3]
        )

    @cached_property
    def _order(self) -> TotalOrder:
        return TotalOrder(self._bookings, ARRIVAL_ORDER, self._size)


def _with_slice(
    df: DataFrame, boundaries: list[SplitBoundary], slices: tuple[str, ...]
) -> DataFrame:
    val_start, test_start = boundaries
    slice_expr = expr(
        f"CASE WHEN {val_start.before} THEN 'train' WHEN {test_start.before} THEN 'val' ELSE 'test' END"
    )
    all_boundaries = [AT_START, *boundaries, AT_END]
    slice_indices = {SLICES.index(name) for name in slices or SLICES}
    filtered_df = df.filter(
        f"{all_boundaries[min(slice_indices)].onward} AND {all_boundaries[max(slice_indices) + 1].before}"
    )
    sliced_df = filtered_df.withColumn(
        "slice", lit(slices[0]) if len(slice_indices) == 1 else slice_expr
    )
    return (
        sliced_df.filter("slice != 'val'")
        if set(slices) == {"train", "test"}
        else sliced_df
    )
