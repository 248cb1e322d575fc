import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from staycast.operators.cuts import find_split_boundaries
from staycast.operators.ordering import OrderedGroups, TotalOrder
from staycast.operators.split import ArrivalSplit
from staycast.sources.tables import create_small_df
from tests.made_up_tables import (
    INF,
    LONG_MAX,
    NAN,
    make_booking,
    make_bookings_df,
    make_learnable_bookings,
)


def test_running_aggregates_span_range_boundaries(spark, many_ranges):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{i % 40}"]),
            i,
            rng.choice([None, *range(9)]),
        )
        for i in range(400)
    ]
    df = create_small_df(spark, rows, "name string, place int, amount bigint")

    descending_groups = OrderedGroups(df, ["name"], [-col("place")])
    actual = descending_groups.with_earlier(
        {"total": "amount"}, {"top": "amount"}
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            amount
            for name, position, amount in rows
            if name == row.name and position > row.place
        ]
        preceding = [amount for amount in preceding if amount is not None]
        assert (row.total, row.top) == (sum(preceding), max(preceding, default=None))


def test_skewed_group_is_distributed_across_partitions(spark, many_ranges):
    df = spark.range(4000).selectExpr("'hot' AS name", "id")
    ranked_df = OrderedGroups(df, ["name"], ["id"]).with_earlier(sums={"place": lit(1)})

    assert ranked_df.filter("place != id").count() == 0
    max_partition_rows = (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows <= 1.5 * 4000 / spark.sparkContext.defaultParallelism


def test_boundary_predicates_split_rows_at_exact_positions(spark):
    hours = [None, NAN, -INF, INF, -0.0, 0.0, 1.5]
    rows = [([1, 2, None][i % 3], hours[i % 7], LONG_MAX - i) for i in range(3000)]
    df = create_small_df(spark, rows, "month bigint, hour double, id bigint")
    positions = [0, 1, 150, 950, 1999, 2900, 2999, 3000]

    boundaries = find_split_boundaries(df, df.columns, len(rows), positions)

    def nulls_last_key(value):
        return (1, 0) if value is None or value != value else (0, value)

    sorted_ids = [
        row[2]
        for row in sorted(
            rows, key=lambda row: [nulls_last_key(value) for value in row]
        )
    ]
    ids_before = df.selectExpr(
        *(f"collect_set(IF({boundary.before}, id, NULL))" for boundary in boundaries)
    ).first()
    ids_at_or_after = df.selectExpr(
        *(f"collect_set(IF({boundary.onward}, id, NULL))" for boundary in boundaries)
    ).first()
    assert [set(ids) for ids in ids_before] == [
        set(sorted_ids[:position]) for position in positions
    ]
    assert [set(ids) for ids in ids_at_or_after] == [
        set(sorted_ids[position:]) for position in positions
    ]


def test_null_near_split_boundary_sorts_last(spark):
    rows = [
        (day, None if hour == 9 else float(hour))
        for day in range(100)
        for hour in range(10)
    ]
    df = create_small_df(spark, rows, "day bigint, hour double")
    positions = [305, 309, 800]

    boundaries = find_split_boundaries(df, df.columns, len(rows), positions)

    assert (
        list(
            df.selectExpr(
                *(f"count_if({boundary.before})" for boundary in boundaries)
            ).first()
        )
        == positions
    )


def test_split_boundary_between_duplicate_keys_returns_none(spark):
    df = create_small_df(spark, [(1,), (2,), (2,), (3,)], "id bigint")
    assert find_split_boundaries(df, ["id"], 4, [2]) is None


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (0, {}),
        (1, {"test": 1}),
        (5, {"train": 4, "test": 1}),
        (19, dict(train=15, val=2, test=2)),
    ],
)
def test_slice_sizes_are_rounded_down(spark, size, expected):
    split = ArrivalSplit(make_bookings_df(spark, make_learnable_bookings(size)))
    assert (
        Counter(row.slice for row in split.rows().select("slice").collect()) == expected
    )


def test_slices_match_row_positions_regardless_of_partitioning(spark, many_ranges):
    bookings_df = make_bookings_df(spark, make_learnable_bookings(500))
    val_df = (
        ArrivalSplit(bookings_df, 0.6, 0.3).rows("val").select("bookingid", "slice")
    )
    numbered_rows = (
        ArrivalSplit(bookings_df.repartition(5), 0.6, 0.3)
        .numbered_rows("val")
        .collect()
    )

    assert sorted(row.row_pos for row in numbered_rows) == list(range(300, 450))
    assert sorted(val_df.collect()) == sorted(
        (row.bookingid, row.slice) for row in numbered_rows
    )


def test_selects_train_and_test_slices_without_validation(spark):
    df = ArrivalSplit(make_bookings_df(spark, make_learnable_bookings(20))).rows(
        "test", "train"
    )
    assert Counter(row.slice for row in df.select("slice").collect()) == {
        "train": 16,
        "test": 2,
    }


def test_duplicate_rows_are_numbered_across_partitions(spark, many_ranges):
    numbered_df = ArrivalSplit(
        make_bookings_df(spark, [make_booking(1)] * 800)
    ).numbered_rows()
    rows = numbered_df.select("row_pos", spark_partition_id().alias("task")).collect()

    assert sorted(row.row_pos for row in rows) == list(range(800))
    assert (
        max(Counter(row.task for row in rows).values())
        <= 3 * 800 / spark.sparkContext.defaultParallelism
    )


def test_rejects_split_fractions_summing_above_one(spark):
    with pytest.raises(ValueError, match="at most 1"):
        ArrivalSplit(make_bookings_df(spark, []), 0.8, 0.3)


def test_numbering_a_row_range_avoids_interpreted_lambdas(spark, many_ranges, plan_of):
    df = spark.range(200).selectExpr("nullif(199 - id, 199) AS value")
    numbered_df = TotalOrder(df, ["value"], 200).numbered("place", 60, 140)
    assert sorted(numbered_df.collect()) == [
        (position, position) for position in range(60, 140)
    ]
    assert "lambdafunction" not in plan_of(numbered_df)


def test_sort_hint_is_first_sort_key_and_preserves_edge_case_order(
    spark, many_ranges, plan_of
):
    months = [-LONG_MAX, -3, 1, 2, LONG_MAX - 1, LONG_MAX, None]
    hours = [-INF, -1.3, -0.0, 0.0, 5e-324, 0.001, 0.002, 1.5, 1e308, INF, NAN, None]
    rows = list(product(months, hours, [-2, 7, 2**53, 2**53 + 1]))
    df = create_small_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "month bigint, hour double, id bigint",
    )

    def nulls_last_key(row):
        return [
            (1, 0) if value is None or value != value else (0, value)
            for value in row[:3]
        ]

    numbered_df = TotalOrder(df, df.columns, len(rows)).numbered("place", 0, len(rows))
    actual = sorted((row.place, nulls_last_key(row)) for row in numbered_df.collect())
    assert actual == list(enumerate(sorted(map(nulls_last_key, rows))))
    assert "Arguments: [_sort_hint" in plan_of(numbered_df)


def test_running_aggregates_assign_ranges_without_interpreted_lambdas(
    spark, many_ranges, plan_of
):
    groups = OrderedGroups(
        spark.range(200).selectExpr("id % 2 AS half", "id"), ["half"], ["id"]
    )
    ranked_df = groups.with_earlier(sums={"place": lit(1)})
    assert sorted((row.id, row.place) for row in ranked_df.collect()) == [
        (i, i // 2) for i in range(200)
    ]
    assert "lambdafunction" not in plan_of(ranked_df)
