"""Key integrity reports: how duplicate and unmatched keys would affect a split, a join or an upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from staycast.functions.fragments import nan_as_null
from staycast.operators.keys import lookup, materialize_and_lookup, union_all
from staycast.operators.ordering import OrderedGroups
from staycast.schemas import KEY, LABEL, SLICES


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.selectExpr(
        *(nan_as_null(field.name, field.dataType) for field in df.schema)
    ).toDF(*df.columns)


def summarise_duplicate_ids(sliced_df: DataFrame) -> DataFrame:
    """For each duplicate id, report its distinct row count, the slices it appears in, and whether its labels conflict.

    Duplicate ids are detected from the id column alone, so only their rows are compared across all columns.
    """
    duplicate_ids = sliced_df.groupBy(KEY).count().filter("count > 1").select(KEY)
    slice_flags = [expr(f"bool_or(slice = '{name}') AS in_{name}") for name in SLICES]
    slices_sql = ", ".join(f"IF(bool_or(in_{name}), '{name}', NULL)" for name in SLICES)
    return (
        replace_nan_with_null(
            materialize_and_lookup(sliced_df, duplicate_ids, [KEY], "left_semi")
        )
        .groupBy(*sliced_df.drop("slice").columns)
        .agg(count("*").alias("copies"), *slice_flags)
        .groupBy(KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            expr(f"array_compact(array({slices_sql})) AS slices"),
            expr(f"size(array_compact(array({slices_sql}))) > 1 AS leaks"),
            expr(f"coalesce(min({LABEL}) < max({LABEL}), false) AS label_conflict"),
        )
    )


def compute_join_fan_out(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the ids and rows that a join on booking id would drop, keep or fan out, without running the join."""
    match_kind_sql = """CASE WHEN b = 0 THEN 'no_booking' WHEN o = 0 THEN 'no_outcome'
                   WHEN b = 1 AND o = 1 THEN 'one_to_one' WHEN b = 1 THEN 'many_outcomes'
                   WHEN o = 1 THEN 'many_bookings' ELSE 'many_to_many' END AS match_kind"""
    return (
        union_all(
            [
                bookings.selectExpr(KEY, "true AS booked"),
                outcomes.selectExpr(KEY, "false AS booked"),
            ]
        )
        .groupBy(KEY)
        .agg(expr("count_if(booked) AS b"), expr("count_if(NOT booked) AS o"))
        .groupBy(expr(match_kind_sql))
        .agg(
            count("*").alias("id_count"),
            F.sum("b").alias("booking_rows"),
            F.sum("o").alias("outcome_rows"),
            expr("sum(b * o) AS joined_rows"),
        )
    )


def summarise_upsert_effects(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the duplicate deliveries, inserts, updates and stale updates received each day."""
    distinct_updates = updates.groupBy(
        "update_id", KEY, "changed_at", "received_at"
    ).agg(count("*").alias("deliveries"))
    version_sql = "struct(changed_at, update_id)"
    ordered_updates = OrderedGroups(
        distinct_updates, [KEY], ["received_at", "update_id"]
    )
    history = ordered_updates.with_earlier(maxima={"newest": expr(version_sql)})
    existing_ids = bookings.groupBy(KEY).agg(count("*").alias("booked_rows"))
    effect_sql = f"""CASE WHEN newest > {version_sql} THEN 'stale'
                      WHEN newest IS NULL AND booked_rows IS NULL THEN 'inserted' ELSE 'updated' END"""
    return (
        lookup(history, existing_ids, [KEY], "left")
        .withColumn("effect", expr(effect_sql))
        .groupBy(expr("date(received_at) AS received_day"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            expr("sum(deliveries - 1) AS repeats"),
            *(
                expr(f"count_if(effect = '{name}') AS {name}")
                for name in ("inserted", "updated", "stale")
            ),
        )
    )
