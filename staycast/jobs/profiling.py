"""Jobs that profile the bookings and their features."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from staycast.jobs.inputs import (
    load_booking_split,
    read_group_schemas,
    load_prepared_bookings,
)
from staycast.operators import profiles
from staycast.operators.correlations import correlations
from staycast.operators.features import prepare_bookings
from staycast.operators.keys import union_all
from staycast.schemas import (
    BOOKING_COLUMNS,
    EVENT_TIME,
    KEY,
    NUMERIC_PREPARED_COLUMNS,
    PREPARED_COLUMNS,
)
from staycast.sources.tables import read_table, create_small_df
from staycast.sources.workspace import Workspace
from staycast.stores.tracking import tracked_run


def profile_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every booking column per slice, with exact quartiles. Overwrites the JSON report ``numeric_profile``."""
    profile_df = profiles.compute_exact_profile(
        load_booking_split(spark, data_dir).rows(), BOOKING_COLUMNS, profiles.PER_SLICE
    )
    return Workspace.open(spark, output_dir, "profile_numeric").write_json(
        "reports/numeric_profile", profile_df
    )


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every booking column in one scan, with approximate quartiles."""
    return profiles.compute_approx_profile(
        read_table(spark, data_dir, "bookings"), BOOKING_COLUMNS
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the prepared bookings and the tracking runs."""
    runs_df = read_table(spark, data_dir, "tracking_runs")
    table_profiles = {
        "prepared": profiles.compute_text_profile(
            load_prepared_bookings(spark, data_dir), ["arrivaltimeofday", EVENT_TIME]
        ),
        "tracking_runs": profiles.compute_text_profile(
            runs_df, [name for name, dtype in runs_df.dtypes if dtype == "string"]
        ),
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in table_profiles.items()
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness and approximate distinct count of each prepared column."""
    return profiles.compute_completeness(
        load_prepared_bookings(spark, data_dir), PREPARED_COLUMNS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of every prepared feature."""
    features = [name for name in PREPARED_COLUMNS if name not in (KEY, EVENT_TIME)]
    return profiles.compute_histograms(
        load_prepared_bookings(spark, data_dir), features
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features within each feature group.

    Each pair is computed once, even if it appears in several groups.
    """
    features = set(NUMERIC_PREPARED_COLUMNS) - {KEY}
    pairs = [
        (group, *pair)
        for group, schema in read_group_schemas(spark, data_dir).items()
        for pair in combinations(sorted(features & set(schema.names)), 2)
    ]
    correlations_df = correlations(
        load_prepared_bookings(spark, data_dir), list(features)
    )
    return (
        create_small_df(
            spark, pairs, "group_name string, column_a string, column_b string"
        )
        .join(broadcast(correlations_df), ["column_a", "column_b"], "left")
        .fillna(0, ["pair_count"])
        .select("group_name", "column_a", "column_b", "pair_count", "correlation")
    )


def slice_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each prepared slice's shape, time range and content hash, so that a run can be traced to its data."""
    workspace = Workspace.open(spark, output_dir, "slice_fingerprints")
    with tracked_run(workspace, "slice_fingerprints", "validation") as run:
        prepared_df = prepare_bookings(
            load_booking_split(spark, data_dir).rows(), ["slice"]
        )
        fingerprints_df = workspace.write_table(
            f"fingerprints/{run.run_id}", profiles.compute_fingerprints(prepared_df)
        )
        for row in fingerprints_df.collect():
            run.log_params(
                {
                    f"{row.slice}_{name}": row[name]
                    for name in fingerprints_df.columns
                    if name != "slice"
                }
            )
    return fingerprints_df
