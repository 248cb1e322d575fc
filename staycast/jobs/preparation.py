"""Jobs that split the bookings and prepare their features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from staycast.jobs.inputs import (
    load_booking_split,
    build_model_input,
    load_prepared_bookings,
)
from staycast.operators.features import prepare_bookings, join_label_arrival_times
from staycast.operators.integrity import replace_nan_with_null
from staycast.schemas import KEY, LABEL, MODEL_FEATURES, PREPARED_SCHEMA
from staycast.session import run_concurrently
from staycast.sources.workspace import Workspace


def split_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the bookings by arrival order into 80% training, 10% validation and 10% test rows.

    Overwrites a feature table and a label table per slice under ``split``. Returns each row's position and slice.
    """
    workspace = Workspace.open(spark, output_dir, "split_bookings")
    split = load_booking_split(spark, data_dir)
    split_df = split.rows()
    run_concurrently(
        spark,
        [
            lambda: workspace.write_slices("split/features", split_df.drop(LABEL)),
            lambda: workspace.write_slices(
                "split/labels", split_df.select(KEY, LABEL, "slice")
            ),
        ],
    )
    columns = [
        "row_pos",
        "slice",
        KEY,
        "arrivalmonth",
        "arrivaldayofmonth",
        "arrivalhour",
        LABEL,
    ]
    return replace_nan_with_null(split.numbered_rows().select(*columns))


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the booking columns and derive the eleven engineered features. Overwrites and returns ``prepared``."""
    workspace = Workspace.open(spark, output_dir, "prepare_features")
    return workspace.write_table("prepared", load_prepared_bookings(spark, data_dir))


def preprocess_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the features of each slice and join each label to its booking's arrival time.

    Overwrites a feature table and a label table per slice under ``final``, and returns the labels. The join key is
    the booking id, so an id that occurs k times in a slice fans out to k^2 labels; quarantine duplicate ids first
    to avoid this.
    """
    workspace = Workspace.open(spark, output_dir, "preprocess_slices")
    split_df = load_booking_split(spark, data_dir).rows()
    features_df = prepare_bookings(split_df, ["slice"])
    _, labels_df = run_concurrently(
        spark,
        [
            lambda: workspace.write_slices("final/features", features_df),
            lambda: workspace.write_slices(
                "final/labels", join_label_arrival_times(split_df, features_df)
            ),
        ],
    )
    return labels_df


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared table as CSV and read it back, preserving its data types and timestamps."""
    workspace = Workspace.open(spark, output_dir, "stage_csv_round_trip")
    workspace.write_csv("prepared_csv", load_prepared_bookings(spark, data_dir))
    return workspace.read_csv("prepared_csv", PREPARED_SCHEMA)


def model_input_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the labeled rows for model training and evaluation, with the feature columns in the given order."""
    model_input_df = build_model_input(
        load_booking_split(spark, data_dir).numbered_rows(), features
    )
    return model_input_df.select("row_pos", "slice", KEY, LABEL, *features)


def explanation_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 1000,
    seed: int = 42,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return a reproducible random sample of training rows for model explanation.

    Rows are sampled by a hash of ``row_pos``, so the sample is independent of input row order and file layout.
    """
    train_df = build_model_input(
        load_booking_split(spark, data_dir).numbered_rows("train"), features
    )
    return (
        train_df.select("row_pos", KEY, *features)
        .orderBy(xxhash64(lit(seed), "row_pos"), "row_pos")
        .limit(size)
    )
