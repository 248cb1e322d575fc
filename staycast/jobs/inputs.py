"""Loaders for the derived inputs shared across jobs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.functions.times import month_start
from staycast.models.ensemble import TreeEnsemble
from staycast.operators.drift import against_month
from staycast.operators.encoding import Encoding
from staycast.operators.features import filter_model_rows, prepare_bookings
from staycast.operators.rules import Rule, load_rules
from staycast.operators.split import ArrivalSplit
from staycast.schemas import (
    BOOKING_SCHEMA,
    EVENT_TIME,
    LABEL,
    MODEL_FEATURES,
    PREPARED_SCHEMA,
)
from staycast.sources.tables import read_table
from staycast.stores.feature_store import load_group_schemas

LABELED_SCHEMA = StructType([*PREPARED_SCHEMA, BOOKING_SCHEMA[LABEL]])


def quality_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    return load_rules(read_table(spark, data_dir, "quality_rules"))


def read_group_schemas(spark: SparkSession, data_dir: str) -> dict[str, StructType]:
    return load_group_schemas(
        read_table(spark, data_dir, "feature_columns"), LABELED_SCHEMA
    )


def load_saved_forest(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_forest_nodes(
        read_table(spark, data_dir, "forest_nodes"), MODEL_FEATURES
    )


def load_booking_split(spark: SparkSession, data_dir: str) -> ArrivalSplit:
    return ArrivalSplit(read_table(spark, data_dir, "bookings"))


def load_prepared_bookings(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    return prepare_bookings(read_table(spark, data_dir, "bookings"), passthrough_cols)


def load_bookings_by_month(
    spark: SparkSession, data_dir: str, baseline: datetime.date
) -> DataFrame:
    """Load the prepared bookings with their arrival month as ``period``, for comparison with the baseline."""
    return against_month(
        load_prepared_bookings(spark, data_dir), month_start(EVENT_TIME), baseline
    )


def prepare_labeled(split_df: DataFrame) -> DataFrame:
    """Prepare features for the split rows, passing through the slice, label and ``row_pos`` columns if present."""
    return prepare_bookings(
        split_df,
        [name for name in ("row_pos", "slice", LABEL) if name in split_df.columns],
    )


def build_model_input(
    split_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the split rows that are valid model input, with all prepared columns and the required indicators."""
    return filter_model_rows(
        Encoding.needed_for(features).with_indicators(prepare_labeled(split_df)),
        features,
    )
