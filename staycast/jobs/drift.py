"""Jobs that detect data drift in the bookings relative to a baseline month or the training slice."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from staycast.functions.times import week_start
from staycast.jobs.inputs import (
    load_bookings_by_month,
    load_booking_split,
    build_model_input,
    load_prepared_bookings,
)
from staycast.operators import drift
from staycast.operators.drift import BASELINE_MONTH
from staycast.operators.intervals import sum_per_window
from staycast.operators.run_history import get_drift_windows
from staycast.schemas import EVENT_TIME, LABEL, MODEL_FEATURES
from staycast.session import WIDE_TABLE_SETTINGS, session_settings
from staycast.sources.tables import collect_bounded, read_table
from staycast.sources.workspace import Workspace
from staycast.stores.tracking import tracked_run

_MONTHLY_COLUMN_NAMES = {"period": "month_start", "period_count": "month_count"}
_MAX_CALENDAR_MONTHS = 9999 * 12


def numeric_drift(
    spark: SparkSession, data_dir: str, baseline: datetime.date = BASELINE_MONTH
) -> DataFrame:
    """Test each numeric feature's monthly distribution against the baseline month (Kolmogorov-Smirnov, 5% level)."""
    return drift.ks_distances(
        load_bookings_by_month(spark, data_dir, baseline)
    ).withColumnsRenamed(_MONTHLY_COLUMN_NAMES)


def numeric_drift_approx(
    spark: SparkSession, data_dir: str, baseline: datetime.date = BASELINE_MONTH
) -> DataFrame:
    """Estimate each numeric feature's weekly KS distance from the baseline month, to within 0.01."""
    weekly_df = drift.against_month(
        load_prepared_bookings(spark, data_dir), week_start(EVENT_TIME), baseline
    )
    column_renames = {
        "period": "week_start",
        "period_count": "week_count",
        "ks_distance": "ks_estimate",
    }
    return drift.approximate_ks_distances(weekly_df).withColumnsRenamed(column_renames)


def categorical_drift(
    spark: SparkSession, data_dir: str, baseline: datetime.date = BASELINE_MONTH
) -> DataFrame:
    """Compare each categorical feature's monthly distribution with the baseline month."""
    return drift.categorical_distances(
        load_bookings_by_month(spark, data_dir, baseline)
    ).withColumnsRenamed(_MONTHLY_COLUMN_NAMES)


def monthly_dataset_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: datetime.date = BASELINE_MONTH,
) -> DataFrame:
    """Flag arrival months in which at least half of the features have drifted, and log one run per month."""
    workspace = Workspace.open(spark, output_dir, "monthly_dataset_drift")
    with tracked_run(workspace, "monthly_dataset_drift", "workflow") as parent_run:
        with session_settings(spark, WIDE_TABLE_SETTINGS):
            drift_df = drift.dataset_drift(
                load_bookings_by_month(spark, data_dir, baseline)
            ).selectExpr(
                "CAST(period AS timestamp_ntz) AS window_begin",
                "CAST(last_day(period) AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND AS window_end",
                "* EXCEPT (period)",
            )
            drift_df = workspace.write_table("reports/dataset_drift", drift_df)
        windows_df = drift_df.selectExpr(
            "string(window_begin)", "string(window_end)", "drift_share"
        )
        for begin, end, drift_share in collect_bounded(
            windows_df, "months", _MAX_CALENDAR_MONTHS
        ):
            with parent_run.child(f"drift {begin[:7]}", "drift") as run:
                run.log_params({"begin": begin, "end": end})
                run.log_metrics({"dataset drift": drift_share})
    return drift_df


def slice_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift in the validation and test slices relative to the training slice."""
    return drift.decile_stability(
        build_model_input(load_booking_split(spark, data_dir).rows()), MODEL_FEATURES
    )


def logged_window_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the row count, cancellation rate and mean price for each time window logged by a past drift run."""
    measures = {
        "bookings": lit(1),
        "labeled": expr(f"int({LABEL} IN (0, 1))"),
        "cancellations": expr(f"int({LABEL} = 1)"),
        "priced": expr("int(dailyrateeuros IS NOT NULL)"),
        "euros": col("dailyrateeuros"),
    }
    windows_df = get_drift_windows(read_table(spark, data_dir, "run_params"))
    return sum_per_window(
        windows_df,
        load_prepared_bookings(spark, data_dir, [LABEL]),
        EVENT_TIME,
        measures,
    ).selectExpr(
        "run_id",
        "window_begin",
        "window_end",
        "coalesce(bookings, 0) AS row_count",
        "try_divide(cancellations, labeled) AS cancel_rate",
        "try_divide(euros, priced) AS mean_rate_euros",
    )
