"""Column names and schemas of the jobs' input and intermediate tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "bookingid"
LABEL = "canceled"
EVENT_TIME = "arrivaltime"
SLICES = ("train", "val", "test")

# Sort key for the versions of a booking; the greatest is the latest.
CHANGE_ORDER = ("changed_at", "update_id")

# The columns of a raw booking, in export order.
BOOKING_COLUMNS = (
    "bookingid",
    "arrivalyear",
    "arrivalmonth",
    "arrivalweeknumber",
    "arrivaldayofmonth",
    "arrivalhour",
    "weekendstays",
    "weekdaystays",
    "adults",
    "children",
    "babies",
    "firsttimeguest",
    "affiliatedcustomer",
    "previousreservations",
    "previousstays",
    "previouscancellations",
    "daysuntilconfirmation",
    "onlinereservation",
    "bookingchanges",
    "bookingtoarrivaldays",
    "parkingspacesbooked",
    "specialrequests",
    "partofgroup",
    "orderedmealsperday",
    "floorreserved",
    "floorassigned",
    "dailyrateeuros",
    "dailyrateusd",
    "percent_paid_in_advance",
    "country_income_euros_y2",
    "country_income_euros_y1",
    "country_hdi_y1",
    "companyreservation",
    "canceled",
)

# Maps lower-cased export headers that are not usable as column names to their replacements.
HEADER_RENAMES = {
    "%paidinadvance": "percent_paid_in_advance",
    "countryoforiginavgincomeeuros (year-2)": "country_income_euros_y2",
    "countryoforiginavgincomeeuros (year-1)": "country_income_euros_y1",
    "countryoforiginhdi (year-1)": "country_hdi_y1",
}

# The features added during data preparation, in table order.
ENGINEERED_COLUMNS = (
    "totalstaydays",
    "totalguests",
    "childrenratio",
    "babiesratio",
    "hour",
    "minute",
    "arrivaltime",
    "arrivaltimeofday",
    "confirmationtoarrivaldays",
    "isrepeatguest",
    "incomechange",
)

PREPARED_COLUMNS = (
    *(name for name in BOOKING_COLUMNS if name not in ("companyreservation", LABEL)),
    *ENGINEERED_COLUMNS,
)
NUMERIC_PREPARED_COLUMNS = tuple(
    name for name in PREPARED_COLUMNS if name not in (EVENT_TIME, "arrivaltimeofday")
)

# The input features of the production model, in the order the model expects.
MODEL_FEATURES = (
    "arrivalmonth",
    "totalstaydays",
    "bookingtoarrivaldays",
    "specialrequests",
    "confirmationtoarrivaldays",
    "dailyrateeuros",
    "dailyrateusd",
    "country_income_euros_y2",
    "country_income_euros_y1",
    "country_hdi_y1",
    "arrivalweeknumber",
    "arrivaldayofmonth",
    "arrivalhour",
    "weekdaystays",
)


def _build_schema(columns: Iterable[str], double_columns: Iterable[str]) -> StructType:
    types = {
        EVENT_TIME: TimestampNTZType(),
        "arrivaltimeofday": StringType(),
        **dict.fromkeys(double_columns, DoubleType()),
    }
    return StructType(
        [StructField(name, types.get(name, LongType())) for name in columns]
    )


_CONTINUOUS_COLUMNS = (
    "arrivalhour",
    "dailyrateeuros",
    "dailyrateusd",
    *HEADER_RENAMES.values(),
)
BOOKING_SCHEMA = _build_schema(BOOKING_COLUMNS, (*_CONTINUOUS_COLUMNS, "children"))
PREPARED_SCHEMA = _build_schema(
    PREPARED_COLUMNS,
    (*_CONTINUOUS_COLUMNS, "childrenratio", "babiesratio", "incomechange"),
)

_BOOKING_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in BOOKING_SCHEMA
)

TABLE_SCHEMAS = {
    "bookings": _BOOKING_DDL,
    "booking_lines": "file_name string, line_no bigint, line_text string",
    "booking_updates": f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_BOOKING_DDL}",
    "booking_outcomes": "bookingid bigint, canceled bigint, reported_at timestamp_ntz",
    "prediction_log": (
        "prediction_id bigint, bookingid bigint, version_id bigint, scored_at timestamp_ntz, y_pred bigint, "
        "score double"
    ),
    "tracking_runs": (
        "run_id string, parent_run_id string, run_name string, job_kind string, model_name string, "
        "model_family string, run_status string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "run_tags array<struct<tag_key: string, tag_value: string>>"
    ),
    "run_metrics": "run_id string, metric_key string, metric_value double, logged_at timestamp_ntz, step_no bigint",
    "run_params": "run_id string, param_key string, param_value string",
    "model_versions": (
        "version_id bigint, model_name string, version_no bigint, run_id string, created_at timestamp_ntz, "
        "version_alias string"
    ),
    "forest_nodes": (
        "tree_id bigint, node_no bigint, feature string, threshold double, train_rows bigint, cancel_share double"
    ),
    "feature_columns": "group_name string, column_no bigint, column_name string, description string",
    "quality_rules": (
        "rule_id bigint, suite string, rule_kind string, column_name string, min_value double, max_value double, "
        "strict_min boolean, strict_max boolean, value_set array<string>, type_name string"
    ),
}
