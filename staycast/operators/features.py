"""Feature engineering: transform raw bookings into the columns used by models, checks and the feature store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from staycast.functions.fragments import finite_or_null, is_floating, quoted
from staycast.operators.keys import first_per_mostly_unique_key, lookup, repeat_rows
from staycast.operators.ordering import sort_values
from staycast.operators.split import ARRIVAL_ORDER
from staycast.schemas import (
    BOOKING_COLUMNS,
    EVENT_TIME,
    HEADER_RENAMES,
    KEY,
    LABEL,
    MODEL_FEATURES,
    PREPARED_COLUMNS,
)

# Time-of-day buckets as half-open hour ranges: [start, end).
TIMES_OF_DAY = {
    "night": (0, 6),
    "morning": (6, 12),
    "afternoon": (12, 18),
    "evening": (18, 24),
}


def _truncate_sql(name: str) -> str:
    """Build SQL that truncates toward zero, or is null on bigint overflow. Spark's cast alone would accept 2^63."""
    return f"CASE WHEN {name} < power(2, 63) THEN try_cast({name} AS bigint) END"


_HOUR_MINUTE_EXPRESSIONS = {
    "hour": _truncate_sql("arrivalhour"),
    "minute": f"bigint(rint((arrivalhour - {_truncate_sql('arrivalhour')}) * 60))",
}

_ARRIVAL_TIME_SQL = """
    CASE WHEN arrivalyear BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
    THEN try_make_timestamp_ntz(
        try_cast(arrivalyear AS int), try_cast(arrivalmonth AS int), try_cast(arrivaldayofmonth AS int),
        try_cast(hour AS int), try_cast(minute AS int), 0)
    END"""

_TIME_OF_DAY_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN arrivalhour >= {start} AND arrivalhour < {end} THEN '{name}'"
        for name, (start, end) in TIMES_OF_DAY.items()
    )
)

# Direct features are derived from the cleaned columns; dependent features also use the direct ones.
_DIRECT_FEATURES = {
    "totalstaydays": "try_add(weekendstays, weekdaystays)",
    "totalguests": "try_add(try_add(adults, children), babies)",
    **_HOUR_MINUTE_EXPRESSIONS,
    "arrivaltimeofday": _TIME_OF_DAY_SQL,
    "confirmationtoarrivaldays": "try_subtract(bookingtoarrivaldays, daysuntilconfirmation)",
    "isrepeatguest": "IF(previousreservations > 0, 1L, 0L)",
    "incomechange": finite_or_null("country_income_euros_y1 - country_income_euros_y2"),
}
_DEPENDENT_FEATURES = {
    "childrenratio": "children / IF(totalguests = 0, 1, totalguests)",
    "babiesratio": "babies / IF(totalguests = 0, 1, totalguests)",
    EVENT_TIME: _ARRIVAL_TIME_SQL,
}


def _with_expressions(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"The table lacks the columns {missing}")


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Map export headers to table column names by trimming, lowercasing and applying ``HEADER_RENAMES``."""
    names = [
        HEADER_RENAMES.get(name, name)
        for name in (column.strip(" ").lower() for column in df.columns)
    ]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns would be named {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def prepare_bookings(
    bookings: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_columns`` followed by the 43 prepared columns, one row per input row. Supports streaming.

    Bad values never fail the job: NaN, infinities, overflow and invalid timestamps all become null.
    """
    bookings = normalise_column_names(bookings)
    float_columns = [
        f.name
        for f in bookings.schema
        if is_floating(f.dataType) and f.name in PREPARED_COLUMNS
    ]
    cleaning_exprs = {name: finite_or_null(name) for name in float_columns} | {
        "children": _truncate_sql("children")
    }
    for step in (cleaning_exprs, _DIRECT_FEATURES, _DEPENDENT_FEATURES):
        bookings = _with_expressions(bookings, step)
    return bookings.selectExpr(*map(quoted, passthrough_columns), *PREPARED_COLUMNS)


def get_latest_bookings(
    bookings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate raw bookings by id within each group, keeping the row with the latest arrival time.

    A null arrival time counts as the earliest. Ties resolve to the last row in arrival order.
    """
    other_columns = [
        name
        for name in BOOKING_COLUMNS
        if name in bookings.columns and name not in ARRIVAL_ORDER
    ]
    tiebreakers = [
        sort_col.desc_nulls_first()
        for sort_col in sort_values(bookings, [*ARRIVAL_ORDER, *other_columns])
    ]
    timestamped_df = _with_expressions(
        _with_expressions(bookings, _HOUR_MINUTE_EXPRESSIONS),
        {EVENT_TIME: _ARRIVAL_TIME_SQL},
    ).drop(*_HOUR_MINUTE_EXPRESSIONS)
    latest_first = [desc_nulls_last(EVENT_TIME), *tiebreakers]
    return first_per_mostly_unique_key(
        timestamped_df, [KEY, *group_cols], latest_first
    ).drop(EVENT_TIME)


def join_label_arrival_times(labels: DataFrame, prepared_df: DataFrame) -> DataFrame:
    """Join each label to the arrival time of every prepared row with the same booking id and slice.

    Duplicate labels are pre-aggregated into counts, so a hot key fans out across many tasks after the join, not in it.
    """
    require_columns(labels, [LABEL])
    join_keys = ["slice", KEY]
    joined_df = lookup(
        prepared_df.select(*join_keys, EVENT_TIME),
        labels.groupBy(*join_keys, LABEL).count(),
        join_keys,
    )
    return repeat_rows(
        joined_df.select(*join_keys, LABEL, EVENT_TIME, "count"), "count"
    )


def all_not_null_sql(names: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"


def filter_model_rows(
    prepared_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Keep the rows usable for training or evaluation: a 0/1 label and no null features. Nothing is imputed."""
    require_columns(prepared_df, [LABEL, *features])
    if reserved := sorted({"row_pos", "slice", KEY, LABEL} & set(features)):
        raise ValueError(f"{reserved} cannot be model inputs")
    return prepared_df.filter(f"{LABEL} IN (0, 1) AND {all_not_null_sql(features)}")
