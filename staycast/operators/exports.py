"""Parse and profile CSV exports from a DataFrame of lines: ``file_name``, ``line_no`` and ``line_text``.

Headers are aggregated to one row per file and joined back, so the lines of a large file stay distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    col,
    count,
    expr,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from staycast.functions import csv_text
from staycast.functions.fragments import typed_array, is_floating, text_literal
from staycast.operators.keys import materialize_and_lookup
from staycast.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA, KEY

_FLOAT_COLUMNS = [field.name for field in BOOKING_SCHEMA if is_floating(field.dataType)]
_INTEGER_COLUMNS = [name for name in BOOKING_COLUMNS if name not in _FLOAT_COLUMNS]
_MATCHES_HEADER_WIDTH = "coalesce(array_size(fields) = width, false)"


def _name_array(names: Sequence[str]) -> Column:
    return expr(typed_array(map(text_literal, names), "string"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and column ``names``, which are null if the quoting is malformed."""
    first_lines = lines.groupBy("file_name").agg(
        expr("min(struct(line_no, line_text)) AS first")
    )
    names = csv_text.parse_header(col("first.line_text"))
    return first_lines.select(
        "file_name", col("first.line_no").alias("header_no"), names.alias("names")
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each data line into ``fields`` and join on its header's ``width`` and other metadata, except ``names``."""
    header_metadata = headers.withColumn("width", array_size("names")).drop("names")
    data_lines = materialize_and_lookup(lines, header_metadata, ["file_name"]).filter(
        "line_no > header_no"
    )
    return data_lines.withColumn("fields", csv_text.split_record(col("line_text")))


def _with_column_positions(headers: DataFrame) -> DataFrame:
    """Add each booking column's field index (``places``, -1 if missing) and the header error, if any (``fault``)."""
    positions = transform(
        _name_array(BOOKING_COLUMNS),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    error_sql = """CASE WHEN names IS NULL THEN 'broken_header'
                    WHEN size(array_distinct(names)) < size(names) THEN 'repeated_header_name' END"""
    return headers.withColumns({"places": positions, "fault": expr(error_sql)})


def _extract_raw_fields(columns: Sequence[str]) -> Column:
    """Return an array of the raw values of the given booking columns, with null for missing or empty fields."""
    field_exprs = (
        f"nullif(get(fields, places[{BOOKING_COLUMNS.index(name)}]), '')"
        for name in columns
    )
    return expr(typed_array(field_exprs, "string"))


def parse_bookings(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed booking columns. Rejected lines get a ``reason`` and keep their raw text.

    Fields are matched by header name. Unknown fields are dropped; missing columns and unparseable values are null.
    """
    column_exprs = {name: f"wholes[{i}]" for i, name in enumerate(_INTEGER_COLUMNS)}
    column_exprs |= {name: f"decimals[{i}]" for i, name in enumerate(_FLOAT_COLUMNS)}
    typed_columns = [f"{column_exprs[name]} AS {name}" for name in BOOKING_COLUMNS]
    reason_sql = f"""CASE WHEN fault IS NOT NULL THEN fault
                      WHEN fields IS NULL THEN 'broken_quoting'
                      WHEN NOT {_MATCHES_HEADER_WIDTH} THEN 'wrong_field_count'
                      WHEN {column_exprs[KEY]} IS NULL THEN 'unreadable_bookingid' END"""
    return (
        _parse_records(lines, _with_column_positions(_parse_headers(lines)))
        .withColumns(
            {
                "wholes": _extract_raw_fields(_INTEGER_COLUMNS),
                "decimals": _extract_raw_fields(_FLOAT_COLUMNS),
            }
        )
        .withColumn("wholes", csv_text.parse_whole_numbers(col("wholes")))
        .withColumn("decimals", csv_text.parse_decimals(col("decimals")))
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            "file_name",
            "line_no",
            *typed_columns,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def build_header_report(lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the booking schema, and how many lines do not match its width."""
    headers = _parse_headers(lines)
    counts = _parse_records(lines, headers).groupBy("file_name")
    counts = counts.agg(
        count("*").alias("data_lines"),
        expr(f"count_if(NOT {_MATCHES_HEADER_WIDTH}) AS misfit_lines"),
    )
    names = col("names")
    expected = _name_array(BOOKING_COLUMNS)
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return (
        headers.join(counts, "file_name", "left")
        .fillna(0, ["data_lines", "misfit_lines"])
        .withColumn("names", expr("coalesce(names, array())"))
        .select(
            "file_name",
            size(names).cast("bigint").alias("column_count"),
            (names == expected).alias("order_ok"),
            sort_array(array_except(expected, names)).alias("missing_columns"),
            sort_array(array_except(names, expected)).alias("extra_columns"),
            sort_array(array_distinct(duplicate_names)).alias("colliding_columns"),
            "data_lines",
            "misfit_lines",
        )
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Report the type that schema inference would choose for each column of each file, with value counts by kind."""
    headers = _parse_headers(lines)
    value = col("value")
    kind = (
        when(value.isin(*csv_text.MISSING_MARKERS), "missing")
        .when(csv_text.parse_integer(value).isNotNull(), "integer")
        .when(csv_text.parse_decimal(value).isNotNull(), "decimal")
        .otherwise("lost")
    )
    kinds = ["missing", "integer", "decimal", "lost"]
    counts = (
        _parse_records(lines, headers)
        .selectExpr(
            "file_name",
            f"posexplode(IF({_MATCHES_HEADER_WIDTH}, fields, NULL)) AS (place, value)",
        )
        .withColumn("value", trim(value))
        .withColumn("kind", kind)
        .groupBy("file_name", "place")
        .agg(*(expr(f"count_if(kind = '{name}') AS {name}_count") for name in kinds))
    )
    inferred_type_sql = """CASE WHEN lost_count > 0 OR missing_count + integer_count + decimal_count = 0 THEN 'object'
                       WHEN missing_count + decimal_count = 0 THEN 'int64' ELSE 'float64' END"""
    return (
        headers.selectExpr("file_name", "posexplode(names) AS (place, column_name)")
        .join(counts, ["file_name", "place"], "left")
        .fillna(0, [f"{name}_count" for name in kinds])
        .selectExpr(
            "file_name",
            "place + 1L AS column_no",
            "column_name",
            f"{inferred_type_sql} AS inferred_type",
            "missing_count",
            "integer_count + decimal_count AS numeric_count",
            "lost_count",
        )
    )
