"""Strict parsing of CSV lines and their numeric fields.

Spark's CSV reader silently repairs malformed quoting and cannot read the header from a column, so these expressions
are used for exports that need per-line error reporting. All regex quantifiers are possessive, which keeps matching
linear and non-recursive on lines of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    split,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)

from staycast.schemas import HEADER_RENAMES

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# A number with more digits than this could overflow a double.
_MAX_FINITE_DIGITS = 308

# Strings that represent a missing value in an export.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(fields, unquote)
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into normalized column names. Return null if the quoting is malformed."""
    rename_map = create_map(
        *(lit(text) for pair in HEADER_RENAMES.items() for text in pair)
    )

    def normalize_name(name: Column) -> Column:
        cleaned_name = lower(trim(name))
        return coalesce(try_element_at(rename_map, cleaned_name), cleaned_name)

    return transform(
        split_record(regexp_replace(line, "\\A\ufeff", "")), normalize_name
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal number as a double. Return null for any other input."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null on overflow or for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in a bigint, such as ``2``, ``2.0`` or ``1e3``, without loss of precision."""
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = coalesce(
        regexp_extract(text, r"[eE](.+)", 1).try_cast("double"), lit(0.0)
    )
    significand = btrim(digits, lit("0"))
    trailing_zeros = exponent - scale + length(digits) - length(rtrim(digits, lit("0")))
    sign = when(text.startswith("-"), "-").otherwise("")
    expanded = concat(
        sign, significand, repeat(lit("0"), trailing_zeros.try_cast("int"))
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), text)
        .when(
            text.rlike(_DECIMAL_PATTERN),
            when(significand == "", "0").when(trailing_zeros.between(0, 18), expanded),
        )
        .try_cast("bigint")
    )


def parse_whole_numbers(fields: Column) -> Column:
    """Trim each element of a string array and apply ``parse_whole_number``."""
    return _parse_array(fields, parse_whole_number, "bigint", "[0-9+-]")


def parse_decimals(fields: Column) -> Column:
    """Trim each element of a string array and apply ``parse_decimal``."""
    return _parse_array(fields, parse_decimal, "double", "[0-9.+-]")


def _parse_array(
    fields: Column,
    parser: Callable[[Column], Column],
    element_type: str,
    safe_char_class: str,
) -> Column:
    """Parse a string array, casting it directly when it contains only characters in ``safe_char_class``.

    Most lines take this fast path, where a cast is equally strict and a single regex match covers all fields.
    """
    is_safe_to_cast = array_join(fields, "").rlike(
        rf"\A{safe_char_class}{{0,{_MAX_FINITE_DIGITS}}}+\z"
    )
    parsed_elements = transform(fields, lambda text: parser(trim(text)))
    return when(is_safe_to_cast, fields.try_cast(f"array<{element_type}>")).otherwise(
        parsed_elements
    )
