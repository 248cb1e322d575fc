"""Builders for Spark SQL expression strings.

Expressions repeated over dozens of columns or rules are built as SQL strings: a string takes one call from Python
to the JVM, whereas the equivalent tree of ``Column`` objects takes thousands.
"""

from collections.abc import Iterable

from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, DoubleType | FloatType)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number_literal(value: float) -> str:
    """Build a full-precision double literal. Infinities are supported."""
    return f"double('{float(value)!r}')"


def text_literal(value: str) -> str:
    """Build a hex-encoded string literal, so that SQL parser settings cannot affect its value."""
    return f"string(X'{value.encode().hex()}')"


def typed_array(elements: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def name_at(names: Iterable[str], index: str) -> str:
    """Look up a name by zero-based index. Long-format tables store indexes, which hash faster than names."""
    return f"get({typed_array(map(text_literal, names), 'string')}, {index})"


def finite_or_null(expression: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({expression}) < double('inf') THEN {expression} END"


def nan_as_null(name: str, data_type: DataType) -> str:
    """Reference a column, replacing NaN with null if it is floating-point."""
    return f"nanvl({quoted(name)}, NULL)" if is_floating(data_type) else quoted(name)


def as_finite_double(name: str, data_type: DataType) -> str:
    """Cast a numeric column to double, with non-finite values as null. Adding zero normalizes -0.0 to 0.0."""
    value = f"double({quoted(name)})"
    return f"{finite_or_null(value)} + 0D" if is_floating(data_type) else value
