"""Column profiling: summary statistics, quartiles, histograms, distinct counts and fingerprints.

All columns of a table are profiled in the same scan. They are unpivoted to long format, which partial aggregation
reduces to a few rows per column before the shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from staycast.functions.fragments import (
    typed_array,
    as_finite_double,
    name_at,
    quoted,
    text_literal,
)
from staycast.operators.ordering import OrderedGroups
from staycast.schemas import EVENT_TIME, KEY, SLICES
from staycast.sources.tables import create_small_df

# Maps each string grouping column to all of its values. Listing the values bounds the size of the result and
# lets empty groups appear in it.
Groups = Mapping[str, Sequence[str]]

WHOLE_TABLE: Groups = {}
PER_SLICE: Groups = {"slice": SLICES}

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PROFILE_COLUMNS = (
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
HISTOGRAM_BUCKETS = 20
# Keeps the normalized rank error of a quantile below 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 10_000
DISTINCT_SKETCH_BITS = 15

_NO_OP_COALESCE_PARTITIONS = 10_000_000


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_no`` and a double ``value``, replacing non-finite values with null."""
    return unpivot_expressions(
        df, _measurement_expressions(df, columns), "double", id_columns
    )


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``unpivot_numeric``, but cast every value to string."""
    return unpivot_expressions(
        df, [f"string({quoted(name)})" for name in columns], "string", id_columns
    )


def _measurement_expressions(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [as_finite_double(name, df.schema[name].dataType) for name in columns]


def unpivot_expressions(
    df: DataFrame,
    value_exprs: Sequence[str],
    value_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and SQL expression, with the expression's index as ``column_no`` and its ``value``.

    The coalesce moves no data but ends the whole-stage codegen stage. The explode loop, which runs dozens of times per
    row, is then compiled separately from the long code that computes the values, and is short enough for the JIT.
    """
    cell_columns = [f"cell_{i}" for i in range(len(value_exprs))]
    wide_df = (
        df.selectExpr(*id_columns, *value_exprs)
        .toDF(*id_columns, *cell_columns)
        .coalesce(_NO_OP_COALESCE_PARTITIONS)
    )
    return wide_df.selectExpr(
        *id_columns,
        f"posexplode({typed_array(cell_columns, value_type)}) AS (column_no, value)",
    )


def with_column_names(
    unpivoted_df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding column name."""
    return unpivoted_df.withColumn(
        "column_no", F.expr(name_at(columns, "column_no"))
    ).withColumnRenamed("column_no", output_column)


def count_values(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct non-null ``value`` in an unpivoted table, by ``column_name``."""
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy(*unpivoted_df.columns)
        .agg(count("*").alias("row_count"))
    )
    return with_column_names(counts_df, columns)


def compute_exact_profile(
    df: DataFrame, columns: Sequence[str], groups: Groups = WHOLE_TABLE
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles of each column's finite values.

    Quartiles are derived from cumulative counts of the distinct values. Spark's built-in exact percentile would hold
    all distinct values of a column in one task.
    """
    keys = [*groups, "column_name"]
    ordered_counts = OrderedGroups(
        count_values(
            unpivot_numeric(_filter_to_groups(df, groups), columns, [*groups]), columns
        ),
        keys,
        ["value"],
    )
    totals_df = ordered_counts.rows.groupBy(*keys).agg(
        F.expr("sum(row_count) AS value_count"),
        F.expr(
            "IF(count(*) = 1, min(value), sum(value * row_count) / sum(row_count)) AS mean_value"
        ),
    )
    profile_df = (
        ordered_counts.with_earlier(sums={"smaller": "row_count"})
        .join(broadcast(totals_df), keys)
        .groupBy(*keys, "value_count", "mean_value")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(row_count * pow(value - mean_value, 2)), value_count - 1)) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_keys(
        profile_df, {**groups, "column_name": columns}, ["value_count"]
    )


def _interpolated_quantile(probability: float) -> Column:
    position = f"({probability}D * (value_count - 1))"
    low, high = (
        f"max(IF(smaller <= {round_func}({position}), value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * ({position} - floor({position}))")


def _summary_aggregates() -> list[Column]:
    """Return constant-memory aggregates over the unpivoted ``value`` column."""
    return [
        F.expr("count(value) AS value_count"),
        F.expr("avg(value) AS mean_value"),
        F.expr(
            "IF(count(value) > 1 AND min(value) = max(value), 0D, stddev_samp(value)) AS std_value"
        ),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]


def compute_summary_stats(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute value and null counts, mean, sample standard deviation, min and max per group and column.

    Also supports streaming DataFrames.
    """
    value_count, *other_aggs = _summary_aggregates()
    null_count = F.expr("count(*) - count(value) AS null_count")
    grouped = unpivot_numeric(df, columns, group_by).groupBy(*group_by, "column_no")
    return with_column_names(grouped.agg(value_count, null_count, *other_aggs), columns)


def compute_approx_profile(
    df: DataFrame, columns: Sequence[str], groups: Groups = WHOLE_TABLE
) -> DataFrame:
    """Like ``compute_exact_profile``, but approximate the quartiles, shuffling only one KLL sketch per column and task."""
    sketch = kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE)
    quartiles = [
        when(
            count("value") > 0, kll_sketch_get_quantile_double(sketch, lit(probability))
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    profile_df = (
        unpivot_numeric(_filter_to_groups(df, groups), columns, [*groups])
        .groupBy(*groups, "column_no")
        .agg(*_summary_aggregates(), *quartiles)
        .select(*groups, "column_no", *PROFILE_COLUMNS)
    )
    return _fill_missing_keys(
        with_column_names(profile_df, columns),
        {**groups, "column_name": columns},
        ["value_count"],
    )


def compute_text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, distinct count and mode of each column cast to string. Ties go to the smallest string."""
    most_frequent = F.min(struct((-col("row_count")).alias("rarity"), "value"))
    profile_df = (
        count_values(unpivot_as_strings(df, columns), columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            count("*").alias("unique_count"),
            most_frequent["value"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    return _fill_missing_keys(
        profile_df, {"column_name": columns}, ["value_count", "unique_count"]
    )


def compute_completeness(
    df: DataFrame, columns: Sequence[str], groups: Groups = WHOLE_TABLE
) -> DataFrame:
    """Compute exact value and null counts per column, plus a HyperLogLog estimate of the distinct count."""
    hash_exprs = [
        f"IF(isnull({name}), NULL, xxhash64({name}))" for name in map(quoted, columns)
    ]
    counts_df = (
        unpivot_expressions(
            _filter_to_groups(df, groups), hash_exprs, "bigint", [*groups]
        )
        .groupBy(*groups, "column_no")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("count(*) - count(value) AS null_count"),
            F.expr("count(value) / count(*) AS completeness"),
            hll_sketch_estimate(hll_sketch_agg("value", DISTINCT_SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )
    key_values = {**groups, "column_name": columns}
    return _fill_missing_keys(
        with_column_names(counts_df, columns),
        key_values,
        ["value_count", "null_count", "distinct_estimate"],
    )


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    groups: Groups = WHOLE_TABLE,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Count rows per non-empty bucket: equal-width buckets for numeric columns, one bucket per value for strings.

    To skip the min/max scan, pass ``compute_summary_stats`` of the numeric columns by the same groups as ``summary_df``.
    """
    df = _filter_to_groups(df, groups)
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]

    ranges_df = (
        _compute_value_ranges(df, numeric_columns, groups)
        if summary_df is None
        else _value_ranges_from_summary(summary_df, numeric_columns, groups)
    )
    bucket_index = (
        f"floor(({HISTOGRAM_BUCKETS} * (value - span.low)) / (span.high - span.low))"
    )
    bucket = F.expr(
        f"IF(span.low = span.high, 0, least({bucket_index}, {HISTOGRAM_BUCKETS - 1})) AS bucket"
    )
    numeric_counts_df = (
        unpivot_numeric(df, numeric_columns, [*groups])
        .filter("value IS NOT NULL")
        .join(broadcast(ranges_df), [*groups, "column_no"])
        .groupBy(*groups, "column_no", bucket)
        .agg(
            F.expr("min(span.low) AS low"),
            F.expr("max(span.high) AS high"),
            count("*").alias("row_count"),
        )
        .withColumn("bucket", col("bucket").cast("string"))
    )
    string_counts_df = count_values(
        unpivot_as_strings(df, string_columns, [*groups]), string_columns
    ).withColumnRenamed("value", "bucket")
    return with_column_names(numeric_counts_df, numeric_columns).unionByName(
        string_counts_df, allowMissingColumns=True
    )


def _compute_value_ranges(
    df: DataFrame, columns: Sequence[str], groups: Groups
) -> DataFrame:
    """Compute the min and max finite value per group and ``column_no``, as a ``span`` struct."""
    value_exprs = _measurement_expressions(df, columns)
    min_max_sql = typed_array(
        (f"struct(min({expr}), max({expr}))" for expr in value_exprs),
        "struct<low: double, high: double>",
    )
    ranges_df = df.groupBy(*groups).agg(F.expr(min_max_sql).alias("spans"))
    return ranges_df.selectExpr(*groups, "posexplode(spans) AS (column_no, span)")


def _value_ranges_from_summary(
    summary_df: DataFrame, columns: Sequence[str], groups: Groups
) -> DataFrame:
    """Like ``_compute_value_ranges``, but derive the ranges from ``compute_summary_stats`` output."""
    column_no = f"int(array_position({typed_array(map(text_literal, columns), 'string')}, column_name)) - 1 AS column_no"
    return summary_df.selectExpr(
        *groups, column_no, "struct(min_value AS low, max_value AS high) AS span"
    )


def compute_fingerprints(df: DataFrame, groups: Groups = PER_SLICE) -> DataFrame:
    """Compute the counts, schema, time range and content digest of each group of a prepared table.

    The digest sums row hashes, so it ignores row order but detects added duplicates. Hashing skips nulls, so null
    flags are hashed as well; otherwise a value could shift into an adjacent null column undetected.
    """
    fields = [field for field in df.schema if field.name not in groups]
    hash_args = ", ".join(
        f"isnull({quoted(field.name)}), {quoted(field.name)}" for field in fields
    )
    totals_df = df.groupBy(*groups).agg(
        count("*").alias("row_count"),
        count_distinct(KEY).alias("id_count"),
        F.min(EVENT_TIME).alias("first_arrival"),
        F.max(EVENT_TIME).alias("last_arrival"),
        F.expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0))) AS hash_sum"),
    )
    names_sql = typed_array((text_literal(field.name) for field in fields), "string")
    types_sql = typed_array(
        (text_literal(field.dataType.simpleString()) for field in fields), "string"
    )
    return _fill_missing_keys(totals_df, groups, ["row_count", "id_count"]).selectExpr(
        *groups,
        "row_count",
        "id_count",
        f"{names_sql} AS column_names",
        f"{types_sql} AS column_types",
        "first_arrival",
        "last_arrival",
        f"md5(concat_ws(',', {names_sql}, {types_sql}, string(row_count), string(hash_sum))) AS digest",
    )


def _filter_to_groups(df: DataFrame, groups: Groups) -> DataFrame:
    for name, values in groups.items():
        df = df.filter(col(name).isin(*values))
    return df


def _fill_missing_keys(
    df: DataFrame, key_values: Groups, count_columns: list[str]
) -> DataFrame:
    """Return one row per combination of key values, with zero counts for combinations missing from ``df``."""
    all_keys_df = create_small_df(
        df.sparkSession,
        product(*key_values.values()),
        ", ".join(f"{name} string" for name in key_values),
    )
    return all_keys_df.join(df, list(key_values), "left").fillna(0, count_columns)
