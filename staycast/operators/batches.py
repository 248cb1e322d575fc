"""Split a DataFrame into disjoint batches that together cover every row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, when, xxhash64

from staycast.functions.times import seconds_since_year_one


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split into chronological batches of roughly equal size. Rows with a null timestamp go into the first batch."""
    seconds = seconds_since_year_one(time_col)
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = (
        df.agg(percentile_approx(seconds, quantiles, 100 * num_batches)).first()[0]
        or []
    )
    batch_index = sum(
        (when(seconds > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_by_key(df: DataFrame, key_col: str, num_batches: int) -> list[DataFrame]:
    """Hash-partition into batches, so that rows with the same key are in the same batch."""
    return [
        df.filter(pmod(xxhash64(key_col), num_batches) == i) for i in range(num_batches)
    ]
