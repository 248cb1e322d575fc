"""Synthetic data for tree training tests."""

from pyspark.sql import DataFrame, SparkSession

FEATURES = ["strong", "weak", "idle"]


def make_noisy_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate noisily labeled rows. Each feature's cardinality is below the bin count, so all learners see the same thresholds."""
    cardinalities = zip(FEATURES, (29, 23, 31), strict=True)
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS row_pos", *(f"pmod(hash(id, {n}), {n}) {x}" for x, n in cardinalities)
    )
    return df.selectExpr(
        "*", "bigint(pmod(hash(row_pos), 130) < 10 + 3 * strong + weak) AS canceled"
    )


def predict_probabilities(model, df: DataFrame) -> list[float]:
    return [
        probability
        for _, probability in sorted(
            model.with_probability(df).select("row_pos", "probability").collect()
        )
    ]
