"""Compare approximate and numerically sensitive operators against brute-force results."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from staycast.jobs.drift import numeric_drift_approx
from staycast.jobs.monitoring import roc_auc_approx
from staycast.jobs.profiling import (
    distinct_counts_approx,
    profile_numeric_approx,
    slice_fingerprints,
)
from staycast.operators import profiles
from staycast.operators.evaluation import compute_approx_roc_auc
from staycast.operators.intervals import sum_per_window
from staycast.sources.tables import read_table, create_small_df
from tests.comparison import brute_force_auc, run_sql


def test_approx_quartiles_are_within_rank_error(spark):
    values = np.random.default_rng(0).lognormal(size=60_000)
    values[::3] = 1.0
    row = profiles.compute_approx_profile(
        spark.createDataFrame(pd.DataFrame({"x": values})).repartition(7), ["x"]
    ).first()

    for name, quantile in profiles.QUARTILES.items():
        assert (values < row[name]).mean() <= quantile + 0.001
        assert (values <= row[name]).mean() >= quantile - 0.001


def test_approx_profile_is_exact_except_for_quartiles(spark, hostile_dir):
    bookings_pdf = (
        run_sql(hostile_dir, "FROM bookings")
        .to_pandas()
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    actual = (
        profile_numeric_approx(spark, hostile_dir)
        .toPandas()
        .set_index("column_name")
        .loc[bookings_pdf.columns]
    )
    expected = bookings_pdf.agg(["count", "mean", "std", "min", "max"]).T
    np.testing.assert_allclose(
        actual.drop(columns=list(profiles.QUARTILES)), expected, atol=1e-9
    )


def test_approx_distinct_counts_are_within_tolerance(spark, hostile_dir):
    features = run_sql(hostile_dir, "FROM @prepare_features")
    for row in distinct_counts_approx(spark, hostile_dir).collect():
        values = features[row.column_name].drop_null().to_pylist()
        assert (row.value_count, row.null_count) == (
            len(values),
            features.num_rows - len(values),
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
    assert profiles.compute_completeness(
        spark.range(300_000), ["id"]
    ).first().distinct_estimate == pytest.approx(3e5, rel=0.05)


def test_approx_weekly_drift_is_close_to_exact_ks_statistic(spark, hostile_dir):
    weekly_sql = "SELECT *, date_trunc('week', arrivaltime)::DATE AS period FROM @prepared_numbers"
    expected = run_sql(
        hostile_dir,
        f"WITH timed_numbers AS ({weekly_sql}) FROM @ks_by_period ORDER BY 1, 2",
    )
    actual = (
        numeric_drift_approx(spark, hostile_dir)
        .orderBy("week_start", "column_name")
        .toArrow()
    )

    assert [column.to_pylist() for column in actual.columns[:4]] == [
        column.to_pylist() for column in expected.columns[:4]
    ]
    np.testing.assert_allclose(actual["ks_estimate"], expected["distance"], atol=0.01)


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6_000)
    scores = 0.5 + 1e-9 * (labels + rng.normal(size=len(labels)))
    predictions_df = spark.createDataFrame(
        pd.DataFrame({"model": 1, "canceled": labels, "score": scores})
    ).repartition(5)

    estimate = compute_approx_roc_auc(predictions_df, ["model"]).first().auc_estimate

    assert estimate == pytest.approx(brute_force_auc(labels, scores), abs=0.005)


def test_approx_monthly_auc_is_close_to_exact_auc(spark, hostile_dir):
    month_expr = "date_trunc('month', scored_at)::DATE AS month"
    predictions = run_sql(
        hostile_dir,
        f"SELECT *, {month_expr} FROM @labeled_predictions WHERE score BETWEEN 0 AND 1",
    )
    groups = dict(list(predictions.to_pandas().groupby(["version_id", "month"])))

    actual = roc_auc_approx(spark, hostile_dir).collect()

    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row.version_id, row.month_start]
        assert (row.positives, row.negatives) == (
            group.canceled.sum(),
            (1 - group.canceled).sum(),
        )
        exact_auc = (
            brute_force_auc(group.canceled, group.score)
            if row.positives and row.negatives
            else None
        )
        assert row.auc_estimate == pytest.approx(exact_auc, abs=0.005)


def test_window_sums_match_brute_force_scan(spark):
    rng = np.random.default_rng(0)
    base_time = datetime.datetime(2016, 1, 1)

    def to_timestamp(seconds) -> datetime.datetime:
        return base_time + datetime.timedelta(seconds=int(seconds))

    timestamps = [to_timestamp(60 * minute) for minute in rng.integers(0, 9_000, 3_000)]
    starts = rng.integers(0, 18_000, 200) * 30
    lengths = 30 * (2 ** rng.uniform(0, 14, 200)).astype(int)
    windows = [
        (to_timestamp(start), to_timestamp(start + length - 30))
        for start, length in zip(starts, lengths, strict=True)
    ]

    sums_df = sum_per_window(
        create_small_df(
            spark, windows, "window_begin timestamp_ntz, window_end timestamp_ntz"
        ),
        create_small_df(spark, [(ts,) for ts in timestamps], "time timestamp_ntz"),
        "time",
        {"rows": lit(1)},
    )

    for row in sums_df.toArrow().to_pylist():
        assert (row["rows"] or 0) == sum(
            row["window_begin"] <= ts <= row["window_end"] for ts in timestamps
        )


def test_digest_ignores_row_order_but_detects_content_changes(spark):
    rows = [(1, 5, None), (2, 6, 7)]
    variants = {
        "same": rows,
        "reversed": rows[::-1],
        "changed": [(1, 4, None), rows[1]],
        "moved": [(1, None, 5), rows[1]],
        "swapped": [rows[0], (2, 7, 6)],
        "copied twice": [*rows, rows[0], rows[0]],
    }
    all_rows = [
        (name, None, *row)
        for name, variant_rows in variants.items()
        for row in variant_rows
    ]
    df = create_small_df(
        spark,
        all_rows,
        "variant string, arrivaltime timestamp_ntz, bookingid long, a long, b long",
    )

    digests = dict(
        profiles.compute_fingerprints(df, {"variant": list(variants)})
        .select("variant", "digest")
        .collect()
    )

    assert digests.pop("reversed") == digests["same"]
    assert len(set(digests.values())) == len(digests)


def test_fingerprints_are_logged_as_run_params(spark, hostile_dir, workspace):
    actual = (
        slice_fingerprints(spark, hostile_dir, workspace.root).toArrow().to_pylist()
    )

    select_list = (
        "slice, count(*), count(DISTINCT bookingid), min(arrivaltime), max(arrivaltime)"
    )
    expected = run_sql(
        hostile_dir, f"SELECT {select_list} FROM @prepared_rows GROUP BY slice"
    ).to_pylist()
    columns = ("slice", "row_count", "id_count", "first_arrival", "last_arrival")
    assert {tuple(map(row.get, columns)) for row in actual} == {
        tuple(row.values()) for row in expected
    }
    logged_params = dict(
        read_table(spark, workspace.root, "run_params").drop("run_id").collect()
    )
    assert all(
        logged_params[f"{row['slice']}_digest"] == row["digest"] for row in actual
    )
