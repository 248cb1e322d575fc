"""Test jobs on small inputs with hand-computed expected results, independently of the reference SQL."""

import datetime
import math

import pytest

from staycast.catalog import JOBS
from tests.made_up_tables import make_booking, day, write_tables

FEBRUARY = datetime.date(2016, 2, 1)

# Bookings 1 and 2 are canceled (2 via a later correction), 3 and 4 are not, and 5 has no valid label.
OUTCOMES = [
    (1, 1, day(1)),
    (2, 0, day(1)),
    (2, 1, day(2)),
    (3, 0, day(1)),
    (4, 0, day(1)),
    (5, 2, day(1)),
]
PREDICTIONS = [
    (i, i, 7, day(0), int(score > 0.5), score)
    for i, score in enumerate([0.9, 0.6, 0.6, 0.1, 0.8], 1)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, where: str = "true", **tables) -> list[tuple]:
        return sorted(
            map(
                tuple,
                JOBS[job](spark, write_tables(tmp_path / job, **tables))
                .filter(where)
                .collect(),
            )
        )

    return run_job


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def make_ordered_bookings(*overrides: dict) -> list[dict]:
    """Build bookings in arrival order. Given ten, the split is eight train, one validation and one test."""
    return [
        make_booking(i, arrivaldayofmonth=i + 1) | override
        for i, override in enumerate(overrides)
    ]


def test_detects_numeric_and_categorical_drift(run):
    rows = [make_booking(i) for i in range(8)]
    rows += [
        make_booking(8 + i, arrivalmonth=2, specialrequests=3, partofgroup=i % 2)
        for i in range(4)
    ]
    expected_psi = -0.5 * math.log(0.5) + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    window = datetime.datetime(2016, 2, 1), datetime.datetime(2016, 2, 29, 23, 59, 59)

    assert run("numeric_drift", "drifted", bookings=rows) == [
        (FEBRUARY, "specialrequests", 8, 4, 1.0, True)
    ]
    drifted_rows = run("categorical_drift", "drifted", bookings=rows)
    assert drifted_rows == approx_rows(
        (FEBRUARY, "partofgroup", 8, 4, 0.5, expected_psi, True)
    )
    assert run("monthly_dataset_drift", bookings=rows) == approx_rows(
        (*window, 4, 35, 2, 2 / 35, False)
    )


def test_slice_stability_bins_by_training_deciles(run):
    rows = make_ordered_bookings(
        *({"specialrequests": count} for count in (0, 0, 0, 0, 1, 1, 1, 1, 1, 5))
    )
    empty_bin_psi = (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert run(
        "slice_stability", "feature = 'specialrequests'", bookings=rows
    ) == approx_rows(
        (
            "test",
            "specialrequests",
            1,
            1,
            2 * empty_bin_psi + 0.9999 * math.log(10_000),
        ),
        ("val", "specialrequests", 1, 0, empty_bin_psi + 0.5 * math.log(2)),
    )


def test_infers_float_for_integer_column_with_missing_value(run):
    lines = [
        ("f", i, text)
        for i, text in enumerate(["A,b,c", "1,2,3.5", "-2,NA,x", "cut,off"])
    ]
    assert run("csv_type_inference", booking_lines=lines) == [
        ("f", 1, "a", "int64", 0, 2, 0),
        ("f", 2, "b", "float64", 1, 1, 0),
        ("f", 3, "c", "object", 0, 1, 1),
    ]


def test_evaluates_served_predictions_against_latest_labels(run):
    tables = {"prediction_log": PREDICTIONS * 2, "booking_outcomes": OUTCOMES}
    assert run("confusion_matrices", **tables) == [
        (7, 0, 0, 1),
        (7, 0, 1, 1),
        (7, 1, 0, 0),
        (7, 1, 1, 2),
    ]
    assert run("classification_metrics", **tables) == approx_rows(
        (7, 2, 1, 0, 1, 0.75, 2 / 3, 1.0, 0.8)
    )
    assert run("roc_auc", **tables) == [(7, 2, 2, 3.5 / 4)]
    assert run("threshold_curves", **tables) == approx_rows(
        (7, 0.1, 2, 2, 1.0, 1.0, 0.5, 2 / 3, False),
        (7, 0.6, 2, 1, 1.0, 0.5, 2 / 3, 0.8, True),
        (7, 0.9, 1, 0, 0.5, 0.0, 1.0, 2 / 3, False),
    )


def test_training_always_replaces_champion_and_tuning_only_if_better(run):
    runs = [
        ("a", "tuning", 0.6),
        ("b", "tuning", 0.6),
        ("c", "training", 0.4),
        ("d", "tuning", 0.5),
    ]
    finished_runs = [
        (name, None, name, kind, "m", None, "FINISHED", day(0), day(1), [])
        for name, kind, _ in runs
    ]
    metrics = [(name, "f1_score_test", f1, day(1), 0) for name, _, f1 in runs]
    assert run(
        "champion_history", tracking_runs=finished_runs, run_metrics=metrics
    ) == [
        ("a", "m", 0.6, "promoted", None, "a", 0.6),
        ("b", "m", 0.6, "unchanged", 0.6, "a", 0.6),
        ("c", "m", 0.4, "installed", 0.6, "c", 0.4),
        ("d", "m", 0.5, "promoted", 0.4, "d", 0.5),
    ]
