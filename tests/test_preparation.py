import datetime
from pathlib import Path

import pytest

from staycast.jobs.preparation import (
    explanation_sample,
    model_input_rows,
    split_bookings,
)
from staycast.operators.features import normalise_column_names, prepare_bookings
from staycast.schemas import BOOKING_COLUMNS, PREPARED_SCHEMA, SLICES
from staycast.sources.tables import create_small_df
from tests.made_up_tables import (
    INF,
    LONG_MAX,
    make_booking,
    make_bookings_df,
    make_learnable_bookings,
    write_tables,
)

CASES = [
    (
        {"arrivalhour": 18.125},
        {"minute": 8, "arrivaltime": datetime.datetime(2016, 1, 1, 18, 8)},
    ),
    ({"arrivalhour": 18.375}, {"minute": 22, "arrivaltimeofday": "evening"}),
    (
        {"arrivalhour": 14.995},
        {"minute": 60, "arrivaltime": None, "arrivaltimeofday": "afternoon"},
    ),
    (
        {"arrivalhour": 24.0},
        {"hour": 24, "arrivaltime": None, "arrivaltimeofday": None},
    ),
    ({"arrivalhour": 1e300}, {"arrivalhour": 1e300, "hour": None, "minute": None}),
    ({"arrivalmonth": 2, "arrivaldayofmonth": 30}, {"arrivaltime": None}),
    ({"arrivalmonth": 2**32 + 1}, {"arrivaltime": None}),
    ({"adults": 0}, {"totalguests": 0, "childrenratio": 0.0}),
    ({"children": 2.9}, {"children": 2, "totalguests": 4, "childrenratio": 0.5}),
    ({"children": 2.0**63}, {"children": None, "totalguests": None}),
    ({"weekendstays": LONG_MAX}, {"totalstaydays": None}),
    (
        {"country_income_euros_y1": 1e308, "country_income_euros_y2": -1e308},
        {"incomechange": None},
    ),
    (
        {"dailyrateeuros": -INF, "previousreservations": None},
        {"dailyrateeuros": None, "isrepeatguest": 0},
    ),
]


def test_feature_edge_cases(spark):
    prepared_df = prepare_bookings(
        make_bookings_df(
            spark,
            [make_booking(i, **overrides) for i, (overrides, _) in enumerate(CASES)],
        )
    )

    assert prepared_df.schema.simpleString() == PREPARED_SCHEMA.simpleString()
    for row in prepared_df.toArrow().to_pylist():
        expected = CASES[row["bookingid"]][1]
        assert {name: row[name] for name in expected} == expected


def test_accepts_export_headers_and_missing_company_column(spark):
    bookings_df = make_bookings_df(
        spark, [make_booking(1, percent_paid_in_advance=0.25)]
    )
    export_df = bookings_df.withColumnsRenamed(
        {"percent_paid_in_advance": "%PaidinAdvance", "bookingid": "BookingID"}
    )
    assert (
        prepare_bookings(export_df.drop("companyreservation")).collect()
        == prepare_bookings(bookings_df).collect()
    )


def test_rejects_column_names_that_collide_after_normalisation(spark):
    with pytest.raises(ValueError, match="adults"):
        normalise_column_names(
            spark.range(1).selectExpr("id AS Adults", "id AS `adults `")
        )


def test_rerunning_split_overwrites_all_six_tables(
    spark, sample_dir, workspace, tmp_path
):
    split_bookings(spark, sample_dir, workspace.root)
    split_bookings(
        spark,
        write_tables(tmp_path / "few", bookings=make_learnable_bookings(5)),
        workspace.root,
    )

    for table, columns in (
        ("features", list(BOOKING_COLUMNS[:-1])),
        ("labels", ["bookingid", "canceled"]),
    ):
        slice_dfs = [
            spark.read.parquet(workspace.path(f"split/{table}/slice={name}"))
            for name in SLICES
        ]
        assert [(df.columns, df.count()) for df in slice_dfs] == [
            (columns, 4),
            (columns, 0),
            (columns, 1),
        ]


def test_invalid_timestamp_in_staged_csv_becomes_null(spark, workspace):
    stage_dir = Path(workspace.path("stage"))
    stage_dir.mkdir(parents=True)
    # Synthetic data with one deliberately invalid timestamp.
    (stage_dir / "rows.csv").write_text(
        f"id,at\n{LONG_MAX},2016-03-13 02:30:00\n2,2016-02-30 10:00:00\n3,\n"
    )

    df = workspace.read_csv(
        "stage", create_small_df(spark, [], "id bigint, at timestamp_ntz").schema
    )

    assert df.selectExpr("id", "string(at)").collect() == [
        (LONG_MAX, "2016-03-13 02:30:00"),
        (2, None),
        (3, None),
    ]


def test_model_input_features_are_configurable(spark, sample_dir):
    assert model_input_rows(spark, sample_dir, ["hour", "adults"]).columns[4:] == [
        "hour",
        "adults",
    ]
    with pytest.raises(ValueError, match="cannot be model inputs"):
        model_input_rows(spark, sample_dir, ["adults", "canceled"])


def test_explanation_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = make_learnable_bookings(5000)
    samples = [
        sorted(
            explanation_sample(
                spark, write_tables(tmp_path / str(step), bookings=rows[::step])
            ).collect()
        )
        for step in (1, -1)
    ]

    assert samples[0] == samples[1]
    assert len({row.row_pos for row in samples[0]}) == 1000
    assert all(
        55 <= sum(row.row_pos // 400 == decile for row in samples[0]) <= 145
        for decile in range(10)
    )
