"""Small synthetic input tables for tests, far dirtier and more skewed than real data.

All text is synthetic, including the malformed CSV lines.
"""

import datetime
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.schemas import BOOKING_COLUMNS, MODEL_FEATURES, TABLE_SCHEMAS
from staycast.sources.tables import create_small_df

NAN, INF, LONG_MAX = math.nan, math.inf, 2**63 - 1

DEFAULT_BOOKING = dict.fromkeys(BOOKING_COLUMNS, 0) | {
    "arrivalyear": 2016,
    "arrivalmonth": 1,
    "arrivalweeknumber": 1,
    "arrivaldayofmonth": 1,
    "arrivalhour": 14.0,
    "weekdaystays": 2,
    "adults": 2,
    "dailyrateeuros": 100.0,
    "dailyrateusd": 110.0,
    "country_income_euros_y2": 20000.0,
    "country_income_euros_y1": 21000.0,
    "country_hdi_y1": 0.8,
}


def make_booking(bookingid: int, **overrides) -> dict:
    return {**DEFAULT_BOOKING, "bookingid": bookingid, **overrides}


def day(offset_days: float) -> datetime.datetime:
    return datetime.datetime(2016, 1, 1) + datetime.timedelta(days=offset_days)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_config_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return the rows of the small job configuration tables, keyed by table name."""
    table_names = ("quality_rules", "feature_columns", "forest_nodes", "model_versions")
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in table_names
    }


def make_bookings_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(
        spark,
        ([row[name] for name in BOOKING_COLUMNS] for row in rows),
        TABLE_SCHEMAS["bookings"],
    )


def make_learnable_bookings(count: int, seed: int = 1) -> list[dict]:
    """Generate valid bookings whose label is a noisy function of lead time and special requests."""
    rng = random.Random(seed)
    rows = []
    for bookingid in range(count):
        lead_time = rng.randrange(366)
        special_requests = rng.randrange(4)
        daily_rate = round(rng.uniform(40, 240), 2)
        rows.append(
            make_booking(
                bookingid,
                arrivalmonth=rng.randint(1, 12),
                arrivaldayofmonth=rng.randint(1, 28),
                arrivalhour=rng.choice([14.0, 15.25, 19.5]),
                weekdaystays=rng.randrange(6),
                bookingtoarrivaldays=lead_time,
                daysuntilconfirmation=rng.randint(0, lead_time // 4),
                specialrequests=special_requests,
                dailyrateeuros=daily_rate,
                dailyrateusd=round(1.1 * daily_rate, 2),
                canceled=int(
                    lead_time / 60 - special_requests - 2 + rng.gauss(0, 1) > 0
                ),
            )
        )
    return rows


def _dirty_booking(rng: random.Random, bookingid: int) -> dict:
    return make_booking(
        bookingid,
        arrivalyear=rng.choice([2016] * 12 + [2015, 1, 1500, 9999, 0, 10000, None]),
        arrivalmonth=rng.choice([1, 1, 1, 2, 3, 3, 10, 12, 0, 13, None]),
        arrivaldayofmonth=rng.choice([1, 13, 13, 29, 30, 31, 32, None]),
        arrivalhour=rng.choice(
            [
                14.0,
                14.0,
                2.5,
                6.0,
                18.125,
                18.375,
                14.995,
                24.0,
                -0.004,
                -1.0,
                NAN,
                INF,
                None,
            ]
        ),
        weekendstays=rng.choice([0, 1, 2, 2, 2, 2, None]),
        adults=rng.choice([0, 1, 2, -2, None]),
        children=rng.choice([0.0, 0.0, -0.0, 1.0, 2.9, -1.5, NAN, -INF, None]),
        babies=rng.choice([0, 0, 1]),
        firsttimeguest=rng.choice([0, 1, 1, -1, None]),
        partofgroup=rng.choice([0, 0, 0, 1, bookingid]),
        previousreservations=rng.choice([0, 0, 3, None]),
        previousstays=None,
        bookingtoarrivaldays=rng.randrange(500),
        specialrequests=rng.randrange(7),
        dailyrateeuros=rng.choice(
            [round(rng.uniform(-50, 300), 2)] * 6 + [0.0, -0.0, NAN, INF, None]
        ),
        dailyrateusd=1e6 + rng.randrange(100),
        canceled=rng.choice([0, 0, 0, 1, 1, 1, 2, -1, None]),
    )


def _bookings(rng: random.Random) -> list[dict]:
    rows = [_dirty_booking(rng, rng.randrange(330)) for _ in range(400)]
    # A third of the rows are duplicates of one booking, and the training split boundary falls among them.
    return (
        rows
        + [make_booking(7, arrivalmonth=12, arrivaldayofmonth=31, canceled=1)] * 200
    )


def _booking_lines() -> list[tuple]:
    raw_values = [
        "2.0",
        "1e3",
        "+7",
        "-0",
        ".5",
        "5.",
        "1.5",
        "12e-1",
        "120e-1",
        "1e999",
        "0x1F",
        "١٢",
        "1d",
    ]
    raw_values += [
        "NaN",
        "Infinity",
        "+",
        "-",
        ".",
        "1-",
        "+-1",
        "1.2.3",
        "007",
        "9" * 400,
    ]
    raw_values += [
        "9007199254740993",
        "9007199254740993.0",
        str(LONG_MAX),
        str(LONG_MAX + 1),
        " 4 ",
        "\t4",
        "NA",
        "",
    ]
    csv_files = {
        "numbers.csv": [
            "BookingID,Adults,Children",
            *(f"{i},{value},{value}" for i, value in enumerate(raw_values)),
        ],
        "quotes.csv": [
            '\ufeff"BOOKINGID", %PaidinAdvance ,Note',
            '1,0.5,"late, ""quiet"" room"',
            '"2","",""',
            f'3,1,"{"long, 部屋 " * 3000}"',
            '4,1,"never closed',
            '5,1,stray"quote',
            '6,1,"text"after',
            '7,1, "space first"',
            "8,1",
            "9,1,a,b",
            "",
            "x,1,",
            "BOOKINGID,%PaidinAdvance,Note",
            '10,"0,5",',
            '10,"0,5",',
        ],
        "full.csv": [
            ",".join(BOOKING_COLUMNS),
            ",".join(map(str, make_booking(1).values())),
        ],
        "collision.csv": [
            "bookingid,Adults,adults ,percent_paid_in_advance,%paidinadvance",
            "1,2,3,4,5",
        ],
        "broken_header.csv": ['"bookingid,adults', "1,2", ""],
        "no_id.csv": ["adults", "2", ""],
        "header_only.csv": ["bookingid,é"],
    }
    return [
        (name, 5 + 2 * i, line)
        for name, lines in csv_files.items()
        for i, line in enumerate(lines)
    ]


def _booking_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": i,
            "changed_at": day(rng.randrange(20)),
            "received_at": day(rng.randrange(60) / 2),
        }
        | _dirty_booking(
            rng, rng.choice([7, rng.randrange(300, 360), rng.randrange(300, 360)])
        )
        for i in range(150)
    ]
    return rows + rng.choices(rows, k=30)


def _prediction_log(rng: random.Random) -> list[tuple]:
    edge_case_scores = [0.0, -0.0, 0.5, 0.5, 1.0, 1.5, -0.1, NAN, None]
    rows = [
        (
            i,
            rng.choice([7, rng.randrange(80), rng.randrange(80)]),
            rng.choice([1, 1, 1, 2, 2, 3, 99]),
            day(rng.choice([0, 10, 40, 100])),
            rng.choice([0, 0, 1, 1, -1, None]),
            rng.choice([rng.random(), rng.choice(edge_case_scores)]),
        )
        for i in range(400)
    ]
    return [*rows, *rng.choices(rows, k=40), (400, 7, 4, day(0), 0, 0.3)]


def _tracking_runs(rng: random.Random) -> list[tuple]:
    parent_ids = {i: i - 1 for i in range(1, 20)} | dict.fromkeys(range(20, 70), 0)
    parent_ids |= {70: 71, 71: 72, 72: 70, 73: 70, 74: 74, 75: 999, 76: 75}
    tags = [
        None,
        [],
        [None, (None, "x"), ("k", None), ("k", "v"), ("k", "v")],
        [("Ü", "")],
    ]
    return [
        (
            f"run{i}",
            f"run{parent_ids[i]}" if i in parent_ids else None,
            rng.choice(["a", "A", "a ", "", "\U0001f600", "\uffee", None]),
            rng.choice(["training", "tuning", "tuning", "tuning", "Training", "drift"]),
            rng.choice(["risk", "risk", "risk", "Risk", "new", None]),
            rng.choice(["random_forest", "adaboost", None]),
            rng.choice(["FINISHED"] * 6 + ["FAILED", "failed"]),
            day(0),
            rng.choice(
                [
                    day(rng.randrange(12))
                    + datetime.timedelta(microseconds=rng.randrange(2))
                ]
                * 9
                + [None]
            ),
            rng.choice(tags),
        )
        for i in range(150)
    ]


def _run_metrics(rng: random.Random) -> list[tuple]:
    def make_metric_row(run_no: int, key: str) -> tuple:
        value = rng.choice([rng.randrange(-2, 30) / 30] * 5 + [0.0, NAN, INF])
        return (f"run{run_no}", key, value, day(rng.randrange(5)), rng.randrange(2))

    rows = [
        make_metric_row(
            rng.randrange(160), rng.choice(["f1_score_test"] * 3 + ["recall_test"])
        )
        for _ in range(400)
    ]
    rows += [
        make_metric_row(rng.choice([0, rng.randrange(160)]), "val_f1_score")
        for _ in range(300)
    ]
    return rows + rng.choices(rows, k=50)


def _run_params() -> list[tuple]:
    params_by_run = {
        "run1": {
            "rfe_selected": "['a', 'b', 'a']",
            "feature_importance_selected": "['c', 'b', 'cut",
            "n_features": "2",
        },
        "run2": {"mutual_info_selected": "['', 'A', 'a']", "n_features": "2\n"},
        "run3": {
            "rfe_selected": "[]",
            "n_features": "0",
            "a": "1",
            "a!": "None",
            "B": "x=y",
        },
        "run4": {"begin": " 2016-01-01 14:00:00 ", "end": "2016-01-13 14:00:00"},
        "run5": {"begin": "2016-01-01 14:00:01", "end": "2016-03-13 02:30:59"},
        "run6": {"begin": "0001-01-01 00:00:00", "end": "9999-12-31 23:59:59"},
        "run7": {"begin": "2016-03-01 00:00:00", "end": "2016-01-01 00:00:00"},
        "run8": {"begin": "2016-02-30 00:00:00", "end": "2016-12-31 24:00:00"},
        "run9": {"begin": "2016-01-13 14:00:10", "end": "2016-01-13 14:00:50"},
        "gone": {"end": "2016-1-1 00:00:00"},
    }
    return [
        (run_id, key, value)
        for run_id, params in params_by_run.items()
        for key, value in params.items()
    ] * 2


def forest_nodes(rng: random.Random) -> list[tuple]:
    """Generate node rows for two valid trees (one a chain of eight features) and for every kind of malformed saved tree."""
    max_thresholds = {
        "bookingtoarrivaldays": 500,
        "specialrequests": 6,
        "dailyrateeuros": 300,
        "arrivalmonth": 12,
    }
    nodes = []
    for node_no in range(1, 32):
        feature = rng.choice(list(max_thresholds))
        nodes.append(
            (
                1,
                node_no,
                feature,
                rng.randrange(max_thresholds[feature]),
                rng.randrange(50),
                rng.random(),
            )
        )
    for depth, feature in enumerate(MODEL_FEATURES[:9]):
        nodes.append(
            (
                2,
                2**depth,
                feature,
                [10, 3, 300, 4, 200, 150, 1e6 + 60, 1e9, 0][depth],
                90 - depth,
                0.9,
            )
        )
        nodes += [(2, 2**depth + 1, None, None, 5 + depth, depth / 10)] if depth else []
    malformed_nodes = [
        (3, 1, "roomnumber", 5.0, 10, 0.5),
        (3, 2, None, None, 5, 1.0),
        (3, 3, "arrivalhour", NAN, 5, 0.5),
        (3, 6, None, None, 0, 0.1),
        (3, 7, "specialrequests", None, 0, 0.5),
        (3, 14, None, None, 3, 0.2),
        (3, 15, "arrivalmonth", 6.0, 0, 0.7),
        (3, 30, None, None, 1, 0.0),
        (4, 1, None, None, 9, 0.45),
        (5, 2, None, None, 9, 1.0),
        (5, 3, None, None, 9, 1.0),
    ]
    return nodes + malformed_nodes


def _feature_columns() -> list[tuple]:
    groups = {
        "categorical_features": [
            "bookingid",
            "arrivaltime",
            "arrivaltimeofday",
            "isrepeatguest",
            "partofgroup",
        ],
        "numerical_features": [
            "bookingtoarrivaldays",
            "partofgroup",
            "adults",
            "dailyrateusd",
            "country_hdi_y1",
        ],
        "guest_features": [
            "bookingid",
            "Adults",
            "children",
            "previousstays",
            "dailyrateusd",
            "roomnumber",
        ],
        "target": ["canceled", "bookingid"],
        "../nothing here": ["roomnumber"],
    }
    descriptions = [None, 'the "né" column\'s note', ""]
    return [
        (group, i // 2, name, descriptions[i % 3])
        for group in groups
        for i, name in enumerate(groups[group])
    ]


def _quality_rules() -> list[dict]:
    def make_rule(kind: str, column: str | None = None, **params) -> dict:
        return {"rule_kind": kind, "column_name": column, **params}

    value_rules = [
        make_rule(
            "be_between",
            "dailyrateeuros",
            min_value=0.0,
            strict_min=True,
            max_value=NAN,
        ),
        make_rule(
            "be_between",
            "bookingtoarrivaldays",
            min_value=-INF,
            max_value=365.0,
            strict_max=True,
        ),
        make_rule("be_between", "adults"),
        make_rule(
            "be_in_set",
            "children",
            value_set=["0", "1.0", None, "two", *map(str, range(10, 30))],
        ),
        make_rule("not_be_null", "arrivalhour"),
        make_rule("be_unique", "bookingid"),
        make_rule("be_of_type", "children", type_name="int64"),
        make_rule("be_between", "Adults", min_value=0.0),
        make_rule("not_be_null"),
        make_rule("match_pattern", "bookingid"),
    ]
    text_rules = [
        make_rule(
            "be_in_set",
            "arrivaltimeofday",
            value_set=["afternoon", "Evening", "it's", "\\", None],
        ),
        make_rule("be_between", "arrivaltime", min_value=0.0),
    ]
    schema_rules = [
        make_rule("match_ordered_list", value_set=["bookingid", "canceled"]),
        make_rule("match_ordered_list"),
        make_rule("column_count", min_value=2.0),
        make_rule("column_count"),
    ]
    suites = {
        "raw": value_rules,
        "label": [
            make_rule("be_in_set", "canceled", value_set=["0", "1"]),
            schema_rules[0],
        ],
        "prepared": value_rules + text_rules,
        "audit": [
            *value_rules,
            *schema_rules,
            make_rule("be_unique", "dailyrateeuros"),
            make_rule("distinct_in_set", "babies"),
        ],
        "guest_features": value_rules,
        "categorical_features": text_rules,
        "target": schema_rules,
        "../nothing here": schema_rules,
    }
    all_rules = [
        {"suite": suite, **rule} for suite, rules in suites.items() for rule in rules
    ]
    return [{"rule_id": 40 - i, **rule} for i, rule in enumerate(all_rules)]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(0)
    outcomes = [
        (
            rng.randrange(70),
            rng.choice([0, 1, 1, 2, None]),
            day(rng.choice([10, 45, 55.5])),
        )
        for _ in range(150)
    ]
    return write_tables(
        folder,
        bookings=_bookings(rng),
        booking_lines=_booking_lines(),
        booking_updates=_booking_updates(rng),
        booking_outcomes=[
            *outcomes,
            (7, 0, day(60)),
            (7, 1, day(60)),
            (999, 1, day(0)),
        ],
        prediction_log=_prediction_log(rng),
        tracking_runs=_tracking_runs(rng),
        run_metrics=_run_metrics(rng),
        run_params=_run_params(),
        model_versions=[
            (1, "risk", 1, "run1", day(0), "champion"),
            (2, "risk", 4, "run3", day(1), "champion"),
            (3, "risk", 5, "run3", day(2), "candidate"),
            (4, "risk", 6, None, day(3), "Champion"),
            (5, "risk", 7, "run20", day(3), None),
            (6, "Risk", 1, "run21", day(0), None),
            (7, "retired", 2, None, day(0), "champion"),
        ],
        forest_nodes=forest_nodes(rng),
        feature_columns=_feature_columns(),
        quality_rules=_quality_rules(),
    )
