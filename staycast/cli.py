"""Command-line interface: list jobs, run a job, load CSV exports, or score bookings."""

import argparse
import datetime
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, get_args

from staycast.catalog import JOBS
from staycast.jobs.loading import load_lines
from staycast.jobs.serving import score_with_registered
from staycast.models.lifecycle import MODEL_NAME
from staycast.models.selection import SelectionSettings
from staycast.operators.run_history import CHAMPION_ALIAS
from staycast.plans.settings import RunSettings
from staycast.session import build_session
from staycast.sources.export_files import read_export_lines
from staycast.sources.workspace import Workspace

# Deserializers for argument types that JSON cannot represent natively.
_CONVERTERS = {
    RunSettings: RunSettings.from_document,
    SelectionSettings: lambda config: SelectionSettings(**config),
    datetime.date: datetime.date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "load":
        spark = build_session(args.master)
        result_df = load_lines(
            read_export_lines(spark, args.files), Workspace(spark, args.output)
        )
    elif args.command == "score":
        spark = build_session(args.master)
        workspace = Workspace(spark, args.output)
        bookings_df = spark.read.parquet(args.bookings)
        version = int(args.version) if args.version.isdecimal() else args.version
        result_df = score_with_registered(workspace, bookings_df, args.model, version)
    else:
        overrides = [
            *args.set,
            *([f"output_dir={json.dumps(args.output)}"] if args.output else []),
        ]
        try:
            job_kwargs = _build_job_arguments(JOBS[args.job], overrides)
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
        result_df = JOBS[args.job](build_session(args.master), args.data, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder for what the job stores")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job, as JSON, as plain text, or as @FILE for a JSON file",
    )

    load_parser = subparsers.add_parser(
        "load", help="read CSV exports into a bookings table"
    )
    load_parser.add_argument("files", help="a file, a folder or a pattern")
    load_parser.add_argument(
        "--output", required=True, help="folder for the bookings and the rejected lines"
    )

    score_parser = subparsers.add_parser(
        "score", help="score a Parquet table of bookings with a registered model"
    )
    score_parser.add_argument("bookings", help="a Parquet file or folder")
    score_parser.add_argument(
        "--output",
        required=True,
        help="folder that holds the registry and gets the scored rows",
    )
    score_parser.add_argument(
        "--model", default=MODEL_NAME, help="the model's registered name"
    )
    score_parser.add_argument(
        "--version", default=CHAMPION_ALIAS, help="a version number or an alias"
    )

    for subparser in (run_parser, load_parser, score_parser):
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet, instead of showing its first rows",
        )
    return parser


def _build_job_arguments(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    kwargs = {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no argument {name!r}; it takes {list(parameters) or 'none'}"
            )
        param_types = get_args(parameters[name].annotation) or [
            parameters[name].annotation
        ]
        converter = next(
            (_CONVERTERS[type_] for type_ in param_types if type_ in _CONVERTERS),
            lambda value: value,
        )
        kwargs[name] = converter(_parse_value(raw_value))
    return kwargs


def _parse_value(raw_value: str) -> Any:
    if raw_value.startswith("@"):
        return json.loads(Path(raw_value[1:]).read_text(encoding="utf-8"))
    try:
        return json.loads(raw_value)
    except ValueError:
        return raw_value
