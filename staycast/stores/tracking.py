"""Run tracking for this library's own jobs.

Records are appended to ``tracking_runs``, ``run_params`` and ``run_metrics`` in the workspace. These use the same
schemas as the input tables of those names, so jobs that analyze run history can also read an output folder.
"""

import datetime
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from staycast.schemas import TABLE_SCHEMAS
from staycast.session import run_concurrently
from staycast.sources.tables import create_small_df
from staycast.sources.workspace import Workspace


def now() -> datetime.datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None)


@dataclass
class Run:
    """A single execution of a job or one of its steps."""

    name: str
    job_kind: str
    model_name: str | None = None
    model_family: str | None = None
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    status: str = "RUNNING"
    started_at: datetime.datetime = field(default_factory=now)
    ended_at: datetime.datetime | None = None
    tags: dict[str, str] = field(default_factory=dict)
    params: dict[str, str] = field(default_factory=dict)
    metrics: list[tuple[str, float, datetime.datetime, int]] = field(
        default_factory=list
    )
    children: list["Run"] = field(default_factory=list)

    def log_params(self, params: Mapping[str, Any]) -> None:
        """Log parameters as strings. Logging a key again with a different value raises ``ValueError``."""
        for key, value in params.items():
            if self.params.setdefault(key, str(value)) != str(value):
                raise ValueError(
                    f"Run {self.name!r} has already logged {key}={self.params[key]}"
                )

    def log_metrics(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Log numeric metrics, skipping undefined (``None``) values."""
        self.metrics += [
            (key, float(value), now(), step)
            for key, value in metrics.items()
            if value is not None
        ]

    @contextmanager
    def child(self, name: str, job_kind: str, **details: str | None) -> Iterator["Run"]:
        """Start a nested run, which is saved together with its parent."""
        run = Run(name, job_kind, parent_run_id=self.run_id, **details)
        self.children.append(run)
        with _track_run_status(run):
            yield run

    def family_tree(self) -> Iterator["Run"]:
        yield self
        for child in self.children:
            yield from child.family_tree()


@contextmanager
def tracked_run(
    workspace: Workspace, name: str, job_kind: str, **details: str | None
) -> Iterator[Run]:
    """Start a top-level run and save it with its nested runs on exit. It is marked as failed if the block raises."""
    run = Run(name, job_kind, **details)
    try:
        with _track_run_status(run):
            yield run
    finally:
        _save_runs(workspace, list(run.family_tree()))


@contextmanager
def _track_run_status(run: Run) -> Iterator[None]:
    try:
        yield
        run.status = "FINISHED"
    except BaseException:
        run.status = "FAILED"
        raise
    finally:
        run.ended_at = now()


def _save_runs(workspace: Workspace, runs: list[Run]) -> None:
    def append_rows(table: str, rows: list[tuple]) -> None:
        workspace.append_table(
            f"{table}.parquet",
            create_small_df(workspace.spark, rows, TABLE_SCHEMAS[table]),
        )

    def to_row(run: Run) -> tuple:
        id_fields = (
            run.run_id,
            run.parent_run_id,
            run.name,
            run.job_kind,
            run.model_name,
            run.model_family,
        )
        return (
            *id_fields,
            run.status,
            run.started_at,
            run.ended_at,
            list(run.tags.items()),
        )

    rows_by_table = {
        "tracking_runs": [to_row(run) for run in runs],
        "run_params": [
            (run.run_id, *entry) for run in runs for entry in run.params.items()
        ],
        "run_metrics": [(run.run_id, *entry) for run in runs for entry in run.metrics],
    }
    run_concurrently(
        workspace.spark, [partial(append_rows, *item) for item in rows_by_table.items()]
    )
