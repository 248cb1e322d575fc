"""Streaming queries. Each takes streaming DataFrames from any source and maintains a table in a workspace.

They share their operators with the batch jobs, and their results are independent of arrival order and of
micro-batch boundaries.
"""

import datetime
import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    try_element_at,
)
from pyspark.sql.types import StructType

from staycast.functions.times import month_start, week_start
from staycast.models.classifier import with_predictions
from staycast.models.ensemble import TreeEnsemble
from staycast.operators import exports
from staycast.operators.features import prepare_bookings
from staycast.operators.keys import (
    MAX_BROADCAST_ROWS,
    materialize_and_lookup,
    union_all,
)
from staycast.operators.profiles import compute_summary_stats
from staycast.operators.run_history import get_tuning_trials
from staycast.schemas import (
    BOOKING_SCHEMA,
    CHANGE_ORDER,
    EVENT_TIME,
    KEY,
    LABEL,
    MODEL_FEATURES,
)
from staycast.session import cached, run_concurrently
from staycast.sources.storage import materialize_and_count, scratch_scope
from staycast.sources.workspace import Workspace
from staycast.stores.feature_store import FeatureStore
from staycast.stores.keyed_table import KeyedTable
from staycast.streaming.sinks import (
    BatchLog,
    StreamingTable,
    append_to_table,
    upsert_to_table,
    create_checkpointed_writer,
)

ARRIVAL_COLUMNS = (
    EVENT_TIME,
    "arrivalyear",
    "arrivalmonth",
    "arrivalweeknumber",
    "arrivaldayofmonth",
    "arrivalhour",
    "weekendstays",
    "weekdaystays",
    "totalstaydays",
    "arrivaltimeofday",
)
OUTCOME_HORIZON_DAYS = 45
DEFAULT_SALTS = 16
HOT_PREDICTIONS = 100_000

_FILE_SUMMARY_SCHEMA = (
    "file_name string, accepted_rows bigint, rejected_lines bigint, untimed_rows bigint, "
    "first_arrival timestamp_ntz, last_arrival timestamp_ntz"
)
_PROGRESS_SCHEMA = "file_name string, batch_id bigint, last_line bigint"
_DRIFT_RESULT_SCHEMA = "week_start date, column_name string, week_count bigint, total_variation double, drifted boolean"


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


def _keyed_table(
    workspace: Workspace, name: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    return KeyedTable(
        workspace.spark, workspace.path(name), StructType.fromDDL(schema), key
    )


def load_arriving_files(lines: DataFrame, workspace: Workspace) -> StreamingTable:
    """Ingest export files, appending valid rows to ``prepared`` and invalid lines to ``rejected_lines``.

    Each file must arrive whole. Each batch writes one partition of both tables, which a retry overwrites. The
    returned table holds one summary row per file. A redelivered file adds only the lines appended since its last load.
    """
    summary_table = _keyed_table(
        workspace, "loaded_files", _FILE_SUMMARY_SCHEMA, ["file_name"]
    )
    progress_table = _keyed_table(
        workspace, "loaded_lines", _PROGRESS_SCHEMA, ["file_name", "batch_id"]
    )

    def parse_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        progress_df = progress_table.read().filter(col("batch_id") < batch_id)
        progress_df = progress_df.join(
            batch_df.select("file_name").distinct(), "file_name"
        )
        offsets_df = progress_df.groupBy("file_name").agg(
            F.max("last_line").alias("last_line")
        )
        return materialize_and_lookup(
            exports.parse_bookings(batch_df), offsets_df, ["file_name"], "left"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), cached(
            parse_batch(batch_df, batch_id)
        ) as parsed_df:
            prepared_df = prepare_bookings(
                exports.get_accepted_rows(parsed_df), ["file_name"]
            )
            summary_inputs = [
                batch_df.select("file_name"),
                prepared_df.selectExpr("file_name", "true AS accepted", EVENT_TIME),
                exports.rejected_lines(parsed_df).selectExpr(
                    "file_name", "false AS accepted"
                ),
            ]
            summary_df = (
                union_all(summary_inputs)
                .groupBy("file_name")
                .agg(*_file_summary_aggregates())
            )
            end_offsets_df = batch_df.groupBy("file_name").agg(
                F.max("line_no").alias("last_line"), expr(f"{batch_id}L batch_id")
            )
            new_df = parsed_df.filter("last_line IS NULL OR line_no > last_line")
            accepted_df = prepare_bookings(
                exports.get_accepted_rows(new_df), ["file_name", "line_no"]
            )
            writes = [
                lambda: workspace.write_table(
                    f"prepared/batch_id={batch_id}", accepted_df
                ),
                lambda: workspace.write_table(
                    f"rejected_lines/batch_id={batch_id}",
                    exports.rejected_lines(new_df),
                ),
                lambda: summary_table.merge(summary_df, one_row_per_key=True),
                lambda: progress_table.merge(end_offsets_df, one_row_per_key=True),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    return StreamingTable(
        create_checkpointed_writer(lines, workspace, "loaded_files").foreachBatch(
            process_batch
        ),
        summary_table.read,
    )


def _file_summary_aggregates() -> list[Column]:
    return [
        expr("count_if(accepted) AS accepted_rows"),
        expr("count_if(NOT accepted) AS rejected_lines"),
        expr(f"count_if(accepted AND {EVENT_TIME} IS NULL) AS untimed_rows"),
        F.min(EVENT_TIME).alias("first_arrival"),
        F.max(EVENT_TIME).alias("last_arrival"),
    ]


def upsert_arrival_features(updates: DataFrame, workspace: Workspace) -> StreamingTable:
    """Upsert each booking's latest change into the ``arrival_features`` feature group. The query is stateless."""
    features_df = prepare_bookings(updates, CHANGE_ORDER).select(
        KEY, "update_id", "changed_at", *ARRIVAL_COLUMNS
    )
    group = FeatureStore(workspace).get_or_create(
        "arrival_features", features_df.schema, precedence=CHANGE_ORDER
    )
    writer = create_checkpointed_writer(
        features_df, workspace, group.name
    ).foreachBatch(lambda batch_df, _: group.merge(batch_df))
    return StreamingTable(writer, group.read)


def score_updates(
    updates: DataFrame, model: TreeEnsemble, workspace: Workspace
) -> StreamingTable:
    """Append one prediction per update to ``predictions``."""
    prepared_df = prepare_bookings(updates, CHANGE_ORDER).select(
        "update_id", KEY, "changed_at", *model.features
    )
    scored_df = with_predictions(
        _deduplicate_updates(prepared_df), model.probability(workspace.spark)
    ).drop(*model.features)
    return append_to_table(scored_df, workspace, "predictions")


def track_feature_statistics(
    updates: DataFrame, workspace: Workspace
) -> StreamingTable:
    """Maintain ``running_statistics``: summary statistics for each model feature per arrival month."""
    timestamped_df = prepare_bookings(updates, ["update_id"]).filter(
        col(EVENT_TIME).isNotNull()
    )
    features_df = _deduplicate_updates(
        timestamped_df.select(
            "update_id", month_start(EVENT_TIME).alias("month_start"), *MODEL_FEATURES
        )
    )
    stats_df = compute_summary_stats(
        features_df, MODEL_FEATURES, ["month_start"]
    ).withColumnRenamed("column_name", "feature")
    return upsert_to_table(
        stats_df, workspace, "running_statistics", ["month_start", "feature"]
    )


def match_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    workspace: Workspace,
    salts: int = DEFAULT_SALTS,
    hot_bookings: Mapping[int, int] | None = None,
) -> StreamingTable:
    """Join each prediction to every outcome reported within the horizon after it and append to ``labeled_predictions``.

    Either side may arrive first, so both are persisted, and each batch joins the new rows of one side to all rows of
    the other. To handle skew, a hot booking's predictions are salted across ``salts`` partitions and its few outcomes
    are replicated to all of them. ``hot_bookings`` sets the salt count for bookings known to be hot in advance.
    """
    served = predictions.filter("y_pred IN (0, 1)").drop("score")
    reported = outcomes.filter(f"{LABEL} IN (0, 1)")
    events = union_all(
        [
            served.withColumn("is_served", lit(True)),
            reported.withColumn("is_served", lit(False)),
        ]
    )
    served_log = BatchLog(workspace, "seen_predictions", served.schema)
    reported_log = BatchLog(workspace, "seen_outcomes", reported.schema)
    matches_log = BatchLog(
        workspace, "labeled_predictions", _matches(served, reported, {}).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            events_df, row_count = materialize_and_count(batch_df)

            def read_history(log: BatchLog, key: Sequence[str]) -> DataFrame:
                """Read earlier batches. If this batch is small, filter to its keys to avoid shuffling unrelated rows."""
                history_df = log.read(before=batch_id)
                return (
                    _null_safe_join(history_df, broadcast(events_df), key, "left_semi")
                    if row_count <= MAX_BROADCAST_ROWS
                    else history_df
                )

            def append_new_rows(
                log: BatchLog, predicate: str, key: Sequence[str]
            ) -> DataFrame:
                new_df = _null_safe_join(
                    events_df.filter(predicate).select(log.schema.names),
                    read_history(log, key),
                    key,
                    "left_anti",
                )
                return log.write(batch_id, new_df.dropDuplicates(key))

            sides = [
                (served_log, "is_served", ["prediction_id"]),
                (reported_log, "NOT is_served", reported.columns),
            ]
            new_served, new_reported = run_concurrently(
                workspace.spark, [partial(append_new_rows, *side) for side in sides]
            )
            old_served = read_history(served_log, [KEY])
            old_reported = read_history(reported_log, [KEY])
            hot_keys_df = (
                old_served.union(new_served)
                .groupBy(KEY)
                .count()
                .filter(col("count") > HOT_PREDICTIONS)
                .dropna()
            )
            salt_counts = {
                booking_id: salts for booking_id, _ in hot_keys_df.collect()
            } | dict(hot_bookings or {})
            join_pairs = [
                (new_served, old_reported.union(new_reported)),
                (old_served, new_reported),
            ]
            matches_log.write(
                batch_id, union_all(_matches(*pair, salt_counts) for pair in join_pairs)
            )

    return StreamingTable(
        create_checkpointed_writer(events, workspace, "matched_outcomes").foreachBatch(
            process_batch
        ),
        matches_log.read,
    )


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join using null-safe equality, consistent with how deduplication treats nulls."""
    condition = expr(" AND ".join(f"{name} <=> other_{name}" for name in key))
    return rows.join(
        other_df.selectExpr(*(f"{name} AS other_{name}" for name in key)),
        condition,
        how,
    )


def _matches(
    served: DataFrame, reported: DataFrame, salts: Mapping[int, int]
) -> DataFrame:
    """Join predictions to outcomes on a salted key. Bookings not in ``salts`` get one salt, so their outcomes are not replicated."""
    salt_map = from_json(lit(json.dumps(salts)), "map<string, int>").cast(
        "map<bigint, int>"
    )
    salt_count = coalesce(try_element_at(salt_map, col(KEY)), lit(1))
    return (
        served.withColumn("salt", pmod(F.hash("prediction_id"), salt_count))
        .join(
            reported.withColumn("salt", explode(sequence(lit(0), salt_count - 1))),
            [KEY, "salt"],
        )
        .filter(
            f"reported_at BETWEEN scored_at AND scored_at + INTERVAL {OUTCOME_HORIZON_DAYS} DAYS"
        )
        .selectExpr(
            "prediction_id",
            "reported_at",
            LABEL,
            KEY,
            "version_id",
            "y_pred",
            f"y_pred = {LABEL} AS correct",
        )
    )


def track_best_trials(metrics: DataFrame, workspace: Workspace) -> StreamingTable:
    """Maintain ``best_trials``: each tuning run's trial count, its best F1 and when that score was first reached."""
    best_trials = get_tuning_trials(metrics).groupBy("run_id")
    best_trials = best_trials.agg(
        count("*").alias("trial_count"),
        F.max("f1").alias("best_f1"),
        expr("min(struct(-f1, logged_at)).logged_at AS best_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return upsert_to_table(best_trials, workspace, "best_trials", ["run_id"])
