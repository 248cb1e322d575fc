"""Jobs for the experiment tracking history and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from staycast.operators import run_history
from staycast.operators.hierarchy import find_roots
from staycast.operators.keys import lookup
from staycast.operators.ordering import with_rank
from staycast.sources.storage import materialize
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace
from staycast.stores.registry import ModelRegistry


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _load_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history.get_model_runs(
        *_read_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )


def append_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the parameters, metrics and tags not yet in ``run_log``, and return the full log."""
    workspace = Workspace.open(spark, output_dir, "append_run_log")
    entries_df = run_history.get_log_entries(
        *_read_tables(spark, data_dir, "tracking_runs", "run_params", "run_metrics")
    )
    if workspace.has_table("run_log"):
        entries_df = entries_df.subtract(workspace.read_table("run_log"))
    return workspace.append_table("run_log", entries_df)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished training and tuning runs of each model by their final held-out F1."""
    f1 = col("f1_score_test")
    sort_keys = [f1.isNull(), -f1, "ended_at", "run_id"]
    ranked_df = with_rank(
        _load_model_runs(spark, data_dir), "run_rank", ["model_name"], sort_keys
    )
    return ranked_df.select(
        "run_id", "model_name", "model_family", *run_history.FINAL_METRICS, "run_rank"
    )


def trial_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tuning trial that improved on the previous best score, and by how much."""
    return run_history.find_improving_trials(
        run_history.get_tuning_trials(read_table(spark, data_dir, "run_metrics"))
    )


def best_run_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best recorded run of each model family, and the best family for each model."""
    return run_history.get_best_run_per_family(_load_model_runs(spark, data_dir))


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the champion and challenger decisions over all recorded runs of each model."""
    return run_history.replay_champion_decisions(_load_model_runs(spark, data_dir))


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add all unregistered finished runs to a persisted copy of the registry, and update each champion alias."""
    versions_df = read_table(spark, data_dir, "model_versions")
    registry = ModelRegistry(
        Workspace.open(spark, output_dir, "register_model_versions")
    ).start_from(versions_df)
    runs_df = _load_model_runs(spark, data_dir).select(
        "model_name", "run_id", "job_kind", "ended_at", "f1_score_test"
    )
    runs_df = materialize(runs_df)
    candidates_df = runs_df.selectExpr("model_name", "run_id", "ended_at AS created_at")
    registry.register(candidates_df, run_history.get_latest_champions(runs_df))
    return (
        registry.versions()
        .join(
            versions_df.selectExpr("version_id", "true AS known"), "version_id", "left"
        )
        .selectExpr(
            "model_name",
            "version_no",
            "run_id",
            "created_at",
            "version_alias",
            "known IS NULL AS is_new",
        )
    )


def champion_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a retraining config for each champion from its model family and logged parameters."""
    versions_df, runs_df, params_df = _read_tables(
        spark, data_dir, "model_versions", "tracking_runs", "run_params"
    )
    champions_df = run_history.get_champion_settings(versions_df, runs_df, params_df)
    configs_df = champions_df.withColumn(
        "settings",
        expr("transform(settings, s -> s.param_key || '=' || s.param_value)"),
    )
    return Workspace.open(spark, output_dir, "champion_configs").write_table(
        "champion_configs", configs_df
    )


def nested_run_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root run of every run, and count the runs and failures in each run tree."""
    runs_df = read_table(spark, data_dir, "tracking_runs")
    hierarchy_df = runs_df.join(
        find_roots(runs_df, "run_id", "parent_run_id"), "run_id", "left"
    )
    hierarchy_df = materialize(
        hierarchy_df.selectExpr(
            "run_id", "root", "depth", "run_status = 'FAILED' AS failed"
        )
    )
    tree_stats_df = hierarchy_df.groupBy("root").agg(
        count("*").alias("tree_runs"), count_if("failed").alias("tree_failures")
    )
    columns = ["run_id", "root AS root_run_id", "depth", "tree_runs", "tree_failures"]
    return lookup(hierarchy_df, tree_stats_df, ["root"], "left").selectExpr(*columns)


def logged_feature_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the votes of each past feature selection run from its logged feature lists."""
    return run_history.rank_features_by_votes(
        run_history.get_feature_selections(read_table(spark, data_dir, "run_params"))
    )
