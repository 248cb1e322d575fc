"""Queries over tracked runs and their parameters and metrics.

These tables can be heavily skewed toward one model name or one long tuning run, so rankings and running maxima use
``OrderedGroups`` instead of a window over the whole group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    trim,
    when,
)

from staycast.functions.fragments import finite_or_null
from staycast.functions.times import parse_strict_timestamp
from staycast.operators.keys import first_per_key, lookup, union_all
from staycast.operators.ordering import OrderedGroups

CHAMPION_ALIAS = "champion"
TRIAL_METRIC = "val_f1_score"
# Run records call the held-out slice "test", although models are evaluated on the validation slice.
FINAL_METRICS = (
    "accuracy_train",
    "accuracy_test",
    "f1_score_train",
    "f1_score_test",
    "recall_test",
    "precision_test",
)
SELECTED_LIST_KEYS = (
    "rfe_selected",
    "mutual_info_selected",
    "feature_importance_selected",
)
DEFAULT_FEATURE_COUNT = 10

_HAS_FINITE_VALUE = f"{finite_or_null('metric_value')} IS NOT NULL"


def get_log_entries(
    runs_df: DataFrame, params_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return the deduplicated parameters, tags and metrics of known runs in a common schema."""
    tags_df = runs_df.selectExpr("run_id", "inline(run_tags)").filter(
        "tag_key IS NOT NULL"
    )
    tags_df = tags_df.selectExpr(
        "run_id",
        "'tag' AS entry_kind",
        "tag_key AS entry_key",
        "tag_value AS text_value",
    )
    params_df = params_df.selectExpr(
        "run_id",
        "'param' AS entry_kind",
        "param_key AS entry_key",
        "param_value AS text_value",
    )
    metrics_df = metrics_df.selectExpr(
        "run_id",
        "'metric' AS entry_kind",
        "metric_key AS entry_key",
        f"{finite_or_null('metric_value')} AS number_value",
        "logged_at",
        "step_no",
    )
    return union_all(
        [
            union_all([params_df, metrics_df]).join(runs_df, "run_id", "left_semi"),
            tags_df,
        ]
    ).distinct()


def get_model_runs(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return finished training and tuning runs of named models, with the latest finite value of each final metric."""
    finished_df = runs_df.filter(
        "run_status = 'FINISHED' AND job_kind IN ('training', 'tuning') "
        "AND model_name IS NOT NULL AND ended_at IS NOT NULL"
    )
    latest_values = [
        expr(
            f"max(IF(metric_key = '{key}', struct(logged_at, step_no, metric_value), NULL)).metric_value AS {key}"
        )
        for key in FINAL_METRICS
    ]
    final_metrics_df = metrics_df.filter(col("metric_key").isin(*FINAL_METRICS)).filter(
        _HAS_FINITE_VALUE
    )
    finished_df = finished_df.select(
        "run_id", "model_name", "model_family", "job_kind", "ended_at"
    )
    return finished_df.join(
        final_metrics_df.groupBy("run_id").agg(*latest_values), "run_id", "left"
    )


def get_best_run_per_family(model_runs_df: DataFrame) -> DataFrame:
    """Return the run with the highest F1 per model and family, flagging each model's best. Earlier runs win ties."""
    best_run = expr("min(struct(-f1_score_test AS loss, ended_at, run_id)) AS best")
    return (
        model_runs_df.filter("model_family IS NOT NULL AND f1_score_test > 0")
        .groupBy("model_name", "model_family")
        .agg(count("*").alias("run_count"), best_run)
        .select(
            "model_name",
            "model_family",
            "run_count",
            expr("best.run_id AS best_run_id"),
            expr("-best.loss AS best_f1"),
            (col("best") == F.min("best").over(Window.partitionBy("model_name"))).alias(
                "is_winner"
            ),
        )
    )


def replay_champion_decisions(model_runs_df: DataFrame) -> DataFrame:
    """Replay each model's runs in order: a training run always becomes champion, a tuning run must beat the current one.

    No iteration is needed. Every training run increments ``era``, and the champion at any time is the earliest run
    with the highest F1 in the latest ``era``, which is a running maximum.
    """
    order_by = ["ended_at", "run_id"]
    candidates_df = model_runs_df.filter("f1_score_test IS NOT NULL").selectExpr(
        "model_name",
        *order_by,
        "f1_score_test AS f1",
        "int(job_kind = 'training') AS installs",
    )
    numbered_df = OrderedGroups(candidates_df, ["model_name"], order_by).with_earlier(
        sums={"era": "installs", "place": lit(1)}
    )
    keyed_df = numbered_df.withColumn(
        "claim", expr("struct(era + installs AS era, f1, -place AS seniority, run_id)")
    )
    return (
        OrderedGroups(keyed_df, ["model_name"], order_by)
        .with_earlier(maxima={"holder": "claim"})
        .withColumn("winner", greatest("holder", "claim"))
        .selectExpr(
            "run_id",
            "model_name",
            "f1",
            "CASE WHEN installs = 1 THEN 'installed' WHEN winner = claim THEN 'promoted' ELSE 'unchanged' END decision",
            "holder.f1 AS previous_f1",
            "winner.run_id AS champion_run_id",
            "winner.f1 AS champion_f1",
        )
    )


def get_latest_champions(model_runs_df: DataFrame) -> DataFrame:
    """Return each model's final champion, as ``replay_champion_decisions`` would determine it.

    This is the earliest run with the highest F1 from the model's last training run onward.
    """
    candidates_df = model_runs_df.filter("f1_score_test IS NOT NULL").withColumn(
        "turn", struct("ended_at", "run_id")
    )
    last_training_df = (
        candidates_df.filter("job_kind = 'training'")
        .groupBy("model_name")
        .agg(F.max("turn").alias("last_install"))
    )
    eligible_df = lookup(
        candidates_df, last_training_df, ["model_name"], "left"
    ).filter("last_install IS NULL OR turn >= last_install")
    champions_df = first_per_key(
        eligible_df, ["model_name"], [desc("f1_score_test"), asc("turn")]
    )
    return champions_df.select("model_name", "run_id")


def get_registered_champions(versions_df: DataFrame) -> DataFrame:
    """Return each model's highest version with the champion alias."""
    aliased_df = versions_df.filter(col("version_alias") == CHAMPION_ALIAS)
    return first_per_key(
        aliased_df, ["model_name"], [desc("version_no"), desc("version_id")]
    )


def get_champion_settings(
    versions_df: DataFrame, runs_df: DataFrame, params_df: DataFrame
) -> DataFrame:
    """Return each registered champion with its model family and ``settings``, its run's parameters sorted by key."""
    champions_df = get_registered_champions(versions_df)
    settings_df = (
        params_df.join(champions_df, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(
            expr("sort_array(collect_set(struct(param_key, param_value))) AS settings")
        )
    )
    return (
        champions_df.join(runs_df.select("run_id", "model_family"), "run_id", "left")
        .join(settings_df, "run_id", "left")
        .selectExpr(
            "model_name",
            "version_no",
            "run_id",
            "model_family",
            "coalesce(settings, array()) AS settings",
        )
    )


def get_tuning_trials(metrics_df: DataFrame) -> DataFrame:
    """Return the deduplicated tuning trials with a finite score, as ``f1``. Also supports streaming DataFrames."""
    scores_df = metrics_df.filter(col("metric_key") == TRIAL_METRIC).filter(
        _HAS_FINITE_VALUE
    )
    return scores_df.selectExpr(
        "run_id", "logged_at", "step_no", "metric_value + 0D AS f1"
    ).dropDuplicates()


def find_improving_trials(trials_df: DataFrame) -> DataFrame:
    """Return trials whose F1 exceeds 0 and all earlier trials of their run, with the gain as a percentage of the new F1."""
    return (
        OrderedGroups(trials_df, ["run_id"], ["logged_at", "step_no", "f1"])
        .with_earlier(
            sums={"trial_no": lit(1)},
            maxima={"previous_best": expr("IF(f1 > 0, f1, NULL)")},
        )
        .filter("f1 > coalesce(previous_best, 0)")
        .select("run_id", "trial_no", "logged_at", "f1", "previous_best")
        .withColumn("improvement_percent", expr("100 * (f1 - previous_best) / f1"))
    )


def _pivot_params_by_run(params_df: DataFrame, *keys: str) -> DataFrame:
    """Pivot parameters to one column per key and one row per run that logged any of the keys."""
    pivot_columns = [
        expr(f"max(IF(param_key = '{key}', param_value, NULL)) AS `{key}`")
        for key in keys
    ]
    return (
        params_df.filter(col("param_key").isin(*keys))
        .groupBy("run_id")
        .agg(*pivot_columns)
    )


def get_feature_selections(params_df: DataFrame) -> DataFrame:
    """Parse the logged parameters of each feature selection run.

    ``ballot`` concatenates the quoted feature names from all selectors; ``seats`` is the number of features to select.
    """
    selected_lists = [
        regexp_extract_all(coalesce(key, lit("")), lit("'([^']*+)'"), 1)
        for key in SELECTED_LIST_KEYS
    ]
    raw_count = col("n_features")
    feature_count = when(
        raw_count.rlike(r"\A[0-9]{1,9}\z"), raw_count.try_cast("bigint")
    ).otherwise(DEFAULT_FEATURE_COUNT)
    pivoted_df = _pivot_params_by_run(params_df, *SELECTED_LIST_KEYS, "n_features")
    return pivoted_df.select(
        "run_id", concat(*selected_lists).alias("ballot"), feature_count.alias("seats")
    )


def rank_features_by_votes(selections_df: DataFrame) -> DataFrame:
    """Rank the features in each run's ``ballot`` by vote count, then first appearance, and flag the top ``seats``."""
    rank_window = Window.partitionBy("run_id").orderBy(desc("votes"), "first_place")
    return (
        selections_df.selectExpr(
            "run_id", "seats", "posexplode(ballot) AS (place, feature)"
        )
        .groupBy("run_id", "seats", "feature")
        .agg(count("*").alias("votes"), expr("min(place) + 1L AS first_place"))
        .withColumn("vote_rank", row_number().over(rank_window).cast("bigint"))
        .withColumn("selected", expr("vote_rank <= seats"))
        .drop("seats")
    )


def get_drift_windows(params_df: DataFrame) -> DataFrame:
    """Return the time window logged by each drift run. A missing or unparseable bound is null."""
    bounds = [
        parse_strict_timestamp(trim(key)).alias(f"window_{key}")
        for key in ("begin", "end")
    ]
    return _pivot_params_by_run(params_df, "begin", "end").select("run_id", *bounds)
