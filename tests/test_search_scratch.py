from staycast.models import fitting, tuning
from staycast.models.training_set import training_set
from staycast.sources.storage import list_names, get_shared_folder
from tests.tree_rows import FEATURES, make_noisy_df


def test_search_cleans_up_trial_subtree_files(spark, monkeypatch):
    monkeypatch.delattr(fitting, "ForestEstimator")
    df = make_noisy_df(spark, 7_000)
    entries_before = list_names(spark, f"{get_shared_folder(spark)}/staycast")
    with training_set(df.filter("row_pos < 6000"), FEATURES) as train:
        grid = {"n_estimators": (3,), "max_depth": (20, 30)}
        trials = tuning.search(
            "random_forest", train, df.filter("row_pos >= 6000"), 2, grid
        )

    assert [trial.scores.rows for trial in trials] == [1_000, 1_000]
    assert list_names(spark, f"{get_shared_folder(spark)}/staycast") == entries_before
