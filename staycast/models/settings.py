"""Model families, their default hyperparameters and hyperparameter validation."""

import math
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any

Settings = dict[str, Any]

# MLlib's maximum tree depth, used to represent "no limit".
MAX_DEPTH = 30
DEFAULT_SEED = 42

# A pool of n stumps requires collecting up to 2^n sums.
MAX_STUMP_POOL = 16

# MLlib measures split gain as the explained variance of the gradients, normalized by the node's row count.
GAIN_PER_GAMMA = 0.01

DEFAULT_SETTINGS: dict[str, Settings] = {
    "random_forest": {
        "n_estimators": 100,
        "max_depth": 10,
        "max_features": "sqrt",
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "criterion": "gini",
        "bootstrap": True,
        "max_samples": 1.0,
        "class_weight": "None",
        "random_state": DEFAULT_SEED,
    },
    "extra_trees": {
        "n_estimators": 100,
        "max_depth": 10,
        "max_features": "sqrt",
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "random_state": DEFAULT_SEED,
    },
    "gradient_boosting": {
        "n_estimators": 100,
        "max_depth": 3,
        "learning_rate": 0.1,
        "subsample": 1.0,
        "max_features": "all",
        "colsample_bytree": 1.0,
        "gamma": 0.0,
        "min_samples_leaf": 1,
        "random_state": DEFAULT_SEED,
    },
    "logistic_regression": {"penalty": "l2", "C": 1.0, "max_iter": 100, "tol": 1e-6},
    "adaboost": {"n_estimators": 100, "pool_size": 14},
}

# Maps scikit-learn-style estimator class names to the family used in their place.
ESTIMATOR_FAMILIES = {
    "RandomForestClassifier": "random_forest",
    "GradientBoostingClassifier": "gradient_boosting",
    "LogisticRegression": "logistic_regression",
    "AdaBoostClassifier": "adaboost",
    "ExtraTreesClassifier": "extra_trees",
    "XGBClassifier": "gradient_boosting",
    "LGBMClassifier": "gradient_boosting",
}

# Settings of those estimators that only control single-machine execution. They are accepted and ignored.
_RUNTIME_SETTINGS = ("n_jobs", "verbose", "solver", "eval_metric", "use_label_encoder")

# A family that does not support one of these settings accepts it only at the value matching its fixed behavior.
_FIXED_SETTINGS = {
    "bootstrap": "False",
    "ccp_alpha": "0",
    "class_weight": "None",
    "colsample_bytree": "1",
    "criterion": "gini",
    "gamma": "0",
    "max_leaf_nodes": "None",
    "max_samples": "None",
    "min_impurity_decrease": "0",
    "min_samples_split": "2",
    "min_weight_fraction_leaf": "0",
    "monotonic_cst": "None",
    "oob_score": "False",
    "warm_start": "False",
}


def _int_parser(min_value: int, max_value: int = 2**31 - 1) -> Callable[[str], int]:
    def parse(text: str) -> int:
        if not min_value <= int(text) <= max_value:
            raise ValueError(f"expected a whole number from {min_value} to {max_value}")
        return int(text)

    return parse


def _positive_float_parser(max_value: float = math.inf) -> Callable[[str], float]:
    def parse(text: str) -> float:
        if not (0 < float(text) <= max_value and math.isfinite(float(text))):
            raise ValueError(f"expected a finite number above 0 and up to {max_value}")
        return float(text)

    return parse


def _parse_non_negative(text: str) -> float:
    return 0.0 if float(text) == 0 else _positive_float_parser()(text)


def _choice_parser(*choices: str) -> Callable[[str], str]:
    def parse(text: str) -> str:
        if text not in choices:
            raise ValueError(f"expected one of {choices}")
        return text

    return parse


def _parse_max_features(text: str) -> str:
    """Parse a named strategy, a feature count or a fraction of the features."""
    if text in ("sqrt", "log2", "all", "None"):
        return "all" if text == "None" else text
    return str(
        _int_parser(1)(text) if text.isdigit() else _positive_float_parser(1.0)(text)
    )


# Every parser takes a string, so logged run parameters and Python values share one code path.
_PARSERS: dict[str, Callable[[str], Any]] = {
    "n_estimators": _int_parser(1),
    "max_depth": lambda text: (
        MAX_DEPTH if text == "None" else _int_parser(1, MAX_DEPTH)(text)
    ),
    "max_features": _parse_max_features,
    "min_samples_split": _int_parser(2),
    "min_samples_leaf": _int_parser(1),
    "criterion": _choice_parser("gini", "entropy"),
    "bootstrap": lambda text: _choice_parser("True", "False")(text) == "True",
    "max_samples": lambda text: (
        1.0 if text == "None" else _positive_float_parser(1.0)(text)
    ),
    "class_weight": _choice_parser("None", "balanced"),
    "random_state": lambda text: (
        DEFAULT_SEED if text == "None" else _int_parser(0, 2**32 - 1)(text)
    ),
    "learning_rate": _positive_float_parser(1.0),
    "subsample": _positive_float_parser(1.0),
    "colsample_bytree": _positive_float_parser(1.0),
    "gamma": _parse_non_negative,
    "penalty": _choice_parser("l1", "l2", "None"),
    "C": _positive_float_parser(),
    "max_iter": _int_parser(1),
    "tol": _positive_float_parser(),
    "pool_size": _int_parser(1, MAX_STUMP_POOL),
}


def resolve_family(name: str) -> str:
    """Resolve a family name or an estimator class name to a model family."""
    family = ESTIMATOR_FAMILIES.get(name, name)
    if family not in DEFAULT_SETTINGS:
        raise ValueError(
            f"Unknown model family {name!r}; choose from {list(DEFAULT_SETTINGS)}"
        )
    return family


def resolve_settings(
    family: str, overrides: Mapping[str, Any] | None = None
) -> Settings:
    """Merge ``overrides`` into a family's defaults. Unknown names and invalid values raise ``ValueError``."""
    settings = dict(DEFAULT_SETTINGS[resolve_family(family)])
    for name, value in (overrides or {}).items():
        text = str(value).strip()
        if name in settings:
            try:
                settings[name] = _PARSERS[name](text)
            except ValueError as error:
                raise ValueError(
                    f"Unusable setting {name}={value!r}: {error}"
                ) from error
        elif not _is_noop_setting(name, text):
            raise ValueError(
                f"{family} does not offer {name}={value!r}; its settings are {list(settings)}"
            )
    if settings.get("colsample_bytree", 1) < 1 and settings["max_features"] != "all":
        raise ValueError(
            "colsample_bytree and max_features both sample the features of a split; set only one"
        )
    return settings


def _is_noop_setting(name: str, text: str) -> bool:
    """Return whether an unsupported setting can be ignored. Families without a seed use no randomness."""
    return name in (*_RUNTIME_SETTINGS, "random_state") or _FIXED_SETTINGS.get(
        name
    ) == text.removesuffix(".0")


def resolve_logged_settings(family: str, logged_params: Mapping[str, str]) -> Settings:
    """Like ``resolve_settings`` for a past run's parameters, but skip unknown names and invalid values."""
    settings = resolve_settings(family)
    for name in settings.keys() & logged_params.keys():
        with suppress(ValueError):
            settings[name] = _PARSERS[name](logged_params[name].strip())
    return settings


def feature_subset_size(max_features: str, feature_count: int) -> int:
    """Return the number of candidate features per split for a ``max_features`` value."""
    named_sizes = {
        "all": feature_count,
        "sqrt": math.sqrt(feature_count),
        "log2": math.log2(feature_count),
    }
    size = (
        named_sizes[max_features]
        if max_features in named_sizes
        else (
            int(max_features)
            if max_features.isdigit()
            else float(max_features) * feature_count
        )
    )
    return max(1, math.ceil(size))


def effective_min_leaf_rows(settings: Settings) -> int:
    """Return the minimum leaf size. Forests limit only leaf size, so each child needs half of ``min_samples_split``."""
    return max(settings["min_samples_leaf"], (settings["min_samples_split"] + 1) // 2)


def boosting_max_features(settings: Settings) -> str:
    """Return ``max_features`` for boosted trees. ``colsample_bytree`` resamples the features at every split."""
    return (
        str(settings["colsample_bytree"])
        if settings["colsample_bytree"] < 1
        else settings["max_features"]
    )
