"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staycast.jobs import (
    drift,
    explanation,
    feature_groups,
    loading,
    monitoring,
    preparation,
    profiling,
    quality,
    runs,
    selection,
    serving,
    training,
)
from staycast.plans import data_run, full_run, store_run
from staycast.streaming import jobs as streams

_DATA_MODULES = (loading, preparation, quality, profiling, feature_groups, drift)
_MODEL_MODULES = (selection, training, serving, explanation, monitoring, runs)


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        *_DATA_MODULES,
        *_MODEL_MODULES,
        streams,
        data_run,
        full_run,
        store_run,
    )
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
    and _is_job_function(function)
}
