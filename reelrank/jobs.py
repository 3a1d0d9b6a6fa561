"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.plans import (
    charts,
    end_to_end,
    evaluation,
    holdout,
    ingest,
    recurring,
    serving,
    similarity,
    statistics,
    training,
    upkeep,
)
from reelrank.streaming import jobs as streams

MODULES = (
    ingest,
    upkeep,
    statistics,
    charts,
    holdout,
    evaluation,
    training,
    serving,
    similarity,
    end_to_end,
    recurring,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
