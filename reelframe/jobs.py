"""Discovery of the jobs: every ``run_<name>(spark, source_dir)`` function."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name (without ``run_``) to job function, over all job modules."""
    from reelframe.plans import (
        anomalies,
        audience,
        backtest,
        catalog,
        films,
        history,
        incremental,
        insights,
        layers,
        marts,
        models,
        profile,
        relational,
    )
    from reelframe.streaming import ratings

    modules = [
        anomalies, audience, backtest, catalog, films, history, incremental, insights, layers, marts, models, profile,
        relational, ratings,
    ]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[len("run_"):]] = fn
    return dict(sorted(jobs.items()))
