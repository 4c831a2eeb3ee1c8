"""Registry of all batch and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import (
    best_sellers,
    factorization,
    factorization_training,
    history,
    hybrid,
    loads,
    logistic,
    logistic_training,
    operations,
    purchases,
    rebuild,
    records,
)
from shelfrank.streaming import sales, serving

_JOB_MODULES = (
    loads,
    records,
    purchases,
    best_sellers,
    factorization_training,
    factorization,
    logistic_training,
    logistic,
    hybrid,
    history,
    rebuild,
    operations,
    sales,
    serving,
)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
