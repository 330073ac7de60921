"""Registry of the named queries defined in the plan modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    cadence,
    evaluation,
    features,
    incremental,
    ingest,
    modelling,
    profiling,
    segments,
    targeting,
)

PLAN_MODULES = (
    ingest,
    profiling,
    cadence,
    features,
    modelling,
    evaluation,
    targeting,
    segments,
    incremental,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
