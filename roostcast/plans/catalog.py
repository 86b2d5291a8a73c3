"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roostcast.plans import (
    coops,
    dashboard,
    lake,
    loading,
    models,
    polling,
    quality,
    reports,
    streams,
    topics,
    weather,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        polling,
        streams,
        loading,
        lake,
        dashboard,
        reports,
        topics,
        quality,
        weather,
        coops,
        models,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a plan's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
