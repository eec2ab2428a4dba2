"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closecast.plans import (
    drilldown,
    end_to_end,
    forests,
    indicators,
    ingest,
    intraday,
    linear,
    quality,
    scorecards,
    steps,
    storage,
    streams,
    training,
    updates,
)

MODULES = (
    end_to_end,
    ingest,
    storage,
    quality,
    indicators,
    training,
    scorecards,
    drilldown,
    linear,
    forests,
    intraday,
    updates,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
