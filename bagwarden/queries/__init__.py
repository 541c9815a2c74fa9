"""Predefined queries over a directory of archive tables. Each is a function that takes ``(spark, data_dir)``.

Queries that write tables or files use a new directory under ``spark.checkpoint.dir``. To choose the output
location, call the jobs in ``plans`` and ``streaming`` directly, or use the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bagwarden.queries import (
    auditing,
    discovery,
    history,
    insights,
    integrity,
    storage,
    streams,
    upkeep,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (
            auditing,
            discovery,
            history,
            integrity,
            storage,
            upkeep,
            streams,
            insights,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
