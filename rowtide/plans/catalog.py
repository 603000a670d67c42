"""Catalog of the available plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import (
    audits,
    capacity,
    capture,
    decoding,
    ingest,
    json_feed,
    live,
    transport,
    warehouse,
)

GROUPS = (
    capture,
    transport,
    decoding,
    ingest,
    json_feed,
    warehouse,
    audits,
    live,
    capacity,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function with the signature ``(spark, data_dir)`` defined in the ``GROUPS`` modules."""
    return {
        name: function
        for module in GROUPS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
