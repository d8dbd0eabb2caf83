"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shardlog.queries import (
    consumers,
    decoding,
    delivery,
    health,
    incremental,
    insights,
    metrics,
    records,
    routing,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        records,
        decoding,
        routing,
        delivery,
        consumers,
        incremental,
        metrics,
        health,
        insights,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
