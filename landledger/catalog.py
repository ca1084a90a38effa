"""Registry of built-in queries by name. Each takes a SparkSession and a source data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landledger.analysis import queries as analysis
from landledger.ingest import queries as ingest
from landledger.modelling import queries as modelling
from landledger.plans import queries as plans
from landledger.quality import queries as quality
from landledger.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, plans, quality, analysis, modelling, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
