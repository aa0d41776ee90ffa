"""Registry of the named queries that the CLI can list and run."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postsieve.plans import (
    clusters,
    corpus,
    evaluation,
    experiments,
    feeds,
    learning,
    scoring,
    terms,
    vectors,
)

_MODULES = (
    corpus,
    feeds,
    terms,
    vectors,
    learning,
    scoring,
    evaluation,
    clusters,
    experiments,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a query by name. ``output_dir`` is ignored for queries that write no output."""
    query = QUERIES[name]
    writes_output = "output_dir" in inspect.signature(query).parameters
    return (
        query(spark, data_dir, output_dir) if writes_output else query(spark, data_dir)
    )
