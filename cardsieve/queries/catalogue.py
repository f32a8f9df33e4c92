"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.queries import (
    drift,
    evaluation,
    feedback,
    preparation,
    profile,
    scoring,
    training,
    transport,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            transport,
            profile,
            preparation,
            training,
            scoring,
            evaluation,
            drift,
            feedback,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
