"""Shipping of Python helpers to executors.

Functions that run inside Python workers (vectorised UDFs and grouped-map
functions) are pickled by value, so executors need only pandas and PyArrow,
not this package on their path.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object whose class workers can't import; a task calls the result to get it."""
    held = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    loaded: list = []

    def load() -> Any:
        if not loaded:
            loaded.append(cloudpickle.loads(held.value))
        return loaded[0]

    return load


ship_by_value(__name__)
