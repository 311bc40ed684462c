"""Ordered scans that stay bounded when one key holds a large share of the rows.

A plain window partitioned by key puts every row of a hot key into one task.
Here the order is cut into chunks (time buckets): the window runs per
(key, chunk), and the value that crosses a chunk boundary comes from a second
window over the first row of each chunk. So no step gathers a whole key, and
the rows are neither read twice nor joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def time_chunk(ts: str | Column, seconds: int) -> Column:
    """Index of the time bucket of a timestamp (buckets of ``seconds``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    ``chunk`` names a column that is non-decreasing along ``order`` within a key.
    """
    rows = Window.partitionBy(*keys, chunk).orderBy(*order)
    inside = df.select(
        "*",
        F.lag(value).over(rows).alias("_before"),
        (F.row_number().over(rows) == 1).alias("_first"),
        F.last(value).over(rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_last"),
    )
    # First rows meet per key; the others keep to their chunk, so that none is gathered with them.
    firsts = Window.partitionBy(*keys, "_first", F.when(~F.col("_first"), F.col(chunk))).orderBy(chunk)
    before = F.when(F.col("_first"), F.lag("_last").over(firsts)).otherwise(F.col("_before"))
    return inside.withColumn(out, before).drop("_before", "_first", "_last")
