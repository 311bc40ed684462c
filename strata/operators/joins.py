"""Joins of a large side with a side that is small by nature, with its size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size, in bytes of text and 16 for each value, of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 64 << 20
# Session setting under which plans are only being resolved (schemas, dry runs):
# the size check, an action, is skipped and the plain join is planned.
PLAN_ONLY_CONF = "strata.planOnly"


def size_of(df: DataFrame) -> int:
    """Bytes that the rows take as text, and 16 for each value."""
    value = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("bigint") + 16 for c in df.columns]
    return df.agg(F.sum(sum(value))).first()[0] or 0


def join_small(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after measuring it.

    A low-cardinality key such as a year would send every row of one year to
    one reducer in a shuffle join; a broadcast avoids the shuffle of the big
    side entirely. When the small side turns out larger than ``max_bytes``
    the join is left to the planner, with adaptive execution splitting skewed
    partitions.
    """
    plan_only = big.sparkSession.conf.get(PLAN_ONLY_CONF, "false") == "true"
    if not plan_only and size_of(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
