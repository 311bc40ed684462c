"""Day-by-day merge of landed series rows into a stored current-values table.

Landed rows arrive in batches by UTC calendar day. A batch replaces the
stored row of a key when its delivery (landed_at, line_no, src_file) is
greater and inserts new keys; because that rule is a maximum, applying
batches twice or in any order gives the same table. Each step writes a new
version of the table and then records the days it applied, so a job stopped
at any point resumes at the first unapplied day and converges to the same
values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import utc_day
from strata.operators.series import CURRENT_COLUMNS, latest_per_key, typed_series
from strata.session import checkpoint_root, source_id
from strata.sinks.folders import child_names, exists
from strata.plans.typed_series import raw_series

_TARGET_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, "
    "landed_at timestamp, line_no bigint, src_file string"
)


def _applied(spark: SparkSession, state_dir: str) -> DataFrame | None:
    log = f"{state_dir}/applied"
    return spark.read.parquet(log) if exists(spark, log) else None


def _current_target(spark: SparkSession, state_dir: str) -> DataFrame:
    applied = _applied(spark, state_dir)
    if applied is None:
        return spark.createDataFrame([], _TARGET_SCHEMA)
    version = applied.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{state_dir}/target/version={version}")


def merge_days(
    spark: SparkSession, raw: DataFrame, state_dir: str, days_per_step: int | None = None, max_steps: int | None = None
) -> DataFrame:
    """Apply every unapplied landing day of ``raw`` to the target in ``state_dir``; return the target.

    A day whose number of rows has changed since it was applied is applied again, so
    rows that arrive late are not lost. The list of pending days (one date per calendar day) is the only thing
    brought to the driver. ``days_per_step`` bounds how many days one step
    applies (all pending days when None); ``max_steps`` stops early, as a
    stopped job would.
    """
    typed = typed_series(raw, keep=("landed_at", "line_no", "src_file")).withColumn("day", utc_day("landed_at"))
    applied = _applied(spark, state_dir)
    days = raw.groupBy(utc_day("landed_at").alias("day")).agg(F.count("*").alias("rows"))
    if applied is not None:
        days = days.join(applied.select("day", "rows"), ["day", "rows"], "left_anti")
    found = dict(days.collect())
    pending = sorted(found)
    step = days_per_step or max(len(pending), 1)
    existing = [int(n.split("=")[1]) for n in child_names(spark, f"{state_dir}/target") if n.startswith("version=")]
    version = max(existing, default=-1)
    for i, start in enumerate(range(0, len(pending), step)):
        if max_steps is not None and i >= max_steps:
            break
        chunk: list[dt.date] = pending[start:start + step]
        batch = typed.where(F.col("day").isin(chunk)).drop("day")
        merged = latest_per_key(_current_target(spark, state_dir).unionByName(batch.select(*_TARGET_SCHEMA_COLS)))
        version += 1
        merged.write.mode("overwrite").parquet(f"{state_dir}/target/version={version}")
        log = spark.createDataFrame([(d, version, found[d]) for d in chunk], "day date, version int, rows bigint")
        log.write.mode("append").parquet(f"{state_dir}/applied")
    return _current_target(spark, state_dir)


_TARGET_SCHEMA_COLS = ["series_id", "year", "period", "value", "footnote_codes", "landed_at", "line_no", "src_file"]


def series_revision_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landing days of the raw series that no earlier run has merged into the current-values table and return it."""
    state_dir = f"{checkpoint_root(spark)}/series_revision_merge/{source_id(base_dir)}"
    target = merge_days(spark, raw_series(spark, base_dir), state_dir)
    return target.select(*CURRENT_COLUMNS)
