"""Scans of the warehouse's source tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one source table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a published table or view by name."""
    return spark.read.table(name)


#: Rows for which a task can hold one entry each in about 100 MB.
ROWS_PER_PART = 500_000


def parts_by_rows(df: DataFrame, rows: int = ROWS_PER_PART) -> int:
    """Partitions of about ``rows`` rows that the table fills, at least one for each core (Parquet counts from its footers)."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over all cores when the source gives fewer splits than cores.

    A table stored as one small file scans as one task, so the CPU-heavy work
    that follows (parsing text, patterns, casts) would run on one core. Such a
    scan is hash-partitioned on ``keys`` across the default parallelism. A
    large table already scans as many splits and is returned unchanged, so no
    extra shuffle is added at scale.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (remote clients) keep the scan as it is
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys)
