"""Publishing tables: versioned folders behind views that carry the metadata.

A table is written to a fresh folder and a view in the catalog is then
pointed at it. Readers of the view see the previous version until the switch,
and a failed write leaves the previous version untouched; comments and
properties live on the view, so rewriting data never loses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_id, warehouse_root

DATABASE = "strata"


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tables_root(spark: SparkSession) -> str:
    return f"{warehouse_root(spark)}/{DATABASE}"


def stage(df: DataFrame, spark: SparkSession, name: str, version: str) -> str:
    """Write df to a new version folder of the named table and return its path."""
    path = f"{tables_root(spark)}/{name}/_v={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def switch_view(spark: SparkSession, name: str, path: str, comment: str, properties: dict[str, str]) -> None:
    """Point the named view at a staged version, with comment and properties."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {DATABASE}.{name} COMMENT {_quote(comment)} "
        f"TBLPROPERTIES ({props}) AS SELECT * FROM parquet.`{path}`"
    )


def publish(
    spark: SparkSession, df: DataFrame, name: str, comment: str, properties: dict[str, str], version: str | None = None
) -> DataFrame:
    """Stage df as a new version, switch the view to it and return the published table."""
    path = stage(df, spark, name, version or new_run_id())
    switch_view(spark, name, path, comment, properties)
    return spark.table(f"{DATABASE}.{name}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {DATABASE}.{name}").collect()
    return {r["key"]: r["value"] for r in rows}


def written(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write df to a fresh folder under the session's checkpoint folder and read it back.

    Cuts the lineage of an expensive intermediate result that is used more
    than once (counted, then joined), so it is computed once.

    Parquet is written by the row group and read by thousands of rows of one group.
    Where single rows take megabytes, ``rows_at_once`` limits the rows of a group, so
    that a task's memory does not grow with the size of its files.
    """
    from strata.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}/{new_run_id()}"
    limits = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**limits).parquet(path)
    return spark.read.parquet(path)
