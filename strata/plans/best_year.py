"""The best-year question and the aggregates behind it.

Quarterly totals are one hash aggregate per (series_id, year) with a map-side
combine; the best year is a second aggregate per series over those totals,
which are already one row per series and year, so neither step is exposed to
a series that holds a large share of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_finite
from strata.operators.series import best_year, quarterly_totals as totals_of
from strata.plans.typed_series import TYPED_SERIES_CTE_SQL, silver_series


def quarterly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and year: sum, row count and distinct quarters of Q01 to Q04 values."""
    return totals_of(silver_series(spark, base_dir))


def best_year_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the year whose Q01 to Q04 values sum highest (NaN highest, earliest year on ties)."""
    return best_year_of(silver_series(spark, base_dir))


def best_year_of(typed: DataFrame) -> DataFrame:
    """Best year per series over typed series rows."""
    return best_year(totals_of(typed).select("series_id", "year", "total_value"))


def year_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year of every series numbered by quarterly total, highest first, ties to the earlier year."""
    totals = totals_of(silver_series(spark, base_dir)).select("series_id", "year", "total_value")
    w = Window.partitionBy("series_id").orderBy(F.desc("total_value"), F.asc("year"))
    return totals.select("series_id", "year", "total_value", F.row_number().over(w).alias("rank"))


def best_year_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year whose quarterly total equals its series' maximum exactly."""
    totals = totals_of(silver_series(spark, base_dir)).select("series_id", "year", "total_value")
    # Both windows share one partitioning by series_id, so this is a single shuffle.
    # Spark compares NaN equal to NaN, so a NaN maximum matches only NaN totals.
    w = Window.partitionBy("series_id")
    tied = totals.withColumn("top", F.max("total_value").over(w)).where(F.col("total_value") == F.col("top"))
    return tied.select(
        "series_id",
        F.col("year").alias("best_year"),
        "total_value",
        F.count(F.lit(1)).over(w).cast("int").alias("n_tied"),
    )


def top_series_by_best_total(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k series whose best year has the largest finite total (ties to the smaller series_id)."""
    best = best_year_per_series(spark, base_dir).where(is_finite(F.col("total_value")))
    # A global top-k: each partition keeps its own k before the single final merge.
    top = best.orderBy(F.desc("total_value"), F.asc("series_id")).limit(k)
    w = Window.orderBy(F.desc("total_value"), F.asc("series_id"))
    return top.select(F.row_number().over(w).alias("rank"), "series_id", "best_year", "total_value")


QUARTERLY_TOTALS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, year, CASE WHEN count(*) FILTER (WHERE isnan(value)) > 0
            OR (count(*) FILTER (WHERE value = 'inf'::DOUBLE) > 0 AND count(*) FILTER (WHERE value = '-inf'::DOUBLE) > 0)
       THEN 'nan'::DOUBLE
       WHEN count(*) FILTER (WHERE value = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
       WHEN count(*) FILTER (WHERE value = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE
       ELSE CAST(sum(TRY_CAST(CASE WHEN isfinite(value) THEN value END AS DECIMAL(38, 12))) AS DOUBLE) END AS total_value, count(*) AS n_rows,
       CAST(count(DISTINCT period) AS INTEGER) AS n_quarters
FROM typed WHERE period IN ('Q01','Q02','Q03','Q04') GROUP BY 1, 2
"""

# Quarterly totals are exact decimal sums rounded once (see exact_sum).
_TOTALS_CTE = "WITH " + TYPED_SERIES_CTE_SQL + """,
totals AS (SELECT series_id, year, CASE WHEN count(*) FILTER (WHERE isnan(value)) > 0
            OR (count(*) FILTER (WHERE value = 'inf'::DOUBLE) > 0 AND count(*) FILTER (WHERE value = '-inf'::DOUBLE) > 0)
       THEN 'nan'::DOUBLE
       WHEN count(*) FILTER (WHERE value = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
       WHEN count(*) FILTER (WHERE value = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE
       ELSE CAST(sum(TRY_CAST(CASE WHEN isfinite(value) THEN value END AS DECIMAL(38, 12))) AS DOUBLE) END AS total_value
           FROM typed WHERE period IN ('Q01','Q02','Q03','Q04') GROUP BY 1, 2)
"""

BEST_YEAR_PER_SERIES_SQL = _TOTALS_CTE + """
SELECT series_id, year AS best_year, total_value FROM totals
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year ASC) = 1
"""

YEAR_RANKINGS_SQL = _TOTALS_CTE + """
SELECT series_id, year, total_value,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year ASC) AS INTEGER) AS rank
FROM totals
"""

BEST_YEAR_WITH_TIES_SQL = _TOTALS_CTE + """
SELECT series_id, year AS best_year, total_value,
       CAST(count(*) OVER (PARTITION BY series_id) AS INTEGER) AS n_tied
FROM (SELECT * FROM totals
      QUALIFY rank() OVER (PARTITION BY series_id ORDER BY total_value DESC) = 1)
"""

TOP_SERIES_BY_BEST_TOTAL_SQL = _TOTALS_CTE + """,
best AS (SELECT series_id, year AS best_year, total_value FROM totals
         QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year ASC) = 1)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, series_id ASC) AS INTEGER) AS rank,
       series_id, best_year, total_value
FROM best WHERE isfinite(total_value)
ORDER BY total_value DESC, series_id ASC LIMIT 10
"""
