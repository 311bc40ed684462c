"""The three analytical results in SQL form, and a check that both forms agree.

The SQL texts run in Spark over two temporary views, ``typed_series`` and
``typed_population``, with named parameters; they use BETWEEN, IN, common
table expressions, ROW_NUMBER and LEFT JOIN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.best_year import best_year_of
from strata.plans.joins import series_join_of
from strata.plans.population import range_stats_of, silver_population
from strata.plans.typed_series import silver_series
from strata.sinks.publish import written

POPULATION_RANGE_STATS_SPARK_SQL = """
SELECT area,
       avg(CASE WHEN year BETWEEN :first AND :last THEN population END) AS mean_population,
       stddev_samp(CASE WHEN year BETWEEN :first AND :last THEN population END) AS stddev_population
FROM typed_population
GROUP BY area
"""

BEST_YEAR_PER_SERIES_SPARK_SQL = """
WITH totals AS (
  SELECT series_id, year,
         CASE WHEN count_if(isnan(value)) > 0
                   OR (count_if(value = double('inf')) > 0 AND count_if(value = double('-inf')) > 0)
              THEN double('nan')
              WHEN count_if(value = double('inf')) > 0 THEN double('inf')
              WHEN count_if(value = double('-inf')) > 0 THEN double('-inf')
              WHEN try_sum(try_cast(value AS DECIMAL(38, 12))) IS NOT NULL
                   AND count(try_cast(value AS DECIMAL(38, 12))) = count(*)
              THEN CAST(try_sum(try_cast(value AS DECIMAL(38, 12))) AS DOUBLE)
                   + coalesce(CAST(try_sum(try_cast(value - CAST(try_cast(value AS DECIMAL(38, 12)) AS DOUBLE)
                                                    AS DECIMAL(38, 30))) AS DOUBLE), 0)
              ELSE sum(value) END AS total_value
  FROM typed_series
  WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
  GROUP BY series_id, year
), ranked AS (
  SELECT series_id, year, total_value,
         ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY total_value DESC, year ASC) AS rn
  FROM totals
)
SELECT series_id, year AS best_year, total_value FROM ranked WHERE rn = 1
"""

SERIES_POPULATION_JOIN_SPARK_SQL = """
SELECT s.year, s.value AS productivity_value, p.population
FROM typed_series s
LEFT JOIN (SELECT year, population FROM typed_population
           WHERE area = coalesce(:area, (SELECT min(area) FROM typed_population))) p
  ON s.year = p.year
WHERE s.series_id = :series_id AND s.period = :period
ORDER BY s.year
"""


def register_typed_views(typed: DataFrame, pop: DataFrame) -> None:
    typed.createOrReplaceTempView("typed_series")
    pop.createOrReplaceTempView("typed_population")


def sql_forms(spark: SparkSession, typed: DataFrame, pop: DataFrame) -> dict[str, DataFrame]:
    """The three results in SQL over the given typed series and typed population."""
    register_typed_views(typed, pop)
    return {
        "population_range_stats": spark.sql(POPULATION_RANGE_STATS_SPARK_SQL, args={"first": 2013, "last": 2018}),
        "best_year_per_series": spark.sql(BEST_YEAR_PER_SERIES_SPARK_SQL),
        "series_population_join": spark.sql(
            SERIES_POPULATION_JOIN_SPARK_SQL,
            args={"area": None, "series_id": "NVS00000001", "period": "Q01"},
        ),
    }


def dataframe_forms(typed: DataFrame, pop: DataFrame) -> dict[str, DataFrame]:
    """The three results as DataFrame plans over the same inputs."""
    return {
        "population_range_stats": range_stats_of(pop),
        "best_year_per_series": best_year_of(typed),
        "series_population_join": series_join_of(typed, pop),
    }


def _close(a, b, rel: float):
    """Null-safe equality, doubles within a relative tolerance (NaN equals NaN)."""
    both_null = a.isNull() & b.isNull()
    exact = a.eqNullSafe(b)
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | exact | F.coalesce(near, F.lit(False))


def same_rows(left: DataFrame, right: DataFrame, keys: list[str], rel: float = 1e-9) -> DataFrame:
    """One row (same boolean): the two frames hold the same multiset of rows.

    Rows are matched on ``keys`` with their multiplicity; the remaining
    columns compare with ``_close``. The check is a full outer join of two
    grouped frames, so it runs distributed like any join.
    """
    others = [c for c in left.columns if c not in keys]
    lg = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
    rg = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
    cond = reduce(lambda x, y: x & y, [lg[k].eqNullSafe(rg[k]) for k in keys])
    j = lg.alias("l").join(rg.alias("r"), cond, "full_outer")
    ok = F.col("l._n").eqNullSafe(F.col("r._n"))
    for c in others:
        ok = ok & _close(F.col(f"l.{c}"), F.col(f"r.{c}"), rel)
    return j.agg(F.coalesce(F.min(ok.cast("int")), F.lit(1)).cast("boolean").alias("same"))


_RESULT_KEYS = {
    "population_range_stats": ["area"],
    "best_year_per_series": ["series_id"],
    "series_population_join": ["year", "productivity_value", "population"],
}


def gold_sql_equivalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per analytical result: row counts of the DataFrame and SQL forms and whether they agree."""
    # Both forms read the same typed tables, written once, so the comparison
    # is about the forms and the raw text is typed once.
    typed = written(silver_series(spark, base_dir), "gold_sql_equivalence/typed_series")
    pop = written(silver_population(spark, base_dir), "gold_sql_equivalence/typed_population")
    dfs = dataframe_forms(typed, pop)
    sqls = sql_forms(spark, typed, pop)
    parts = []
    for name, keys in _RESULT_KEYS.items():
        a, b = dfs[name], sqls[name]
        counts = a.agg(F.count(F.lit(1)).alias("dataframe_rows")).crossJoin(
            b.agg(F.count(F.lit(1)).alias("sql_rows"))
        )
        parts.append(counts.crossJoin(same_rows(a, b, keys)).select(F.lit(name).alias("result"), "*"))
    return reduce(DataFrame.unionByName, parts)
