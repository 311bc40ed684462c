"""Analytical questions over current series values.

Current values hold one row per (series_id, year, period), so a series has
at most one row per period of the calendar it covers. Windows here are
partitioned by series (or series and period) over those deduplicated rows:
their size is bounded by the calendar, not by how often a series was
re-delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_finite, pct_change, trim_spaces
from strata.operators.series import (
    QUARTERS,
    SERIES_KEY,
    annual_values,
    quarter_index,
    typed_series,
)
from strata.operators.scan import HOUR_SECONDS, time_chunk
from strata.plans.typed_series import TYPED_SERIES_CTE_SQL, current_series_keys, current_series_values, raw_series, silver_series


def _quarterly_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_series_values(spark, base_dir).where(F.col("period").isin(QUARTERS))


def series_range_stats(spark: SparkSession, base_dir: str, first: int = 2013, last: int = 2018) -> DataFrame:
    """Count, mean and sample deviation of each series' quarterly values over [first, last]."""
    rows = _quarterly_current(spark, base_dir).where(F.col("year").between(first, last))
    return rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def series_coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, frequency and missing years of every series."""
    cur = current_series_keys(spark, base_dir)
    prof = cur.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct("year").alias("n_years"),
        F.max(F.col("period").startswith("Q").cast("int")).alias("has_q"),
        F.max(F.col("period").startswith("M").cast("int")).alias("has_m"),
        F.max((F.col("period") == "A01").cast("int")).alias("has_a"),
    )
    frequency = (
        F.when(F.col("has_q") == 1, "quarterly")
        .when(F.col("has_m") == 1, "monthly")
        .when(F.col("has_a") == 1, "annual")
        .otherwise("other")
    )
    return prof.select(
        "series_id",
        "first_year",
        "last_year",
        "n_values",
        frequency.alias("frequency"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int").alias("missing_years"),
    )


def partial_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series years with fewer than four quarters, listing the absent ones."""
    rows = current_series_keys(spark, base_dir).where(F.col("period").isin(QUARTERS))
    per_year = rows.groupBy("series_id", "year").agg(F.collect_set("period").alias("present"))
    missing = F.filter(F.array(*[F.lit(q) for q in QUARTERS]), lambda q: ~F.array_contains(F.col("present"), q))
    return per_year.select(
        "series_id", "year", F.size("present").cast("int").alias("quarters_present"), missing.alias("missing")
    ).where(F.col("quarters_present") < 4)


def _change_columns(value: Column, prior: Column) -> list[Column]:
    return [
        value.alias("value"),
        prior.alias("prior_value"),
        (value - prior).alias("change"),
        pct_change(value, prior).alias("pct_change"),
    ]


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each value against the same period one year earlier."""
    cur = current_series_values(spark, base_dir)
    w = Window.partitionBy("series_id", "period").orderBy("year")
    lagged = cur.select(
        "series_id", "year", "period", "value",
        F.lag("year").over(w).alias("prior_year"),
        F.lag("value").over(w).alias("prior"),
    ).where(F.col("prior_year") == F.col("year") - 1)
    return lagged.select("series_id", "year", "period", *_change_columns(F.col("value"), F.col("prior")))


def quarter_over_quarter_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quarterly value against the quarter before it, across year ends."""
    rows = _quarterly_current(spark, base_dir).withColumn("qi", quarter_index())
    w = Window.partitionBy("series_id").orderBy("qi")
    lagged = rows.select(
        "series_id", "year", "period", "value", "qi",
        F.lag("qi").over(w).alias("prior_qi"),
        F.lag("value").over(w).alias("prior"),
    ).where(F.col("prior_qi") == F.col("qi") - 1)
    return lagged.select("series_id", "year", "period", *_change_columns(F.col("value"), F.col("prior")))


def rolling_four_quarter_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each quarter and the three before it, where all four exist."""
    rows = _quarterly_current(spark, base_dir).withColumn("qi", quarter_index())
    w = Window.partitionBy("series_id").orderBy("qi").rangeBetween(-3, 0)
    return rows.select(
        "series_id", "year", "period",
        F.sum("value").over(w).alias("sum4"),
        F.count(F.lit(1)).over(w).alias("n4"),
    ).where(F.col("n4") == 4).drop("n4")


def annual_average_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published Q05 annual averages against the mean of their four quarters."""
    cur = current_series_values(spark, base_dir).where(F.col("period").isin(QUARTERS + ["Q05"]))
    is_q = F.col("period").isin(QUARTERS)
    per_year = cur.groupBy("series_id", "year").agg(
        F.count_if(is_q).alias("n_q"),
        F.count_if(F.col("period") == "Q05").alias("n_a"),
        F.avg(F.when(is_q, F.col("value"))).alias("quarter_mean"),
        F.max(F.when(F.col("period") == "Q05", F.col("value"))).alias("annual_value"),
    ).where((F.col("n_q") == 4) & (F.col("n_a") == 1))
    diff = F.col("annual_value") - F.col("quarter_mean")
    tolerance = F.lit(0.0005) + F.lit(1e-6) * F.abs(F.col("quarter_mean"))
    consistent = F.when(F.isnan(diff), F.lit(False)).otherwise(F.abs(diff) <= tolerance)
    return per_year.select(
        "series_id", "year", "annual_value", "quarter_mean", diff.alias("diff"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key delivered at least twice: first and latest value, net revision and largest step.

    Exact repeated rows count once. Steps are taken within hours of landed_at first, and each hour leaves one row
    per key; the steps from one hour to the next come from those rows. So a key that
    every release delivers again is never gathered into one task.
    """
    typed = typed_series(raw_series(spark, base_dir), keep=("landed_at", "line_no", "src_file"))
    order = ["landed_at", "line_no", "src_file"]
    distinct = typed.groupBy(*SERIES_KEY, *order).agg(F.first("value").alias("value"))
    hour = distinct.withColumn("hour", time_chunk("landed_at", HOUR_SECONDS))
    before = F.lag("value").over(Window.partitionBy(*SERIES_KEY, "hour").orderBy(*order))
    hours = hour.withColumn("step", F.abs(F.col("value") - before)).groupBy(*SERIES_KEY, "hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("value", F.struct(*order)).alias("first_value"),
        F.max_by("value", F.struct(*order)).alias("latest_value"),
        F.max("step").alias("step"),
    )
    carried = F.lag("latest_value").over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    per_key = hours.withColumn("jump", F.abs(F.col("first_value") - carried)).groupBy(*SERIES_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min_by("first_value", "hour").alias("first_value"),
        F.max_by("latest_value", "hour").alias("latest_value"),
        F.greatest(F.max("step"), F.max("jump")).alias("max_abs_step"),
    ).where(F.col("deliveries") >= 2)
    return per_key.select(
        *SERIES_KEY, "deliveries", "first_value", "latest_value",
        (F.col("latest_value") - F.col("first_value")).alias("revision"),
        "max_abs_step",
    )


def largest_revisions(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k keys whose latest value moved furthest, relative to the first delivery."""
    h = revision_history(spark, base_dir).where(
        (F.col("first_value") != 0) & is_finite(F.col("first_value")) & is_finite(F.col("latest_value"))
    )
    rel = h.select(
        *SERIES_KEY, "first_value", "latest_value",
        (F.col("revision") / F.abs(F.col("first_value"))).alias("rel_revision"),
    )
    order = [F.desc(F.abs(F.col("rel_revision"))), F.asc("series_id"), F.asc("year"), F.asc("period")]
    top = rel.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *SERIES_KEY, "first_value", "latest_value", "rel_revision",
    )


def series_decade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and extremes of each series' annual values per decade."""
    annual = annual_values(current_series_values(spark, base_dir))
    return annual.groupBy("series_id", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg("annual_value").alias("mean_value"),
        F.min("annual_value").alias("min_value"),
        F.max("annual_value").alias("max_value"),
    )


def series_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of annual value on year per series, with its r squared."""
    annual = annual_values(current_series_values(spark, base_dir)).where(is_finite(F.col("annual_value")))
    x = F.col("year").cast("double")
    y = F.col("annual_value")
    stats = annual.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count_distinct("year").alias("n_distinct"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).where(F.col("n_distinct") >= 2)
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r2 = F.when(F.col("vy") > 0, F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")))
    return stats.select(
        "series_id", "n_years",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


SERIES_RANGE_STATS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, count(*) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM cur WHERE period IN ('Q01','Q02','Q03','Q04') AND year BETWEEN 2013 AND 2018
GROUP BY 1
"""

SERIES_COVERAGE_PROFILE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_values,
       CASE WHEN bool_or(period LIKE 'Q%') THEN 'quarterly'
            WHEN bool_or(period LIKE 'M%') THEN 'monthly'
            WHEN bool_or(period = 'A01') THEN 'annual' ELSE 'other' END AS frequency,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS missing_years
FROM cur GROUP BY 1
"""

PARTIAL_YEAR_REPORT_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, year, CAST(count(*) AS INTEGER) AS quarters_present,
       list_filter(['Q01','Q02','Q03','Q04'], lambda q: NOT list_contains(list(period), q)) AS missing
FROM cur WHERE period IN ('Q01','Q02','Q03','Q04')
GROUP BY 1, 2 HAVING count(*) < 4
"""

YEAR_OVER_YEAR_CHANGE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT a.series_id, a.year, a.period, a.value, b.value AS prior_value, a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS pct_change
FROM cur a JOIN cur b ON a.series_id = b.series_id AND a.period = b.period AND b.year = a.year - 1
"""

QUARTER_OVER_QUARTER_CHANGE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
q AS (SELECT *, 4 * year + CAST(substr(period, 3, 1) AS INTEGER) AS qi
      FROM cur WHERE period IN ('Q01','Q02','Q03','Q04'))
SELECT a.series_id, a.year, a.period, a.value, b.value AS prior_value, a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS pct_change
FROM q a JOIN q b ON a.series_id = b.series_id AND b.qi = a.qi - 1
"""

ROLLING_FOUR_QUARTER_SUM_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
q AS (SELECT *, 4 * year + CAST(substr(period, 3, 1) AS INTEGER) AS qi
      FROM cur WHERE period IN ('Q01','Q02','Q03','Q04'))
SELECT a.series_id, a.year, a.period, a.value + b.value + c.value + d.value AS sum4
FROM q a JOIN q b ON a.series_id = b.series_id AND b.qi = a.qi - 1
         JOIN q c ON a.series_id = c.series_id AND c.qi = a.qi - 2
         JOIN q d ON a.series_id = d.series_id AND d.qi = a.qi - 3
"""

ANNUAL_AVERAGE_CHECK_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
y AS (SELECT series_id, year,
             count(*) FILTER (WHERE period IN ('Q01','Q02','Q03','Q04')) AS n_q,
             count(*) FILTER (WHERE period = 'Q05') AS n_a,
             avg(value) FILTER (WHERE period IN ('Q01','Q02','Q03','Q04')) AS quarter_mean,
             max(value) FILTER (WHERE period = 'Q05') AS annual_value
      FROM cur GROUP BY 1, 2)
SELECT series_id, year, annual_value, quarter_mean, annual_value - quarter_mean AS diff,
       coalesce(NOT isnan(annual_value - quarter_mean)
                AND abs(annual_value - quarter_mean) <= 0.0005 + 1e-6 * abs(quarter_mean), false) AS consistent
FROM y WHERE n_q = 4 AND n_a = 1
"""

_DELIVERIES_CTE = "WITH " + TYPED_SERIES_CTE_SQL + """,
d AS (SELECT DISTINCT series_id, year, period, value, landed_at, line_no, src_file FROM typed),
s AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY series_id, year, period
                                               ORDER BY landed_at, line_no, src_file)) AS step FROM d),
h AS (SELECT series_id, year, period, count(*) AS deliveries,
             arg_min(value, (landed_at, line_no, src_file)) AS first_value,
             arg_max(value, (landed_at, line_no, src_file)) AS latest_value,
             max(step) AS max_abs_step
      FROM s GROUP BY 1, 2, 3 HAVING count(*) >= 2)
"""

REVISION_HISTORY_SQL = _DELIVERIES_CTE + """
SELECT series_id, year, period, deliveries, first_value, latest_value,
       latest_value - first_value AS revision, max_abs_step FROM h
"""

LARGEST_REVISIONS_SQL = _DELIVERIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY abs(rel_revision) DESC, series_id, year, period) AS INTEGER) AS rank,
       series_id, year, period, first_value, latest_value, rel_revision
FROM (SELECT *, (latest_value - first_value) / abs(first_value) AS rel_revision FROM h
      WHERE first_value <> 0 AND isfinite(first_value) AND isfinite(latest_value))
ORDER BY abs(rel_revision) DESC, series_id, year, period LIMIT 100
"""

ANNUAL_VALUES_CTE_SQL = """
annual AS (
  SELECT series_id, year, value AS annual_value FROM cur WHERE period IN ('A01', 'Q05', 'M13')
  QUALIFY row_number() OVER (PARTITION BY series_id, year
                             ORDER BY CASE period WHEN 'A01' THEN 1 WHEN 'Q05' THEN 2 ELSE 3 END) = 1
)
"""

SERIES_DECADE_SUMMARY_SQL = "WITH " + TYPED_SERIES_CTE_SQL + "," + ANNUAL_VALUES_CTE_SQL + """
SELECT series_id, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS n_years,
       avg(annual_value) AS mean_value, min(annual_value) AS min_value, max(annual_value) AS max_value
FROM annual GROUP BY 1, 2
"""


# --- estimates and robust statistics -------------------------------------------

# HyperLogLog sketches with 2^12 buckets: relative standard error about 1.6%,
# and exact counts while a sketch is still in its sparse (list) mode.
HLL_LG_K = 12


def _code_hash():
    """Hash of a series code. Sketches skip empty strings, but an empty code is a code too."""
    return F.when(F.col("series_id").isNotNull(), F.xxhash64("series_id"))


def approx_series_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct series per landed file, from mergeable HyperLogLog sketches."""
    raw = raw_series(spark, base_dir).select("src_file", trim_spaces("series_id").alias("series_id"))
    return raw.groupBy("src_file").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_code_hash(), HLL_LG_K)).alias("approx_series")
    )


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct series keys and distinct series among typed rows."""
    typed = silver_series(spark, base_dir)
    key_hash = F.xxhash64("series_id", "year", "period")
    return typed.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, HLL_LG_K)).alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_code_hash(), HLL_LG_K)).alias("approx_series"),
    )


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each series' current values."""
    cur = current_series_values(spark, base_dir).where(is_finite(F.col("value")))
    q = cur.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9], 10000).alias("q"),
    )
    return q.select("series_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def series_anomaly_flags(spark: SparkSession, base_dir: str, min_rows: int = 8, threshold: float = 3.5) -> DataFrame:
    """Year-on-year changes flagged by a robust z-score (median and median absolute deviation)."""
    ch = year_over_year_change(spark, base_dir).where(is_finite(F.col("change"))).select(
        "series_id", "year", "period", "change"
    )
    w = Window.partitionBy("series_id")
    with_m = ch.select("*", F.median("change").over(w).alias("m"), F.count(F.lit(1)).over(w).alias("n"))
    with_mad = with_m.select("*", F.median(F.abs(F.col("change") - F.col("m"))).over(w).alias("mad"))
    kept = with_mad.where((F.col("n") >= min_rows) & (F.col("mad") > 0))
    score = F.lit(0.6745) * (F.col("change") - F.col("m")) / F.col("mad")
    return kept.select(
        "series_id", "year", "period", "change", score.alias("score"), (F.abs(score) > threshold).alias("anomaly")
    )


def missing_quarter_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters missing inside each series' span, filled on the straight line between neighbours.

    Each present quarter looks ahead to the next present one and emits the
    quarters of the gap between them, so one window pass per series does the
    whole job without generating and joining a calendar.
    """
    rows = _quarterly_current(spark, base_dir).where(is_finite(F.col("value"))).select(
        "series_id", quarter_index().alias("qi"), "value"
    )
    w = Window.partitionBy("series_id").orderBy("qi")
    nxt = rows.select("*", F.lead("qi").over(w).alias("qi1"), F.lead("value").over(w).alias("v1"))
    gap = nxt.where(F.col("qi1") > F.col("qi") + 1).select(
        "series_id", "qi", "value", "qi1", "v1",
        F.explode(F.sequence(F.col("qi") + 1, F.col("qi1") - 1)).alias("q"),
    )
    filled = gap.select(
        "series_id",
        F.col("q").alias("qi"),
        (F.col("value") + (F.col("v1") - F.col("value")) * (F.col("q") - F.col("qi")) / (F.col("qi1") - F.col("qi"))).alias("value"),
        F.lit(True).alias("filled"),
    )
    present = rows.select("series_id", "qi", "value", F.lit(False).alias("filled"))
    both = present.unionByName(filled)
    year = F.floor((F.col("qi") - 1) / 4).cast("int")
    quarter = (F.col("qi") - F.lit(4) * year.cast("bigint")).cast("int")
    return both.select(
        "series_id", year.alias("year"), F.concat(F.lit("Q0"), quarter.cast("string")).alias("period"), "value", "filled"
    )

SERIES_ANOMALY_FLAGS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
ch AS (SELECT a.series_id, a.year, a.period, a.value - b.value AS change
       FROM cur a JOIN cur b ON a.series_id = b.series_id AND a.period = b.period AND b.year = a.year - 1
       WHERE isfinite(a.value - b.value)),
m AS (SELECT series_id, median(change) AS m, count(*) AS n FROM ch GROUP BY 1),
mad AS (SELECT ch.series_id, median(abs(change - m)) AS mad FROM ch JOIN m USING (series_id) GROUP BY 1)
SELECT series_id, year, period, change, 0.6745 * (change - m) / mad AS score,
       abs(0.6745 * (change - m) / mad) > 3.5 AS anomaly
FROM ch JOIN m USING (series_id) JOIN mad USING (series_id)
WHERE n >= 8 AND mad > 0
"""

MISSING_QUARTER_INTERPOLATION_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
q AS (SELECT series_id, 4 * year + CAST(substr(period, 3, 1) AS INTEGER) AS qi, value
      FROM cur WHERE period IN ('Q01','Q02','Q03','Q04') AND isfinite(value)),
span AS (SELECT series_id, unnest(range(min(qi), max(qi) + 1)) AS qi FROM q GROUP BY 1),
j AS (SELECT s.series_id, s.qi, q.value FROM span s LEFT JOIN q USING (series_id, qi)),
n AS (SELECT *,
        last_value(CASE WHEN value IS NOT NULL THEN qi END IGNORE NULLS) OVER w0 AS q0,
        last_value(value IGNORE NULLS) OVER w0 AS v0,
        first_value(CASE WHEN value IS NOT NULL THEN qi END IGNORE NULLS) OVER w1 AS q1,
        first_value(value IGNORE NULLS) OVER w1 AS v1
      FROM j
      WINDOW w0 AS (PARTITION BY series_id ORDER BY qi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w1 AS (PARTITION BY series_id ORDER BY qi ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT series_id, CAST((qi - 1) // 4 AS INTEGER) AS year, 'Q0' || CAST(qi - 4 * ((qi - 1) // 4) AS VARCHAR) AS period,
       coalesce(value, v0 + (v1 - v0) * (qi - q0) / (q1 - q0)) AS value, value IS NULL AS filled
FROM n
"""

SERIES_TREND_SLOPE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + "," + ANNUAL_VALUES_CTE_SQL + """
SELECT series_id, count(*) AS n_years, regr_slope(annual_value, year) AS slope,
       regr_intercept(annual_value, year) AS intercept,
       CASE WHEN var_pop(annual_value) > 0 THEN regr_r2(annual_value, year) END AS r2
FROM annual WHERE isfinite(annual_value)
GROUP BY 1 HAVING count(DISTINCT year) >= 2
"""


def series_last_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: when it was last delivered, how stale that is against the newest landing, and its keys.

    Over current values, so each key counts once with the landing of its
    latest valid delivery; a series whose days_behind grows is no longer
    being refreshed by the source.
    """
    cur = current_series_values(spark, base_dir)
    per_series = cur.groupBy("series_id").agg(
        F.max("landed_at").alias("last_landed"),
        F.count(F.lit(1)).alias("n_keys"),
        F.max("year").alias("last_year"),
    )
    newest = per_series.agg(F.max("last_landed").alias("newest"))
    # A one-row side: broadcasting it is bounded by construction.
    return per_series.crossJoin(F.broadcast(newest)).select(
        "series_id", "last_landed", "n_keys", "last_year",
        ((F.unix_micros("newest") - F.unix_micros("last_landed")) / F.lit(86_400_000_000.0)).alias("days_behind"),
    )


SERIES_LAST_DELIVERY_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
s AS (SELECT series_id, max(landed_at) AS last_landed, count(*) AS n_keys, max(year) AS last_year
      FROM cur GROUP BY 1)
SELECT series_id, last_landed, n_keys, last_year,
       (epoch_us((SELECT max(last_landed) FROM s)) - epoch_us(last_landed)) / 86400000000.0 AS days_behind
FROM s
"""
