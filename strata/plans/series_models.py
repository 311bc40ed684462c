"""Models over current series values: seasonal adjustment, forecasting and clustering.

All three are written as window and aggregate plans per series (plus Spark
ML's distributed k-means for clustering). Per-series windows run over
current values, one row per period of the calendar a series covers.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_finite
from strata.operators.series import QUARTERS, annual_values
from strata.plans.typed_series import current_series_values
from strata.sinks.publish import written

MONTHS = [f"M{m:02d}" for m in range(1, 13)]


def _seasonal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly and monthly observations with their frequency, season number and period index."""
    cur = current_series_values(spark, base_dir).where(
        F.col("period").isin(QUARTERS + MONTHS) & is_finite(F.col("value"))
    )
    per_year = F.when(F.col("period").startswith("Q"), F.lit(4)).otherwise(F.lit(12))
    season = F.substring("period", 2, 2).cast("int")
    return cur.select(
        "series_id", "year", "period", "value",
        per_year.alias("per_year"),
        season.alias("season"),
        (F.col("year").cast("bigint") * per_year + season).alias("t"),
    )


def seasonal_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive classical decomposition of every quarterly and monthly series.

    The trend is a centred 2 x 4 (quarters) or 2 x 12 (months) moving
    average; the seasonal effect of each quarter or month is the mean
    deviation from that trend over all years, centred to sum to zero; the
    adjusted value is the observation minus its seasonal effect. A series
    keeps frequencies apart (a series publishing both gets both adjusted).
    A season needs at least one full trend window to get an effect; other
    rows keep a zero effect.
    """
    key = ["series_id", "per_year"]
    rows = _seasonal_rows(spark, base_dir).withColumn("month", F.col("t") * (F.lit(12) / F.col("per_year")).cast("bigint"))
    # Counted in months, the frames of quarters and months are the same: half a year to both sides.
    around = lambda low, high: Window.partitionBy(*key).orderBy("month").rangeBetween(low, high)
    trend = F.when(
        F.count(F.lit(1)).over(around(-6, 6)) == F.col("per_year") + 1,
        (F.avg("value").over(around(-6, 5)) + F.avg("value").over(around(-5, 6))) / 2,
    )
    # Written once: the effects and the final join both read it.
    with_trend = written(rows.select("*", trend.alias("trend")), "seasonal_adjustment")
    effects = with_trend.where(F.col("trend").isNotNull()).groupBy(*key, "season").agg(
        F.avg(F.col("value") - F.col("trend")).alias("raw_effect")
    )
    centred = effects.select(
        *key, "season",
        (F.col("raw_effect") - F.avg("raw_effect").over(Window.partitionBy(*key))).alias("seasonal_effect"),
    )
    out = with_trend.join(centred, [*key, "season"], "left").select(
        "series_id", "year", "period", "value",
        F.coalesce("seasonal_effect", F.lit(0.0)).alias("seasonal_effect"),
        "trend",
    )
    return out.select(
        "series_id", "year", "period", "value", "seasonal_effect",
        (F.col("value") - F.col("seasonal_effect")).alias("adjusted_value"), "trend",
    )


def next_period_forecast(spark: SparkSession, base_dir: str, half_life: int = 8) -> DataFrame:
    """Next-quarter forecast of every quarterly series: linear trend plus the quarter's seasonal effect.

    The trend is the least-squares line through all seasonally adjusted values, in which a
    value's weight halves every ``half_life`` quarters back; the forecast adds back the
    seasonal effect of the quarter being forecast. Series with fewer than
    four quarters fall back to their last value.
    """
    adj = written(seasonal_adjustment(spark, base_dir).where(F.col("period").startswith("Q")), "next_period_forecast")
    rows = adj.select(
        "series_id", "value", "adjusted_value", "seasonal_effect",
        (F.col("year").cast("bigint") * 4 + F.substring("period", 3, 1).cast("int")).alias("t"),
        F.substring("period", 3, 1).cast("int").alias("q"),
    )
    last = rows.groupBy("series_id").agg(F.max("t").alias("last_t"), F.max_by("value", "t").alias("last_value"))
    x, y = (F.col("t") - F.col("last_t")).cast("double"), F.col("adjusted_value")
    weight = F.pow(F.lit(2.0), x / half_life)
    mean = lambda c: F.sum(weight * c) / F.sum(weight)
    fit = rows.join(last, "series_id").groupBy("series_id", "last_t", "last_value").agg(
        F.count(F.lit(1)).alias("n_used"),
        mean(x).alias("mx"),
        mean(y).alias("my"),
        (mean(x * y) - mean(x) * mean(y)).alias("cxy"),
        (mean(x * x) - mean(x) * mean(x)).alias("vx"),
    )
    effects = rows.select("series_id", "q", "seasonal_effect").distinct()
    nxt = fit.select(
        "*",
        (F.col("last_t") + 1).alias("next_t"),
    ).select(
        "*",
        (F.floor((F.col("next_t") - 1) / 4)).cast("int").alias("year"),
        (F.col("next_t") - F.floor((F.col("next_t") - 1) / 4) * 4).cast("int").alias("q"),
    )
    joined = nxt.join(effects, ["series_id", "q"], "left")
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    trend_forecast = F.col("my") + slope * (1 - F.col("mx")) + F.coalesce("seasonal_effect", F.lit(0.0))
    use_trend = (F.col("n_used") >= 4) & (F.col("vx") > 0)
    return joined.select(
        "series_id", "year",
        F.concat(F.lit("Q0"), F.col("q").cast("string")).alias("period"),
        F.when(use_trend, trend_forecast).otherwise(F.col("last_value")).alias("forecast"),
        F.when(use_trend, F.lit("trend_plus_season")).otherwise(F.lit("last_value")).alias("method"),
        "n_used",
    )


def series_clustering(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group series by their growth profile with k-means.

    Features per series, from year-on-year growth of annual values: mean
    growth, its standard deviation, the share of rising years and the latest
    growth. Features are standardised, then clustered with Spark ML's
    distributed k-means. Groups are fitted on series with three growth observations or
    more; the others join the nearest group, and a feature they lack is 0, as for no growth.
    """
    annual = annual_values(current_series_values(spark, base_dir)).where(is_finite(F.col("annual_value")))
    w = Window.partitionBy("series_id").orderBy("year")
    growth = annual.select(
        "series_id", "year", "annual_value",
        F.lag("year").over(w).alias("py"),
        F.lag("annual_value").over(w).alias("pv"),
    ).where((F.col("py") == F.col("year") - 1) & (F.col("pv") != 0)).select(
        "series_id", "year", ((F.col("annual_value") - F.col("pv")) / F.abs(F.col("pv"))).alias("g")
    )
    feats = growth.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_growth"),
        F.avg("g").alias("mean_growth"),
        F.coalesce(F.stddev_samp("g"), F.lit(0.0)).alias("growth_volatility"),
        F.avg((F.col("g") > 0).cast("double")).alias("share_rising"),
        F.max_by("g", "year").alias("latest_growth"),
    )
    cols = ["mean_growth", "growth_volatility", "share_rising", "latest_growth"]
    feats = annual.select("series_id").distinct().join(feats, "series_id", "left").fillna(0, ["n_growth", *cols])
    # k-means makes many passes; it runs over a written copy of the features
    # (one row per series), not over the plan that derives them from raw rows.
    feats = written(feats, "series_clustering")
    vec = VectorAssembler(inputCols=cols, outputCol="raw_features").transform(feats)
    known = vec.where(F.col("n_growth") >= 3)
    different = known.select(*cols).distinct().limit(k).count()
    if different < 2:  # k-means needs two groups
        return feats.select("series_id", F.lit(0).alias("cluster"), *cols)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(known)
    model = KMeans(k=different, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaler.transform(known))
    return model.transform(scaler.transform(vec)).select("series_id", F.col("cluster").cast("int").alias("cluster"), *cols)
