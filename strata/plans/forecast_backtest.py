"""How far the next-quarter forecast would have been off in the past.

Forecasting every quarter anew from all before it would read a series once for
each of its quarters. Instead each series is read once, in order: seasonal
effects come from running means, and the weighted line from sums that fade by
half every ``half_life`` quarters as the series moves on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_finite
from strata.operators.series import QUARTERS
from strata.plans.typed_series import current_series_values

#: Earlier quarters that a quarter needs to be tested.
LEAST_QUARTERS = 8
_SEASONS = range(1, 5)


def _known_before(quarters: DataFrame) -> DataFrame:
    """Each quarter with the seasonal effects that the quarters before it give, and the value of a year earlier.

    A quarter's distance from the trend is known two quarters later, when its
    centred moving average is complete.
    """
    series = Window.partitionBy("series_id").orderBy("t")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    back = lambda n: F.lag("value", n).over(series)
    trend = (back(4) + 2 * (back(3) + back(2) + back(1)) + F.col("value")) / 8
    rows = quarters.select(
        "series_id", "t", "value",
        (F.pmod(F.col("t") - 1, F.lit(4)) + 1).alias("season"),
        F.when(F.lag("t", 4).over(series) == F.col("t") - 4, back(2) - trend).alias("distance"),
        F.first("value").over(series.rangeBetween(-4, -4)).alias("year_ago"),
        ((F.count("*").over(before) >= LEAST_QUARTERS) & (F.lag("t").over(series) == F.col("t") - 1)).alias("enough"),
    )
    of_season = lambda s: F.avg(F.when(F.pmod(F.col("season") - 3, F.lit(4)) + 1 == s, F.col("distance"))).over(before)
    found = rows.select("*", *[of_season(s).alias(f"mean_{s}") for s in _SEASONS])
    n_known = sum(F.col(f"mean_{s}").isNotNull().cast("int") for s in _SEASONS)
    middle = F.try_divide(sum(F.coalesce(f"mean_{s}", F.lit(0.0)) for s in _SEASONS), n_known)
    effects = [F.coalesce(F.col(f"mean_{s}") - middle, F.lit(0.0)).alias(f"effect_{s}") for s in _SEASONS]
    tested = F.col("enough") & F.col("year_ago").isNotNull()
    return found.select("series_id", "t", "value", "season", "year_ago", tested.alias("tested"), *effects)


def _forecast(sums: Column, row: Column) -> Column:
    """The line through the quarters in ``sums``, one quarter on, plus the effect of the row's season."""
    weight, x = (sum(sums[f"{name}_{s}"] for s in _SEASONS) for name in ("weight", "x"))
    y = sums["y"] - sum(row[f"effect_{s}"] * sums[f"weight_{s}"] for s in _SEASONS)
    xy = sums["xy"] - sum(row[f"effect_{s}"] * sums[f"x_{s}"] for s in _SEASONS)
    slope = F.try_divide(weight * xy - x * y, weight * sums["xx"] - x * x)
    effect = F.element_at(F.array(*[row[f"effect_{s}"] for s in _SEASONS]), row["season"].cast("int"))
    return (y + slope * (weight - x)) / weight + effect


def _advance(half_life: int):
    """Adds one quarter to the sums, in which x counts quarters back from the latest one."""

    def step(sums: Column, row: Column) -> Column:
        gap = (row["t"] - sums["t"]).cast("double")
        fade = F.pow(F.lit(2.0), -gap / half_life)
        weight, x = (sum(sums[f"{name}_{s}"] for s in _SEASONS) for name in ("weight", "x"))
        own = lambda s: (row["season"] == s).cast("double")
        add = lambda name, error: (sums[name] + F.when(row["tested"], error).otherwise(0.0)).alias(name)
        return F.struct(
            row["t"].alias("t"),
            *[(fade * sums[f"weight_{s}"] + own(s)).alias(f"weight_{s}") for s in _SEASONS],
            *[(fade * (sums[f"x_{s}"] - gap * sums[f"weight_{s}"])).alias(f"x_{s}") for s in _SEASONS],
            (fade * (sums["xx"] - 2 * gap * x + gap * gap * weight)).alias("xx"),
            (fade * sums["y"] + row["value"]).alias("y"),
            (fade * (sums["xy"] - gap * sums["y"])).alias("xy"),
            add("n_tested", F.lit(1.0)),
            add("error", F.abs(row["value"] - _forecast(sums, row))),
            add("naive_error", F.abs(row["value"] - row["year_ago"])),
        )

    return step


def backtest(quarters: DataFrame, half_life: int = 8) -> DataFrame:
    """Forecast errors over rows of (series_id, t, value), where t numbers quarters and is unique in a series.

    A quarter is tested when its series has eight earlier ones or more, among
    them the one just before and the one a year before. Series without such
    a quarter have no row. A series is gathered as one row of its quarters.
    """
    rows = _known_before(quarters)
    fields = [c for c in rows.columns if c != "series_id"]
    series = rows.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("quarters"))
    names = [*[f"weight_{s}" for s in _SEASONS], *[f"x_{s}" for s in _SEASONS], "xx", "y", "xy", "n_tested", "error", "naive_error"]
    start = F.struct(F.col("quarters")[0]["t"].alias("t"), *[F.lit(0.0).alias(n) for n in names])
    sums = series.select("series_id", F.aggregate("quarters", start, _advance(half_life)).alias("sums")).where("sums.n_tested > 0")
    found = sums.select(
        "series_id",
        F.col("sums.n_tested").cast("bigint").alias("n_tested"),
        (F.col("sums.error") / F.col("sums.n_tested")).alias("mean_abs_error"),
        (F.col("sums.naive_error") / F.col("sums.n_tested")).alias("naive_error"),
    )
    return found.withColumn("skill", 1 - F.try_divide("mean_abs_error", "naive_error"))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past errors of the next-quarter forecast of every series, against repeating the value of a year earlier."""
    current = current_series_values(spark, base_dir).where(F.col("period").isin(QUARTERS) & is_finite(F.col("value")))
    t = F.col("year").cast("bigint") * 4 + F.substring("period", 3, 1).cast("int")
    return backtest(current.select("series_id", t.alias("t"), "value"))
