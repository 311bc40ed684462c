"""How series and their answers changed over time: value versions and changes of the best year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import exact_sum, utc_day
from strata.operators.scan import DAY_SECONDS, previous_value, time_chunk
from strata.operators.series import SERIES_KEY, near_best, quarterly_rows, typed_series
from strata.plans.typed_series import raw_series
from strata.sinks.publish import publish

def value_history(raw: DataFrame) -> DataFrame:
    """Every value a series key has had, with the time from which and until which it was current.

    Deliveries of one time count as one, by the row that current values would keep. Neighbouring equal values
    are one version. Only versions, not deliveries, are gathered per key.
    """
    typed = typed_series(raw, keep=("landed_at", "line_no", "src_file"))
    each = typed.groupBy(*SERIES_KEY, "landed_at").agg(F.max(F.struct("line_no", "src_file", "value")).alias("last"))
    each = each.select(*SERIES_KEY, "landed_at", F.col("last.value").alias("value"))
    each = each.withColumn("chunk", time_chunk("landed_at", 90 * DAY_SECONDS))
    scanned = previous_value(each, SERIES_KEY, ["landed_at"], "value", "chunk", "before")
    starts = scanned.where(F.col("before").isNull() | (F.col("before") != F.col("value")))
    order = Window.partitionBy(*SERIES_KEY).orderBy("landed_at")
    return starts.select(
        *SERIES_KEY,
        F.row_number().over(order).cast("bigint").alias("version"),
        "value",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
    )


def values_as_of(history: DataFrame, time: Column) -> DataFrame:
    """The value of every series key as it was current at ``time``."""
    current = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(current).select(*SERIES_KEY, "value")


def series_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the value history of all series as a table and return it."""
    return publish(
        spark, value_history(raw_series(spark, base_dir)), "series_value_history",
        "Every value of every series key with the time it was current", {"quality": "silver", "layer": "history"},
    )


def answer_changes(raw: DataFrame) -> DataFrame:
    """The days on which the best year of a series changed, with the answer before and after.

    Rows are first summed per series, year and day. What is then gathered per series is one total
    for each year and day with deliveries, so it is bounded by the calendar and not by the rows.
    """
    typed = quarterly_rows(typed_series(raw, keep=("landed_at",)))
    daily = typed.groupBy("series_id", "year", utc_day("landed_at").alias("day")).agg(exact_sum("value").alias("added"))
    so_far = Window.partitionBy("series_id", "year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("series_id", "day", F.struct("year", F.sum("added").over(so_far).alias("total")).alias("entry"))
    days = totals.groupBy("series_id", "day").agg(F.collect_list("entry").alias("moved"))
    series = days.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("day", "moved"))).alias("days"))
    entry = "struct<year:int,total:double>"
    change = "struct<day:date,previous_best_year:int,best_year:int,total_value:double>"

    def end_of_day(state: Column, day: Column) -> Column:
        years = F.transform(day["moved"], lambda e: e["year"])
        totals = F.concat(F.filter(state["totals"], lambda e: ~F.array_contains(years, e["year"])), day["moved"])
        return F.struct(day["day"].alias("day"), totals.alias("totals"), near_best(totals).alias("best"))

    def step(state: Column, day: Column) -> Column:
        # The transform over one element computes the day's end once.
        def after(now: Column) -> Column:
            row = F.struct(now["day"], state["best"]["year"], now["best"]["year"], now["best"]["total"]).cast(change)
            same = now["best"]["year"].eqNullSafe(state["best"]["year"])
            changes = F.when(same, state["changes"]).otherwise(F.concat(state["changes"], F.array(row)))
            return F.struct(now["totals"].alias("totals"), now["best"].alias("best"), changes.alias("changes"))

        return F.transform(F.array(end_of_day(state, day)), after)[0]

    start = F.struct(
        F.array().cast(f"array<{entry}>").alias("totals"), F.lit(None).cast(entry).alias("best"), F.array().cast(f"array<{change}>").alias("changes")
    )
    return series.select("series_id", F.inline(F.aggregate("days", start, step, lambda state: state["changes"])))


def best_year_answer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """On which days new deliveries changed the best year of a series, and from which year to which."""
    return answer_changes(raw_series(spark, base_dir))
