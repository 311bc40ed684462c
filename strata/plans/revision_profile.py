"""How far, which way and for how long a series' figures still move after they are first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_finite
from strata.operators.series import SERIES_KEY
from strata.plans.history import value_history
from strata.plans.typed_series import raw_series

_DAY_MICROS = 86_400_000_000


def revision_profile(raw: DataFrame, min_days: int = 90, least_keys: int = 10) -> DataFrame:
    """One row per series over its keys that were first published ``min_days`` or more before the newest landing.

    Younger figures may still be revised, so counting them would make every series look steadier than it is.

    - n_keys, n_revised: figures watched, and those whose value ever changed
    - mean_pct, mean_abs_pct: change from the first to the latest value, in percent of the first; figures that
      start at 0 or aren't finite take no part
    - days_to_settle: days after which nine of ten revised figures had their last change, NULL without any
    - bias: 'up' or 'down' when the mean change is more than two standard errors from 0 over at least
      ``least_keys`` figures, else NULL. Such a series' first figures can be corrected in advance.
    """
    keys = value_history(raw).groupBy(*SERIES_KEY).agg(
        F.max("version").alias("versions"),
        F.min_by("value", "version").alias("first_value"),
        F.max_by("value", "version").alias("last_value"),
        F.min("valid_from").alias("published"),
        F.max("valid_from").alias("settled"),
    )
    newest = raw.agg(F.max("landed_at").alias("newest"))  # one row is broadcast
    days = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / _DAY_MICROS
    watched = keys.join(F.broadcast(newest), days("published", "newest") >= min_days)
    usable = is_finite(F.col("first_value")) & is_finite(F.col("last_value")) & (F.col("first_value") != 0)
    pct = F.when(usable, 100 * (F.col("last_value") - F.col("first_value")) / F.abs("first_value"))
    revised = F.col("versions") > 1
    series = watched.select("series_id", revised.alias("revised"), pct.alias("pct"), F.ceil(days("published", "settled")).alias("days"))
    found = series.groupBy("series_id").agg(
        F.count("*").alias("n_keys"),
        F.count_if("revised").alias("n_revised"),
        F.avg("pct").alias("mean_pct"),
        F.avg(F.abs("pct")).alias("mean_abs_pct"),
        F.percentile(F.when(F.col("revised"), F.col("days")), 0.9).alias("days_to_settle"),
        F.count("pct").alias("n"),
        F.stddev_samp("pct").alias("spread"),
    )
    clear = (F.col("n") >= least_keys) & (F.abs("mean_pct") * F.sqrt("n") > 2 * F.col("spread"))
    bias = F.when(clear, F.when(F.col("mean_pct") > 0, "up").when(F.col("mean_pct") < 0, "down"))
    return found.withColumn("bias", bias).drop("n", "spread")


def series_revision_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, direction and duration of revisions per series, over figures published at least 90 days ago."""
    return revision_profile(raw_series(spark, base_dir))
