"""Guarding the tables against faulty deliveries: judge downloads before they load, and take back a file that did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import decode_latin1
from strata.operators.quality import all_hold
from strata.operators.series import CURRENT_COLUMNS, SERIES_KEY, SERIES_RULES, best_year_near, latest_per_key, quarterly_totals, type_series, typed_series
from strata.plans.landing import DATA_FILE_MARK, REQUIRED_SERIES_FIELDS
from strata.plans.typed_series import raw_series
from strata.sinks.publish import publish
from strata.sources.delimited import parse_delimited_text
from strata.sources.tables import read_source, spread

_VERDICT = "struct<check_id:bigint,rows:bigint,bad_rows:bigint,reason:string,previous_check_id:bigint>"


def judge_downloads(downloads: DataFrame, max_bad: int = 5, min_rows: int = 90) -> DataFrame:
    """Whether each download of a series file may replace the last good copy, and why not.

    Lines are counted per download first. The verdicts then follow in order per name, each against the rows of
    the last accepted download: one small entry for each download is gathered, never its lines.
    ``max_bad`` and ``min_rows`` are percentages.
    """
    lines = parse_delimited_text(downloads, decode_latin1("content"), ["check_id"])
    raw = lines.withColumn("complete", REQUIRED_SERIES_FIELDS.holds())
    typed = type_series(raw, keep=("check_id", "complete"))
    counts = typed.groupBy("check_id").agg(
        F.count("*").alias("rows"), F.count_if(~all_hold(SERIES_RULES)).alias("bad_rows"), F.count_if(~F.col("complete")).alias("incomplete")
    )
    each = downloads.select("name", "checked_at", "check_id").join(counts, "check_id", "left").fillna(0, ["rows", "bad_rows", "incomplete"])
    entry = F.struct("checked_at", "check_id", "rows", "bad_rows", "incomplete")
    names = each.groupBy("name").agg(F.array_sort(F.collect_list(entry)).alias("downloads"))

    def step(state: Column, d: Column) -> Column:
        reason = (
            F.when(d["rows"] == 0, "empty")
            .when(d["incomplete"] > 0, "required_fields")
            .when(d["bad_rows"] * 100 > d["rows"] * max_bad, "bad_rows")
            .when(d["rows"] * 100 < state["rows"] * min_rows, "fewer_rows")
        )
        verdict = F.struct(d["check_id"], d["rows"], d["bad_rows"], reason, state["check_id"]).cast(_VERDICT)
        return F.struct(
            F.when(reason.isNull(), d["rows"]).otherwise(state["rows"]).alias("rows"),
            F.when(reason.isNull(), d["check_id"]).otherwise(state["check_id"]).alias("check_id"),
            F.concat(state["verdicts"], F.array(verdict)).alias("verdicts"),
        )

    none = F.lit(None).cast("bigint")
    start = F.struct(none.alias("rows"), none.alias("check_id"), F.array().cast(f"array<{_VERDICT}>").alias("verdicts"))
    judged = names.select("name", F.inline(F.aggregate("downloads", start, step, lambda state: state["verdicts"])))
    return judged.select("check_id", "name", "rows", "bad_rows", F.col("reason").isNull().alias("accepted"), "reason", "previous_check_id")


def download_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every downloaded series file; publish the last accepted download of each, and the rejected ones with their reason."""
    remote = read_source(spark, base_dir, "remote_files").where((F.col("status") == 200) & F.col("content").isNotNull())
    downloads = spread(remote.where(F.col("name").contains(DATA_FILE_MARK)).select("check_id", "name", "checked_at", "content"), "check_id")
    judged = publish(spark, judge_downloads(downloads), "judged_downloads", "Verdict on every downloaded series file", {"quality": "bronze"})
    last = judged.where("accepted").join(downloads.select("check_id", "checked_at"), "check_id").groupBy("name")
    last = last.agg(F.max(F.struct("checked_at", "check_id")).alias("last")).select("name", "last.check_id")
    publish(spark, last, "accepted_downloads", "Last accepted download of each series file, for loading", {"quality": "bronze"})
    rejected = judged.where("not accepted").select("check_id", "name", "reason")
    publish(spark, rejected, "rejected_downloads", "Downloads that must not be loaded, with the reason", {"quality": "quarantine"})
    return judged


def withdrawn_keys(raw: DataFrame, src_file: str) -> DataFrame:
    """Keys whose current value comes from a file, with the value that stands when the file's rows are left out.

    Both values are maxima over the same rows, so the table is shuffled once, already combined by key.
    """
    typed = typed_series(raw, keep=("landed_at", "line_no", "src_file"))
    row = F.struct("landed_at", "line_no", "src_file", "value", "footnote_codes")
    keys = typed.groupBy(*SERIES_KEY).agg(F.max(row).alias("now"), F.max(F.when(F.col("src_file") != src_file, row)).alias("rest"))
    return keys.where(F.col("now.src_file") == src_file).select(
        *SERIES_KEY, F.col("now.value").alias("withdrawn_value"), F.col("rest.value").alias("restored_value"), F.col("rest.src_file").alias("restored_from")
    )


def withdraw_series_file(spark: SparkSession, base_dir: str, src_file: str = "kq.data.50.Revised") -> DataFrame:
    """Take back what a file delivered: publish the typed series, current values and best years without it, and list the keys affected.

    The file's raw rows are kept in a table of their own. Everything is derived from the raw table, so another run changes nothing.
    """
    raw = raw_series(spark, base_dir)
    publish(spark, raw.where(F.col("src_file") == src_file), "withdrawn_series_rows", f"Raw rows of the withdrawn file {src_file}", {"quality": "quarantine"})
    kept = typed_series(raw.where(F.col("src_file") != src_file), keep=("landed_at", "line_no", "src_file"))
    kept = publish(spark, kept, "remaining_series", "Typed series rows without the withdrawn file", {"quality": "silver"})
    publish(spark, latest_per_key(kept).select(*CURRENT_COLUMNS), "remaining_series_values", "Current values without the withdrawn file", {"quality": "silver"})
    publish(spark, best_year_near(quarterly_totals(kept)), "remaining_best_year", "Best year per series without the withdrawn file", {"quality": "gold"})
    return withdrawn_keys(raw, src_file)
