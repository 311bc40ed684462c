"""What each new download of a file changed, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import decode_latin1
from strata.sources.tables import read_source, spread


def line_changes(versions: DataFrame) -> DataFrame:
    """Lines added and removed by each version of a file against the one before.

    ``versions`` has name, check_id, checked_at and content. Each line counts for its own version and
    against the next one, so one sum per version and line gives the difference of the two
    multisets; tasks combine equal lines before the shuffle. ``missed`` marks changes that
    leave the size as it was, which a check of sizes can't see.
    """
    order = Window.partitionBy("name").orderBy("checked_at", "check_id")
    size = F.octet_length("content")
    steps = versions.select("check_id", "name", "checked_at", size.alias("size")).select(
        "check_id", "name", "size",
        F.lag("check_id").over(order).alias("previous_check_id"),
        F.lag("size").over(order).alias("previous_size"),
        F.lead("check_id").over(order).alias("next_check_id"),
    )
    text = F.regexp_replace(decode_latin1("content"), r"\r(?=\n|\z)", "")
    lines = versions.select("check_id", F.explode(F.split(text, "\n", -1)).alias("line")).where("line != ''")
    counts = lines.groupBy("check_id", "line").agg(F.count("*").alias("n"))
    targets = F.array(F.struct(F.col("check_id").alias("of"), F.col("n").alias("change")), F.struct(F.col("next_check_id").alias("of"), (-F.col("n")).alias("change")))
    moved = counts.join(steps.select("check_id", "next_check_id"), "check_id").select("line", F.inline(targets)).where("of is not null")
    difference = moved.groupBy("of", "line").agg(F.sum("change").alias("change")).groupBy("of").agg(
        F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed")
    )
    joined = steps.where("previous_check_id is not null").join(difference, F.col("check_id") == F.col("of"), "left")
    added, removed = (F.coalesce(c, F.lit(0)) for c in ("added", "removed"))
    return joined.select(
        "check_id", "name", "previous_check_id", added.alias("added_lines"), removed.alias("removed_lines"),
        ((added + removed > 0) & (F.col("size") == F.col("previous_size"))).alias("missed"),
    )


def file_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Added and removed lines of every successful download against the previous one of the same name."""
    remote = read_source(spark, base_dir, "remote_files").where((F.col("status") == 200) & F.col("content").isNotNull())
    return line_changes(spread(remote.select("check_id", "name", "checked_at", "content"), "check_id"))
