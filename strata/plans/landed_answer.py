"""From the published site to an answer: sync the files, load and type them, and give each series' best year.

The stages hand over through files and a manifest. The first one brings the
landing folder up to date and lists every file with its size and digest. The
next ones read the listed files, so a run that was stopped anywhere is
simply started again: files that already lie there are not written again,
and tables are published together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import join_small
from strata.operators.quality import expect_or_fail
from strata.operators.series import TYPED_COLUMNS, best_year_near, quarterly_totals, typed_series
from strata.plans.landing import DATA_FILE_MARK, REQUIRED_SERIES_FIELDS, land_series_files, parse_landed_series
from strata.session import new_run_id, source_id
from strata.sinks.folders import child_names, exists
from strata.sinks.publish import stage, switch_view, tables_root, written
from strata.sinks.raw_files import write_raw_files

MANIFEST_SCHEMA = "name string, size bigint, digest string"


def read_manifest(spark: SparkSession, state: str) -> DataFrame:
    """The files that the last finished sync left in the landing folder."""
    done = [v for v in child_names(spark, f"{state}/manifest") if exists(spark, f"{state}/manifest/{v}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state}/manifest/{max(done)}")


def sync_landing_folder(spark: SparkSession, area: DataFrame, state: str) -> int:
    """Bring the files under ``state``/files to the landing area's state; return how many were written.

    ``area`` has name and content. A file is written when its name is new or its content
    differs from what the manifest lists, so a second run writes nothing. The new
    manifest comes after the files: a run stopped between the two writes them once more.
    """
    area = written(area.select("name", "content", F.sha2("content", 256).alias("digest")), "landing_area")
    changed = area.join(read_manifest(spark, state), ["name", "digest"], "left_anti")
    n_changed = changed.count()
    if n_changed:
        write_raw_files(changed, f"{state}/files")
        version = len(child_names(spark, f"{state}/manifest"))
        area.select("name", F.octet_length("content").cast("bigint").alias("size"), "digest").write.parquet(f"{state}/manifest/v={version:09d}")
    return n_changed


def landed_files(spark: SparkSession, state: str) -> DataFrame:
    """Name and content of every series data file that the manifest lists; fails when one is missing or cut short."""
    listed = read_manifest(spark, state).where(F.col("name").contains(DATA_FILE_MARK) & (F.col("size") > 0))
    if listed.isEmpty():
        return spark.createDataFrame([], "name string, content binary")
    found = spark.read.format("binaryFile").load(f"{state}/files").withColumn("name", F.substring_index("path", "/", -1))
    sizes = found.select("name", F.col("length").alias("size"))
    missing = listed.join(sizes, ["name", "size"], "left_anti").limit(5).collect()
    if missing:
        raise FileNotFoundError(f"landed files differ from the manifest: {[r['name'] for r in missing]}")
    return join_small(found.select("name", "content"), listed.select("name"), "name", "left_semi")


def landing_to_best_year(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Best year per series over the files that all sync runs leave in the landing area.

    Raw, typed and answer tables are published as views ``landed_series_raw``, ``landed_series_typed`` and
    ``landed_best_year``. A raw row without series, year or period ends the run before any view changes.
    """
    state = state or f"{tables_root(spark)}/landing/series-{source_id(base_dir)}"
    sync_landing_folder(spark, land_series_files(spark, base_dir), state)
    version = new_run_id()
    paths = {"landed_series_raw": stage(parse_landed_series(landed_files(spark, state)), spark, "landed_series_raw", version)}
    raw = expect_or_fail(spark.read.parquet(paths["landed_series_raw"]), [REQUIRED_SERIES_FIELDS], "landed_series_raw")
    paths["landed_series_typed"] = stage(typed_series(raw).select(*TYPED_COLUMNS), spark, "landed_series_typed", version)
    typed = spark.read.parquet(paths["landed_series_typed"])
    paths["landed_best_year"] = stage(best_year_near(quarterly_totals(typed)), spark, "landed_best_year", version)
    comments = ["Raw rows of the landed series files", "Typed rows of the landed series files", "Best year of each landed series"]
    for (name, path), comment, quality in zip(paths.items(), comments, ["bronze", "silver", "gold"]):
        switch_view(spark, name, path, comment, {"quality": quality})
    return spark.read.parquet(paths["landed_best_year"])
