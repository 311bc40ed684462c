"""Landing of series files: listings, change detection, downloads and the landing area.

The sync job's decisions are table operations: anchors come from listing
pages with built-in regular expressions, change detection is a left join
of remote and stored sizes, and upserts are an anti-join plus a union.
File bodies are never grouped or sorted: aggregates pick the winning
check_id (or keep one body per partition in a partial max_by) and bodies
travel only for winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.html import anchor_tags, href_value
from strata.functions.text import decode_latin1, latin1_as_utf8
from strata.operators.joins import join_small
from strata.operators.quality import Rule, expect_or_fail
from strata.sinks.publish import written
from strata.sources.delimited import SERIES_FIELDS, parse_delimited_text
from strata.sources.tables import read_source, spread

# The fail rule of the raw series table.
REQUIRED_SERIES_FIELDS = Rule(
    "has_required_columns", "series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL", action="fail"
)
DATA_FILE_MARK = ".data."
POPULATION_FILE = "population.json"


def _remote(spark, base_dir):
    return read_source(spark, base_dir, "remote_files")


def _local(spark, base_dir):
    return read_source(spark, base_dir, "local_files")


# --- downloads ---------------------------------------------------------------


def decode_landed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloaded bytes decoded as Latin-1, with character and byte counts."""
    r = _remote(spark, base_dir).where(F.col("content").isNotNull())
    text = decode_latin1("content")
    return r.select(
        "check_id", "name", text.alias("text"),
        F.char_length(text).cast("bigint").alias("n_chars"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )


def download_size_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads whose announced size is unknown, zero, or differs from the bytes received."""
    r = _remote(spark, base_dir).where(F.col("content").isNotNull())
    received = F.octet_length("content").cast("bigint")
    reason = (
        F.when(F.col("remote_size").isNull(), "unknown")
        .when(F.col("remote_size") == 0, "no_length")
        .when(F.col("remote_size") != received, "differs")
    )
    return r.select("check_id", "name", "remote_size", received.alias("received"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _latest_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name, the successful download with the latest checked_at (ties: larger check_id).

    Winners are chosen on identifiers only (one row per name); their bodies
    are then picked out of the downloads by a measured, broadcast semi-join,
    so no file body is sorted or shuffled.
    """
    remote = _remote(spark, base_dir)
    ok = remote.where(F.col("status") == 200).select("name", "checked_at", "check_id")
    winners = ok.groupBy("name").agg(F.max(F.struct("checked_at", "check_id")).alias("o")).select(
        F.col("o.check_id").alias("check_id")
    )
    bodies = join_small(remote.select("name", "check_id", "content"), winners, "check_id", "left_semi")
    return bodies.select("name", "check_id", "content")


def read_tsv_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every downloaded series data file parsed into raw rows, padding kept, no rule applied."""
    r = _remote(spark, base_dir).where(F.col("content").isNotNull() & F.col("name").contains(DATA_FILE_MARK))
    return parse_delimited_text(spread(r, "check_id"), decode_latin1("content"), ["check_id"])


def stored_copy_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored landing files against the latest successful download of the same name."""
    latest = _latest_success(spark, base_dir)
    local = _local(spark, base_dir).select("name", F.col("size").alias("local_size"), F.col("content").alias("stored"))
    j = local.join(latest, "name")
    return j.select(
        "name", "local_size",
        F.octet_length("content").cast("bigint").alias("remote_bytes"),
        (F.decode("stored", "UTF-8") == decode_latin1("content")).alias("same_text"),
    )


def size_change_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every checked remote file: must it be fetched, by announced versus stored size."""
    r = _remote(spark, base_dir).select("check_id", "name", "remote_size")
    local = _local(spark, base_dir).select("name", F.col("size").alias("local_size"))
    j = r.join(local, "name", "left")
    fetch = F.col("local_size").isNull() | F.col("remote_size").isNull() | (F.col("remote_size") != F.col("local_size"))
    return j.select("check_id", "name", "remote_size", "local_size", fetch.alias("fetch"))


def apply_file_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the latest successful downloads into the landing area by name."""
    incoming = _latest_success(spark, base_dir).select(
        "name", latin1_as_utf8("content").alias("content"), "check_id"
    )
    incoming = incoming.select("name", F.octet_length("content").cast("bigint").alias("size"), "content", "check_id")
    kept = join_small(_local(spark, base_dir), incoming.select("name"), "name", "left_anti").select(
        "name", "size", "content", F.lit(None).cast("bigint").alias("check_id")
    )
    return kept.unionByName(incoming)


# --- the landing area ----------------------------------------------------------


def landing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of the landing area with size in KiB and a source label, sorted by name."""
    local = _local(spark, base_dir).select("name", "size")
    source = F.when(F.col("name") == POPULATION_FILE, "population").otherwise("series")
    return local.select("name", (F.col("size") / 1024.0).alias("size_kib"), source.alias("source")).orderBy("name")


def inventory_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """File count and total size in MiB of the landing area; zeros when empty."""
    local = _local(spark, base_dir).select("size")
    return local.agg(
        F.count(F.lit(1)).alias("files"),
        (F.coalesce(F.sum("size"), F.lit(0)) / 1048576.0).alias("total_mib"),
    )


def parse_landed_series(files: DataFrame) -> DataFrame:
    """Raw rows of the series data files among landed files (name, content as UTF-8 bytes)."""
    data = files.where(F.col("name").contains(DATA_FILE_MARK)).select("name", "content")
    rows = parse_delimited_text(data, F.decode("content", "UTF-8"), ["name"], SERIES_FIELDS)
    return rows.withColumnRenamed("name", "src_file")


def bronze_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed series data file parsed into raw rows (no rule applied)."""
    return parse_landed_series(spread(_local(spark, base_dir), "name"))


def bronze_series_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw series rows from the landing area; the run fails if a required field is missing."""
    return expect_or_fail(bronze_series(spark, base_dir), [REQUIRED_SERIES_FIELDS], "bronze_series_load")


# --- listings --------------------------------------------------------------------


def extract_listing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anchor of each listing page with its href, in document order."""
    pages = read_source(spark, base_dir, "listing_pages").select("page_id", "html")
    tags = pages.select("page_id", F.posexplode(anchor_tags(F.col("html"))).alias("position", "tag"))
    return tags.select("page_id", F.col("position").cast("int").alias("position"), href_value(F.col("tag")).alias("href"))


def select_data_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing links turned into the file names a sync run considers, with source URL."""
    links = extract_listing_links(spark, base_dir)
    pages = read_source(spark, base_dir, "listing_pages").select("page_id", "run_id", "base_url")
    j = links.join(pages, "page_id")
    name = F.substring_index("href", "/", -1)
    prefix = F.concat(F.element_at(F.split(F.regexp_replace("base_url", "/+$", ""), "/"), -1), F.lit("."))
    kept = j.select("page_id", "run_id", "position", "base_url", name.alias("name"), prefix.alias("prefix")).where(
        (F.col("name") != "") & F.col("name").startswith(F.col("prefix"))
    )
    return kept.select(
        "page_id", "run_id", "position", "name",
        F.concat("base_url", "name").alias("source_url"),
        F.col("name").alias("target_name"),
    )


# --- replay of sync runs ----------------------------------------------------------
#
# The decision for a request depends on the size of the stored copy, which
# the previous request of the same name may have changed: a sequential scan
# per stored name. It runs as a two-level scan so that a name listed by every
# run of a long history never forms one unbounded group:
#   1. requests are cut into chunks of consecutive runs (time buckets of the
#      run's fetch time); each chunk is summarised as the function it applies
#      to the stored size,
#   2. per name, the chunk summaries (one per bucket) are folded in order to
#      give each chunk its starting size,
#   3. each chunk is replayed from its starting size.
# A chunk's effect on the stored size always has the form
#   size -> (A if size == R else B)   or leaves it unchanged,
# and such functions compose into the same form, so a summary is four values.
# All three steps are JVM-side folds (``aggregate`` over the sorted requests
# of one chunk), with no Python in the plan.

# Runs fetched within this many seconds of each other share a chunk.
CHUNK_SECONDS = 30 * 86400

def _fn(kind: str, r, a, b):
    return F.struct(F.lit(kind).alias("kind"), r.cast("bigint").alias("r"), a.cast("bigint").alias("a"),
                    b.cast("bigint").alias("b"))


def _identity():
    return _fn("same", F.lit(None), F.lit(None), F.lit(None))


def _apply(f, size):
    """The size a summary function leaves, given the size before it (NULL: no stored copy)."""
    hit = f["r"].isNotNull() & size.isNotNull() & (size == f["r"])
    return F.when(f["kind"] == "same", size).when(hit, f["a"]).otherwise(f["b"])


def _then(g, h):
    """The function 'apply g, then h'."""
    composed = _fn("map", g["r"], F.when(g["r"].isNotNull(), _apply(h, g["a"])), _apply(h, g["b"]))
    return F.when(g["kind"] == "same", h).when(h["kind"] == "same", g).otherwise(composed)


def _step(x):
    """The effect of one request: unchanged unless the download succeeds; then the new size,
    except when the stored size already equals the announced one."""
    fetch_always = _fn("map", F.lit(None), F.lit(None), x["new_size"])
    fetch_if_differs = _fn("map", x["remote_size"], x["remote_size"], x["new_size"])
    return F.when(~x["ok"], _identity()).when(x["remote_size"].isNull(), fetch_always).otherwise(fetch_if_differs)


def _sorted_requests():
    return F.array_sort(F.collect_list(F.struct(
        "run_order", "run_id", "position", "check_id", "remote_size", "ok", "new_size"
    )))


def _requests(spark: SparkSession, base_dir: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Every selected anchor as a request: its run order, the remote answer and the sizes it needs."""
    sel = select_data_files(spark, base_dir).select("page_id", "run_id", "position", "name")
    pages = read_source(spark, base_dir, "listing_pages").select("run_id", F.col("fetched_at").alias("run_order"))
    remote = _remote(spark, base_dir).select(
        "run_id",
        F.col("name").alias("remote_name"),
        "check_id",
        "remote_size",
        (F.col("status") == 200).alias("ok"),
        F.when(F.col("status") == 200, F.octet_length(latin1_as_utf8("content"))).cast("bigint").alias("new_size"),
    )
    local = _local(spark, base_dir).select("name", F.col("size").alias("init_size"))
    return (
        sel.join(pages, "run_id")
        .withColumn("remote_name", F.regexp_replace("name", r"\?.*$", ""))
        .join(remote, ["run_id", "remote_name"], "left")
        .join(local, "name", "left")
        .select(
            "name", "run_id", "run_order", "position", "check_id", "remote_size",
            F.coalesce("ok", F.lit(False)).alias("ok"), "new_size", "init_size",
            F.floor(F.unix_seconds("run_order") / chunk_seconds).cast("bigint").alias("chunk"),
        )
    )


def replay_requests(spark: SparkSession, base_dir: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Every selected anchor of every run with its outcome: downloaded, skipped or failed."""
    req = _requests(spark, base_dir, chunk_seconds)
    chunks = req.groupBy("name", "chunk").agg(
        F.first("init_size").alias("init_size"), _sorted_requests().alias("reqs")
    )
    summaries = chunks.select(
        "name", "chunk", "init_size",
        F.aggregate("reqs", _identity(), lambda f, x: _then(f, _step(x))).alias("f"),
    )
    per_name = summaries.groupBy("name").agg(
        F.first("init_size").alias("init_size"),
        F.array_sort(F.collect_list(F.struct("chunk", "f"))).alias("fs"),
    )
    start0 = F.struct(F.col("init_size").alias("size"),
                      F.array().cast("array<struct<chunk:bigint,start:bigint>>").alias("starts"))
    folded = per_name.select("name", F.aggregate(
        "fs", start0,
        lambda acc, c: F.struct(
            _apply(c["f"], acc["size"]).alias("size"),
            F.concat(acc["starts"], F.array(F.struct(c["chunk"].alias("chunk"), acc["size"].alias("start")))).alias(
                "starts"),
        ),
    )["starts"].alias("starts"))
    starts = folded.select("name", F.inline("starts"))
    out_type = (
        "array<struct<run_order:timestamp,run_id:bigint,position:int,check_id:bigint,outcome:string,written:boolean>>"
    )

    def decide(acc, x):
        size = acc["size"]
        needed = size.isNull() | x["remote_size"].isNull() | (size != x["remote_size"])
        outcome = F.when(~needed, "skipped").when(x["ok"], "downloaded").otherwise("failed")
        wrote = needed & x["ok"]
        row = F.struct(x["run_order"].alias("run_order"), x["run_id"].alias("run_id"), x["position"].alias("position"),
                       x["check_id"].alias("check_id"), outcome.alias("outcome"), wrote.alias("written"))
        return F.struct(F.when(wrote, x["new_size"]).otherwise(size).alias("size"),
                        F.concat(acc["outs"], F.array(row)).alias("outs"))

    replayed = chunks.join(starts, ["name", "chunk"]).select(
        "name",
        F.aggregate("reqs", F.struct(F.col("start").alias("size"), F.array().cast(out_type).alias("outs")), decide)[
            "outs"].alias("outs"),
    )
    return replayed.select("name", F.inline("outs"))


def sync_outcome_counts(spark: SparkSession, base_dir: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Downloaded, skipped and failed files of every sync run that has a page."""
    outcomes = replay_requests(spark, base_dir, chunk_seconds)
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "downloaded").alias("downloaded"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    runs = read_source(spark, base_dir, "listing_pages").select("run_id").distinct()
    return runs.join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["downloaded", "skipped", "failed"]]
    )


def land_series_files(spark: SparkSession, base_dir: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The landing area after replaying every sync run; written_by is the last run that wrote a file."""
    writes = replay_requests(spark, base_dir, chunk_seconds).where("written")
    last = written(writes.groupBy("name").agg(
        F.max(F.struct("run_order", "run_id", "position", "check_id")).alias("w")
    ).select("name", F.col("w.run_id").alias("written_by"), F.col("w.check_id").alias("check_id")), "land_series_files")
    bodies = _remote(spark, base_dir).select("check_id", latin1_as_utf8("content").alias("content"))
    fresh = join_small(bodies, last, "check_id").select(
        "name", F.octet_length("content").cast("bigint").alias("size"), "content", "written_by"
    )
    kept = join_small(_local(spark, base_dir), fresh.select("name"), "name", "left_anti").select(
        "name", "size", "content", F.lit(None).cast("bigint").alias("written_by")
    )
    return kept.unionByName(fresh)


# --- DuckDB statements of the same results -----------------------------------------

DOWNLOAD_SIZE_MISMATCHES_SQL = """
SELECT check_id, name, remote_size, octet_length(content) AS received,
       CASE WHEN remote_size IS NULL THEN 'unknown' WHEN remote_size = 0 THEN 'no_length' ELSE 'differs' END AS reason
FROM remote_files
WHERE content IS NOT NULL AND (remote_size IS NULL OR remote_size = 0 OR remote_size <> octet_length(content))
"""

SIZE_CHANGE_PLAN_SQL = """
SELECT r.check_id, r.name, r.remote_size, l.size AS local_size,
       l.size IS NULL OR r.remote_size IS NULL OR r.remote_size <> l.size AS fetch
FROM remote_files r LEFT JOIN local_files l ON r.name = l.name
"""

LANDING_INVENTORY_SQL = """
SELECT name, size / 1024.0 AS size_kib,
       CASE WHEN name = 'population.json' THEN 'population' ELSE 'series' END AS source
FROM local_files ORDER BY name
"""

INVENTORY_TOTALS_SQL = """
SELECT count(*) AS files, coalesce(sum(size), 0) / 1048576.0 AS total_mib FROM local_files
"""


def folder_inventory(spark: SparkSession, path: str) -> DataFrame:
    """The landing inventory of a real folder: name, size in KiB and source label, sorted by name.

    Files are listed by Spark's binary-file source without reading their
    bodies. Spark hides empty files and names starting with '_' or '.', so
    those are not listed here; the table form (landing_inventory) lists all.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.substring_index("path", "/", -1).alias("name"), F.col("length").alias("size")
    )
    source = F.when(F.col("name") == POPULATION_FILE, "population").otherwise("series")
    return files.select("name", (F.col("size") / 1024.0).alias("size_kib"), source.alias("source")).orderBy("name")
