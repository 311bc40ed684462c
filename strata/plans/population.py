"""Population payloads: landing replay, raw and typed records, and analytics.

The landing replay keeps, per area, the payload of the last valid fetch that
really changed content. Because a valid fetch always leaves the stored copy
equal to its own content (replaced or already equal), "changed" only needs
the digest of the previous valid fetch of the same area: a running window
over small (area, time, digest) rows, with the bodies joined back only for
the winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import canonical_json, digits_only, parse_int, pct_change
from strata.operators.joins import join_small
from strata.operators.quality import Rule, expect_or_drop
from strata.operators.scan import DAY_SECONDS, previous_value, time_chunk
from strata.sources import envelope as env
from strata.sources.tables import read_source

POPULATION_RULES = [
    Rule("valid_year", "year IS NOT NULL"),
    Rule("valid_population", "population IS NOT NULL"),
]
# The fail rule of the raw population table.
RECORD_RULE = Rule("has_required_fields", "date IS NOT NULL AND value IS NOT NULL", action="fail")


def payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_source(spark, base_dir, "pop_payloads")


def judge_fetches(fetches: DataFrame, prior: DataFrame | None = None, chunk_seconds: int = DAY_SECONDS * 30) -> DataFrame:
    """Mark each fetch valid (status 200, parsable body) and changed (new content for its area).

    ``prior`` optionally holds, per area, the stored copy before these
    fetches as (area, fetched_at, fetch_id, digest); it seeds the comparison
    and is not returned. The previous valid digest of an area comes from a
    chunked ordered scan, so an area fetched far more often than the others
    is never one window partition.
    """
    valid = (F.col("status") == 200) & env.parsed("body").isNotNull()
    small = fetches.select(
        "fetch_id", "area", "fetched_at",
        valid.alias("valid"),
        F.when(valid, F.sha2(canonical_json("body"), 256)).alias("digest"),
        F.lit(False).alias("_prior"),
    )
    if prior is not None:
        small = small.unionByName(
            prior.select("fetch_id", "area", "fetched_at", F.lit(True).alias("valid"), "digest", F.lit(True).alias("_prior"))
        )
    good = small.where("valid").withColumn("_chunk", time_chunk("fetched_at", chunk_seconds))
    scanned = previous_value(good, ["area"], ["fetched_at", "fetch_id"], "digest", "_chunk", "_prev").drop("_chunk")
    judged_valid = scanned.select(
        "fetch_id", "area", "fetched_at", "valid", "digest", "_prior",
        (F.col("_prev").isNull() | (F.col("_prev") != F.col("digest"))).alias("changed"),
    )
    invalid = small.where("NOT valid").select(
        "fetch_id", "area", "fetched_at", "valid", "digest", "_prior", F.lit(False).alias("changed")
    )
    return judged_valid.unionByName(invalid).where(~F.col("_prior")).drop("_prior")


def judged_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetch with valid (status 200 and parsable) and changed (new content for its area)."""
    return judge_fetches(payloads(spark, base_dir)).drop("digest")


def last_changes(judged: DataFrame) -> DataFrame:
    """Per area, the fetch that last replaced the stored copy."""
    return judged.where("changed").groupBy("area").agg(
        F.max(F.struct("fetched_at", "fetch_id", "digest")).alias("w")
    ).select(
        "area",
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.digest").alias("digest"),
    )


def content_change_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fetch: is it valid, and does it replace the stored payload of its area."""
    return judged_fetches(spark, base_dir).select("fetch_id", "area", "valid", "changed")


def with_payload(last: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join the winning fetches to their bodies: (area, fetch_id, fetched_at, record_count, payload)."""
    bodies = fetches.select("fetch_id", "body")
    # One winner per area: measured and broadcast, so bodies are never shuffled.
    return join_small(bodies, last, "fetch_id").select(
        "area", "fetch_id", "fetched_at",
        env.record_count(env.parsed("body")).alias("record_count"),
        F.col("body").alias("payload"),
    )


def land_population_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored payload of each area after replaying all fetches in time order."""
    p = payloads(spark, base_dir)
    return with_payload(last_changes(judge_fetches(p)), p)


def envelope_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records carried by each response envelope (0 for anything that is not an envelope)."""
    return payloads(spark, base_dir).select("fetch_id", env.record_count(env.parsed("body")).alias("record_count"))


def read_json_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every qualifying body, whatever its status."""
    recs = env.records(payloads(spark, base_dir), "body", ["fetch_id"])
    rec = F.col("rec")
    return recs.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        F.when(~F.is_variant_null(rec), F.to_json(rec)).alias("record"),
        env.field_text(rec, "date").alias("date"),
        env.field_text(rec, "value").alias("value"),
    )


def payload_validity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every response: parse, envelope shape, record count and bad records."""
    p = payloads(spark, base_dir).select("fetch_id", "area", "status", env.parsed("body").alias("v"))
    arr = env.record_array(F.col("v"))
    null_values = F.size(F.filter(arr, lambda r: env.field_text(r, "value").isNull()))
    bad_dates = F.size(F.filter(arr, lambda r: ~F.coalesce(digits_only(env.field_text(r, "date")), F.lit(False))))
    graded = p.select(
        "fetch_id", "area", "status",
        F.col("v").isNotNull().alias("parses"),
        arr.isNotNull().alias("envelope_ok"),
        env.record_count(F.col("v")).alias("records"),
        F.coalesce(null_values, F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(bad_dates, F.lit(0)).cast("bigint").alias("bad_dates"),
    )
    loadable = (F.col("status") == 200) & F.col("envelope_ok") & (F.col("null_values") == 0)
    return graded.withColumn("loadable", loadable)


def stored_records(stored: DataFrame) -> DataFrame:
    """Record arrays of stored payloads with a per-area verdict on the envelope and the fields."""
    parsed = stored.select("area", "fetch_id", env.parsed("payload").alias("v"))
    arr = env.record_array(F.col("v"))
    good = F.aggregate(
        arr, F.lit(True),
        lambda acc, r: acc & env.field_text(r, "date").isNotNull() & env.field_text(r, "value").isNotNull(),
    )
    return parsed.select(
        "area", "fetch_id",
        arr.isNotNull().alias("envelope_ok"),
        F.coalesce(good, F.lit(False)).alias("fields_ok"),
        arr.alias("recs"),
    )


def _stored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_records(land_population_payloads(spark, base_dir))


def population_load_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas whose stored payload cannot be loaded, with the rule it broke."""
    return load_failures_of(land_population_payloads(spark, base_dir))


def load_failures_of(stored: DataFrame) -> DataFrame:
    """The same over stored payloads."""
    return stored_records(stored).where(~F.col("envelope_ok") | ~F.col("fields_ok")).select(
        "area", "fetch_id",
        F.when(~F.col("envelope_ok"), F.lit("envelope_shape")).otherwise(F.lit(RECORD_RULE.name)).alias("rule"),
    )


def population_load_report_per_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid fetch, whether its payload would load, the rule it breaks and the typed rows it would give.

    Each body is judged by itself, in the row that holds it.
    """
    good = payloads(spark, base_dir).where(F.col("status") == 200).select("fetch_id", "area", "fetched_at", env.parsed("body").alias("v"))
    arr = env.record_array(F.col("v"))
    shaped = F.coalesce(F.forall(arr, env.is_object), F.lit(False))
    fields = F.transform(arr, lambda r: F.struct(env.field_text(r, "date").alias("date"), F.try_variant_get(r, "$.value", "bigint").alias("population"), env.field_text(r, "value").alias("value")))
    judged = good.where("v is not null").select("fetch_id", "area", "fetched_at", F.when(shaped, fields).alias("recs"))
    bad = F.size(F.filter("recs", lambda r: r["date"].isNull() | r["value"].isNull())).cast("bigint")
    typed = F.size(F.filter("recs", lambda r: parse_int(r["date"]).isNotNull() & r["population"].isNotNull())).cast("bigint")
    counted = judged.select("fetch_id", "area", "fetched_at", F.coalesce(bad, F.lit(0)).alias("bad_records"), typed.alias("typed"), F.col("recs").isNotNull().alias("shaped"))
    rule = F.when(~F.col("shaped"), "envelope_shape").when(F.col("bad_records") > 0, RECORD_RULE.name)
    return counted.select(
        "fetch_id", "area", "fetched_at", rule.isNull().alias("loads"), rule.alias("failed_rule"), "bad_records",
        F.when(rule.isNull(), F.col("typed")).otherwise(0).cast("bigint").alias("typed_rows"),
    )


def bronze_from_stored(stored: DataFrame) -> DataFrame:
    """Raw records of every stored payload that passes its checks; failing areas give no rows."""
    s = stored_records(stored).where("envelope_ok AND fields_ok")
    recs = s.select("area", "fetch_id", F.explode("recs").alias("rec"))
    return recs.select("area", "fetch_id", *env.typed_record_columns(F.col("rec")))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    typed = bronze.select("area", parse_int("date").alias("year"), F.col("value").cast("bigint").alias("population"))
    return expect_or_drop(typed, POPULATION_RULES)


def bronze_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw population records of every area whose stored payload passes its checks."""
    return bronze_from_stored(land_population_payloads(spark, base_dir))


def silver_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed population: (area, year, population) with rows lacking either dropped."""
    return silver_from_bronze(bronze_population(spark, base_dir))


def population_range_stats(spark: SparkSession, base_dir: str, first: int = 2013, last: int = 2018) -> DataFrame:
    """Mean and sample deviation of each area's population over [first, last]."""
    return range_stats_of(silver_population(spark, base_dir), first, last)


def range_stats_of(pop: DataFrame, first: int = 2013, last: int = 2018) -> DataFrame:
    """Range statistics over typed population rows (area, year, population)."""
    in_range = F.col("year").between(first, last)
    return pop.groupBy("area").agg(
        F.avg(F.when(in_range, F.col("population"))).alias("mean_population"),
        F.stddev_samp(F.when(in_range, F.col("population"))).alias("stddev_population"),
    )


def yearly_population(spark: SparkSession, base_dir: str, area: str | None = None) -> DataFrame:
    """One population per (area, year): the mean of that year's rows, as a double."""
    pop = silver_population(spark, base_dir)
    if area is not None:
        pop = pop.where(F.col("area") == area)
    return pop.groupBy("area", "year").agg(F.avg("population").alias("population"))


def population_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year population growth per area."""
    y = yearly_population(spark, base_dir)
    w = Window.partitionBy("area").orderBy("year")
    lagged = y.select(
        "area", "year", "population",
        F.lag("year").over(w).alias("prior_year"),
        F.lag("population").over(w).alias("prior_population"),
    ).where(F.col("prior_year") == F.col("year") - 1)
    return lagged.select(
        "area", "year", "population", "prior_population",
        pct_change(F.col("population"), F.col("prior_population")).alias("growth_pct"),
    )


def population_year_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span of years per area and the years missing inside it."""
    pop = silver_population(spark, base_dir)
    per_area = pop.groupBy("area").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set("year").alias("years"),
    )
    missing = F.filter(F.sequence("first_year", "last_year"), lambda y: ~F.array_contains(F.col("years"), y))
    return per_area.select(
        "area", "first_year", "last_year", F.size("years").cast("int").alias("n_years"), missing.alias("missing")
    )


def population_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each area's published figure for a year changed across successive valid fetches."""
    p = payloads(spark, base_dir).where(F.col("status") == 200).select("fetch_id", "area", "fetched_at", "body")
    recs = env.records(p, "body", ["fetch_id", "area", "fetched_at"])
    typed = recs.select(
        "fetch_id", "area", "fetched_at",
        parse_int(env.field_text(F.col("rec"), "date")).alias("year"),
        F.try_variant_get(F.col("rec"), "$.value", "bigint").alias("population"),
    ).where(F.col("year").isNotNull() & F.col("population").isNotNull())
    per_fetch = typed.groupBy("area", "year", "fetch_id", "fetched_at").agg(F.max("population").alias("population"))
    order = F.struct("fetched_at", "fetch_id")
    return per_fetch.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("population").alias("n_values"),
        F.min_by("population", order).alias("first_population"),
        F.max_by("population", order).alias("latest_population"),
    ).where((F.col("n_fetches") >= 2) & (F.col("n_values") >= 2))


def population_forecast(spark: SparkSession, base_dir: str, horizon: int = 3, window_years: int = 10) -> DataFrame:
    """Log-linear trend of each area's latest years of population, projected ahead."""
    y = yearly_population(spark, base_dir).where(F.col("population") > 0)
    recent = y.withColumn(
        "rn", F.row_number().over(Window.partitionBy("area").orderBy(F.desc("year")))
    ).where(F.col("rn") <= window_years)
    x = F.col("year").cast("double")
    ly = F.ln("population")
    fit = recent.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("year").alias("last_year"),
        F.avg(x).alias("mx"),
        F.avg(ly).alias("my"),
        F.covar_pop(x, ly).alias("cxy"),
        F.var_pop(x).alias("vx"),
    ).where((F.col("n") >= 3) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    ahead = fit.select(
        "area", "mx", "my", slope.alias("slope"),
        F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)).alias("year"),
    )
    return ahead.select(
        "area", "year",
        F.exp(F.col("my") + F.col("slope") * (F.col("year") - F.col("mx"))).alias("forecast"),
        (F.exp("slope") - 1).alias("annual_growth"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as an oracle.

ENVELOPE_RECORD_COUNTS_SQL = """
SELECT fetch_id,
       CAST(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) >= 2
                      AND json_type(body, '$[1]') = 'ARRAY'
                 THEN json_array_length(body, '$[1]') ELSE 0 END AS BIGINT) AS record_count
FROM pop_payloads
"""

CONTENT_CHANGE_PLAN_SQL = """
WITH j AS (
  SELECT fetch_id, area, fetched_at, status = 200 AND json_valid(body) AS valid,
         CASE WHEN status = 200 AND json_valid(body)
              THEN regexp_replace(body, '("(?:[^"\\\\]|\\\\.)*")|[ \\t\\n\\r]+', '\\1', 'g') END AS canon
  FROM pop_payloads
), p AS (
  SELECT *, last_value(canon IGNORE NULLS) OVER (PARTITION BY area ORDER BY fetched_at, fetch_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM j
)
SELECT fetch_id, area, valid, coalesce(valid AND (prev IS NULL OR prev <> canon), false) AS changed FROM p
"""


# --- schema inference -------------------------------------------------------------


def _split_top(s: str) -> list[str]:
    """Split a type list at commas that are not nested inside <...> or (...)."""
    parts, depth, cur = [], 0, []
    for ch in s:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur).strip())
    return parts


def variant_type_to_sql(t: str) -> str:
    """Translate a merged variant schema into the raw table's Spark SQL type.

    Integers become bigint, numbers with a fraction or exponent double,
    objects structs with fields ordered by name, arrays arrays of their merged
    element type; nulls only and mixed kinds become string.
    """
    t = t.strip()
    upper = t.upper()
    if upper.startswith("OBJECT<") and t.endswith(">"):
        fields = []
        for part in _split_top(t[len("OBJECT<"):-1]):
            name, _, ftype = part.partition(":")
            fields.append((name.strip(), variant_type_to_sql(ftype)))
        fields.sort(key=lambda f: f[0])
        return "struct<" + ",".join(f"{n}:{ft}" for n, ft in fields) + ">"
    if upper.startswith("ARRAY<") and t.endswith(">"):
        return f"array<{variant_type_to_sql(t[len('ARRAY<'):-1])}>"
    if upper in ("TINYINT", "SMALLINT", "INT", "BIGINT"):
        return "bigint"
    if upper.startswith("DECIMAL"):
        scale = upper[upper.find("(") + 1:upper.find(")")].split(",")[1] if "(" in upper else "0"
        return "bigint" if int(scale) == 0 else "double"
    if upper in ("DOUBLE", "FLOAT"):
        return "double"
    if upper == "BOOLEAN":
        return "boolean"
    return "string"


def fractions_marked(json_text: Column) -> Column:
    """JSON text in which every number written with a fraction or an exponent reads 0.5.

    A variant stores 2.0 as the integer 2; one half keeps its kind. String literals are left alone.
    """
    tokens = F.regexp_extract_all(json_text, F.lit(r'"(?:[^"\\]++|\\.)*+"|[^"]++'), F.lit(0))
    number = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
    return F.array_join(F.transform(tokens, lambda t: F.when(t.startswith('"'), t).otherwise(F.regexp_replace(t, number, "0.5"))), "")


def infer_record_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """One inferred column type per top-level record field of the stored payloads.

    The per-field type merge runs distributed (schema_of_variant_agg, with a
    partial aggregate per partition). Numbers written with a fraction or an
    exponent are doubles at every depth. Only the merged type text of each field, one
    short string per field, is translated on the driver.
    """
    stored = land_population_payloads(spark, base_dir).where(env.record_array(env.parsed("payload")).isNotNull())
    record_texts = F.from_json(F.element_at(F.from_json("payload", "array<string>"), 2), "array<string>")
    recs = stored.select(F.explode(record_texts).alias("rec_text")).select(fractions_marked(F.col("rec_text")).alias("rec_text"))
    total = recs.agg(F.count(F.lit(1)).alias("n_records"))
    as_variant = recs.select(
        F.explode(F.try_variant_get(F.try_parse_json("rec_text"), "$", "map<string,variant>")).alias("field", "val")
    )
    merged = as_variant.groupBy("field").agg(
        F.schema_of_variant_agg("val").alias("vtype"),
        F.count_if(~F.is_variant_null("val")).alias("n_present"),
    )
    per_field = merged.crossJoin(total)
    rows = []
    for r in per_field.collect():
        rows.append((r["field"], variant_type_to_sql(r["vtype"]), bool(r["n_present"] < r["n_records"])))
    return spark.createDataFrame(rows, "field string, type string, nullable boolean")


def stored_payload_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of stored payloads whose envelope passes its shape check, with date and value text."""
    s = _stored_records(spark, base_dir).where("envelope_ok")
    recs = s.select("area", F.explode("recs").alias("rec"))
    return recs.select(
        "area", env.field_text(F.col("rec"), "date").alias("date"), env.field_text(F.col("rec"), "value").alias("value")
    )


def write_stored_payloads(spark: SparkSession, base_dir: str, landing_dir: str) -> list[str]:
    """Write the stored payload of each area into ``landing_dir``; return the areas written.

    Each area's payload lives in its own folder (``area=<code>``) as JSON text.
    Only areas whose stored content differs from what the folder already
    holds are rewritten (dynamic partition overwrite), so an unchanged payload
    is never written again, and areas without a newer valid fetch keep their
    old copy. Nothing is ever deleted.
    """
    from strata.sinks.folders import exists
    from strata.sinks.publish import written

    stored = land_population_payloads(spark, base_dir).select(
        "area", F.sha2(canonical_json("payload"), 256).alias("digest"), F.col("payload").alias("value")
    )
    if exists(spark, landing_dir):
        landed = spark.read.text(landing_dir, wholetext=True).groupBy("area").agg(
            F.max(F.sha2(canonical_json("value"), 256)).alias("landed")
        )
        stored = stored.join(landed, "area", "left").where(
            F.col("landed").isNull() | (F.col("landed") != F.col("digest"))
        ).drop("landed")
    changed = written(stored.select("area", "value"), "stored_payloads")
    areas = sorted(r["area"] for r in changed.select("area").collect())
    if areas:
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("area").text(landing_dir))
    return areas


def land_population_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land each area's stored payload under the warehouse's landing folder and return the stored state.

    Reruns on unchanged input write nothing.
    """
    from strata.sinks.publish import tables_root

    write_stored_payloads(spark, base_dir, f"{tables_root(spark)}/landing/population")
    return land_population_payloads(spark, base_dir)
