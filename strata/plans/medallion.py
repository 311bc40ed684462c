"""The seven layered tables: build, validate, publish, and describe them.

Raw (bronze) tables come from the landing area and the population payloads,
typed (silver) tables apply the drop rules, and the analytical (gold) tables
answer the three questions. A refresh stages every table as a new version
and switches the published views only after all of them are written and the
series fail rule has passed, so a failed run leaves the previous versions in
place, and a rerun on unchanged input publishes identical tables.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from strata.operators.joins import PLAN_ONLY_CONF
from strata.operators.quality import expect_or_drop, expect_or_fail, rule_metrics
from strata.operators.series import SERIES_RULES, TYPED_COLUMNS, type_series
from strata.plans import best_year, joins, landing, population, typed_series
from strata.session import new_run_id
from strata.sinks.publish import DATABASE, stage, switch_view, written


#: View of the areas that the raw population load has left out.
LOAD_FAILURES = "population_load_failures"


class Layered:
    """One layered table: how to build it, its layer and its published metadata."""

    def __init__(self, name, layer, build, comment, properties):
        self.name = name
        self.layer = layer
        self.build = build
        self.comment = comment
        self.properties = properties


def layered_tables() -> list[Layered]:
    """The seven tables in dependency order."""
    return [
        Layered("bronze_series_load", "bronze", landing.bronze_series,
                "Raw series rows of every landed data file, text kept as published",
                {"quality": "bronze", "layer": "raw"}),
        Layered("bronze_population_load", "bronze", population.bronze_population,
                "Raw population records of each area's stored payload",
                {"quality": "bronze", "layer": "raw"}),
        Layered("silver_series_load", "silver", typed_series.silver_series,
                "Typed series rows: trimmed text, integer year, double value",
                {"quality": "silver", "layer": "typed"}),
        Layered("silver_population_load", "silver", population.silver_population,
                "Typed population: one row per area and year record",
                {"quality": "silver", "layer": "typed"}),
        Layered("population_range_stats", "gold", population.population_range_stats,
                "Mean and sample standard deviation of population per area over a range of years",
                {"quality": "gold", "implementation": "dataframe"}),
        Layered("best_year_per_series", "gold", best_year.best_year_per_series,
                "Year with the highest sum of quarterly values per series",
                {"quality": "gold", "implementation": "dataframe"}),
        Layered("series_population_join", "gold", joins.series_population_join,
                "One series and quarter by year with the area's population",
                {"quality": "gold", "implementation": "dataframe"}),
    ]


def expectation_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows passing and failing each named rule of the raw and typed tables."""
    bronze_series = rule_metrics(landing.bronze_series(spark, base_dir), "bronze_series_load",
                                 [landing.REQUIRED_SERIES_FIELDS])
    stored = population.stored_payload_records(spark, base_dir)
    bronze_pop = rule_metrics(stored, "bronze_population_load", [population.RECORD_RULE])
    silver_series = rule_metrics(typed_series.typed_rule_frame(spark, base_dir), "silver_series_load", SERIES_RULES)
    typed_pop = population.bronze_population(spark, base_dir).select(
        population.parse_int("date").alias("year"), F.col("value").cast("bigint").alias("population")
    )
    silver_pop = rule_metrics(typed_pop, "silver_population_load", population.POPULATION_RULES)
    return reduce(DataFrame.unionByName, [bronze_series, bronze_pop, silver_series, silver_pop])


def medallion_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the seven tables with its position and Spark SQL type; nothing is written.

    Only schemas are resolved: building a plan reads Parquet footers, never
    data, and the fail rules are not evaluated.
    """
    rows = []
    spark.conf.set(PLAN_ONLY_CONF, "true")
    try:
        for t in layered_tables():
            schema = t.build(spark, base_dir).schema
            for pos, field in enumerate(schema.fields, start=1):
                rows.append((t.name, pos, field.name, field.dataType.simpleString()))
    finally:
        spark.conf.unset(PLAN_ONLY_CONF)
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def _observed_build(t: Layered, spark: SparkSession, base_dir: str, tag: str, paths: dict[str, str]):
    """The table's DataFrame with observations: rows written, and rule counts before any drop.

    ``paths`` names the versions that this run has staged so far. The raw population load judges each stored payload
    once: areas that pass give rows, and those that fail are staged beside them with the rule they broke.
    """
    pre = Observation(f"{t.name}_{tag}_rules")
    post = Observation(f"{t.name}_{tag}_rows")
    if t.name == "bronze_series_load":
        pre = None
        df = expect_or_fail(landing.bronze_series(spark, base_dir), [landing.REQUIRED_SERIES_FIELDS], t.name)
    elif t.name == "silver_series_load":
        typed = type_series(typed_series.raw_series(spark, base_dir))
        typed = typed.observe(pre, *[F.count_if(~r.holds()).alias(r.name) for r in SERIES_RULES])
        df = expect_or_drop(typed, SERIES_RULES).select(*TYPED_COLUMNS)
    elif t.name == "bronze_population_load":
        pre = None
        stored = written(population.land_population_payloads(spark, base_dir), "stored_payloads")
        paths[LOAD_FAILURES] = stage(population.load_failures_of(stored), spark, LOAD_FAILURES, tag)
        df = population.bronze_from_stored(stored)
    elif t.name == "silver_population_load":
        staged = paths.get("bronze_population_load")
        bronze = spark.read.parquet(staged) if staged else population.bronze_population(spark, base_dir)
        typed = bronze.select(
            "area", population.parse_int("date").alias("year"), F.col("value").cast("bigint").alias("population")
        ).observe(pre, *[F.count_if(~r.holds()).alias(r.name) for r in population.POPULATION_RULES])
        df = expect_or_drop(typed, population.POPULATION_RULES)
    else:
        pre = None
        df = t.build(spark, base_dir)
    return df.observe(post, F.count(F.lit(1)).alias("rows")), pre, post


def _stage_table(t: Layered, spark: SparkSession, base_dir: str, version: str, paths: dict[str, str]):
    """Write one table's new version; return (path, rows, properties). Raises before writing on a fail rule."""
    df, pre, post = _observed_build(t, spark, base_dir, version, paths)
    path = stage(df, spark, t.name, version)
    rules = dict(pre.get) if pre is not None else {}
    props = dict(t.properties)
    if t.layer == "silver":
        props.update({f"dropped.{k}": str(int(v)) for k, v in rules.items()})
    return path, int(post.get["rows"]), props


def _gold_from_staged(t: Layered, spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """A gold table built from the staged typed tables instead of the raw sources."""
    typed = spark.read.parquet(paths["silver_series_load"])
    pop = spark.read.parquet(paths["silver_population_load"])
    if t.name == "population_range_stats":
        return population.range_stats_of(pop)
    if t.name == "best_year_per_series":
        return best_year.best_year_of(typed)
    return joins.series_join_of(typed, pop)


def refresh(spark: SparkSession, base_dir: str, version: str | None = None) -> list[tuple[str, str, int]]:
    """Rebuild and publish the seven tables; return (table_name, layer, rows) per table.

    Raw and typed tables are built from the sources; analytical tables read
    the typed versions just staged, so raw text is typed once per refresh.
    Rule counts are observed while each table is staged, so checks cost no
    extra pass; typed tables record their per-rule drop counts as table
    properties. Views switch only after every table is staged, in
    dependency order, so a failed run leaves every previous version published.
    """
    version = version or new_run_id()
    staged = []
    paths: dict[str, str] = {}
    for t in layered_tables():
        if t.layer == "gold":
            post = Observation(f"{t.name}_{version}_rows")
            df = _gold_from_staged(t, spark, paths).observe(post, F.count(F.lit(1)).alias("rows"))
            path = stage(df, spark, t.name, version)
            staged.append((t, path, int(post.get["rows"]), dict(t.properties)))
        else:
            path, rows, props = _stage_table(t, spark, base_dir, version, paths)
            staged.append((t, path, rows, props))
        paths[t.name] = staged[-1][1]
    for t, path, _, props in staged:
        switch_view(spark, t.name, path, t.comment, props)
    _report_failures(spark, paths)
    return [(t.name, t.layer, n) for t, _, n, _ in staged]


def _report_failures(spark: SparkSession, paths: dict[str, str]) -> None:
    """Publish the areas that this run could not load, if it has judged any."""
    if LOAD_FAILURES in paths:
        switch_view(spark, LOAD_FAILURES, paths[LOAD_FAILURES], "Areas whose stored payload can't be loaded, with the rule it breaks", {"quality": "quarantine", "layer": "raw"})


def publish_layered(spark: SparkSession, base_dir: str, name: str, **parameters) -> DataFrame:
    """Rebuild and publish one layered table, then return the published table.

    ``parameters`` go to the function that builds an analytical table, and are kept among the table's properties.
    """
    t = {x.name: x for x in layered_tables()}[name]
    given = {k: v for k, v in parameters.items() if v is not None}
    if given:
        properties = t.properties | {f"parameter.{k}": str(v) for k, v in given.items()}
        t = Layered(t.name, t.layer, partial(t.build, **given), t.comment, properties)
    paths: dict[str, str] = {}
    path, _, props = _stage_table(t, spark, base_dir, new_run_id(), paths)
    switch_view(spark, t.name, path, t.comment, props)
    _report_failures(spark, paths)
    return spark.table(f"{DATABASE}.{t.name}")


def medallion_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild, validate and publish the seven tables; one row per table with its published row count."""
    result = refresh(spark, base_dir)
    return spark.createDataFrame(result, "table_name string, layer string, rows bigint")


def bronze_series_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the raw series table (fails before publishing if a required field is missing)."""
    return publish_layered(spark, base_dir, "bronze_series_load")


def bronze_population_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the raw population table; failing areas are stored with their rule as view population_load_failures."""
    return publish_layered(spark, base_dir, "bronze_population_load")


def silver_series_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the typed series table, with rows dropped per rule recorded as table properties."""
    return publish_layered(spark, base_dir, "silver_series_load")


def silver_population_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the typed population table, with rows dropped per rule recorded as table properties."""
    return publish_layered(spark, base_dir, "silver_population_load")


def population_range_stats(spark: SparkSession, base_dir: str, first: int = 2013, last: int = 2018) -> DataFrame:
    """Publish population statistics over the years ``first`` to ``last`` as a refreshed gold view."""
    return publish_layered(spark, base_dir, "population_range_stats", first=first, last=last)


def best_year_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the best year per series as a refreshed gold view."""
    return publish_layered(spark, base_dir, "best_year_per_series")


def series_population_join(
    spark: SparkSession, base_dir: str, series_id: str = "NVS00000001", period: str = "Q01", area: str | None = None
) -> DataFrame:
    """Publish one series and period by year with an area's population, sorted by year, as a refreshed gold view.

    Without an area, the first one with typed population rows is taken.
    """
    joined = publish_layered(spark, base_dir, "series_population_join", series_id=series_id, period=period, area=area)
    return joined.orderBy("year")
