"""Layered refresh: publication with metadata, failure keeps the old version, reruns are identical, dry run."""

import json

import pytest

from strata.operators.quality import ExpectationFailed
from strata.plans import medallion
from strata.sinks.publish import DATABASE, table_properties
from tests.tables import obs, ts, write_tables


def _tables(bad_line=False):
    text = "series_id\tyear\tperiod\tvalue\tfootnote_codes\nA\t2013\tQ01\t1.5\t\nA\t2013\tQ02\t2.5\t\n"
    if bad_line:
        text += "B\t\tQ01\t1\t\n"
    return {
        "local_files": [("zz.data.1", len(text), ts(0), text.encode())],
        "obs_raw": [obs("f", 2, "NVS00000001", "2013", "Q01", "1.5"), obs("f", 3, "NVS00000001", "2013", "Q02", "2.5")],
    }


def test_refresh_publishes_and_rerun_is_identical(spark):
    folder = write_tables(spark, _tables())
    first = {r["table_name"]: r["rows"] for r in medallion.medallion_refresh(spark, folder).collect()}
    assert first["bronze_series_load"] == 2 and first["silver_series_load"] == 2 and first["best_year_per_series"] == 1
    props = table_properties(spark, "best_year_per_series")
    assert props["quality"] == "gold" and props["implementation"] == "dataframe"
    assert table_properties(spark, "bronze_series_load")["layer"] == "raw"
    before = sorted(tuple(r) for r in spark.table(f"{DATABASE}.silver_series_load").collect())
    second = {r["table_name"]: r["rows"] for r in medallion.medallion_refresh(spark, folder).collect()}
    assert second == first
    assert sorted(tuple(r) for r in spark.table(f"{DATABASE}.silver_series_load").collect()) == before


def test_failed_refresh_keeps_previous_version(spark):
    good = write_tables(spark, _tables())
    medallion.medallion_refresh(spark, good)
    published = spark.table(f"{DATABASE}.bronze_series_load").count()
    bad = write_tables(spark, _tables(bad_line=True))
    import os

    from strata.sinks.publish import tables_root

    versions_before = set(os.listdir(os.path.join(tables_root(spark), "bronze_series_load")))
    with pytest.raises(ExpectationFailed):
        medallion.medallion_refresh(spark, bad)
    assert spark.table(f"{DATABASE}.bronze_series_load").count() == published
    # The rejected raw version is not left behind.
    assert set(os.listdir(os.path.join(tables_root(spark), "bronze_series_load"))) == versions_before


def test_dry_run_lists_every_column_without_writing(spark):
    folder = write_tables(spark, _tables(bad_line=True))
    cols = {(r["table_name"], r["position"]): (r["column_name"], r["data_type"])
            for r in medallion.medallion_dry_run(spark, folder).collect()}
    assert cols[("bronze_population_load", 3)] == ("indicator", "struct<id:string,value:string>")
    assert cols[("silver_series_load", 2)] == ("year", "int")
    assert cols[("series_population_join", 3)] == ("population", "bigint")
    assert len({t for t, _ in cols}) == 7


def test_expectation_metrics_count_each_rule_before_drops(spark):
    folder = write_tables(spark, {"obs_raw": [obs("f", 2, "A", "20x3", "Q01", "-")],
                                  "local_files": _tables(bad_line=True)["local_files"]})
    rep = {(r["table_name"], r["rule"]): (r["action"], r["passed"], r["failed"])
           for r in medallion.expectation_metrics_report(spark, folder).collect()}
    assert rep[("bronze_series_load", "has_required_columns")] == ("fail", 2, 1)
    assert rep[("silver_series_load", "valid_year")] == ("drop", 0, 1)
    assert rep[("silver_series_load", "valid_value")] == ("drop", 0, 1)
    assert rep[("silver_series_load", "valid_series_id")] == ("drop", 1, 0)


def test_single_table_publish_records_drop_counts(spark):
    from strata.plans.medallion import silver_series_load

    folder = write_tables(spark, {"obs_raw": [obs("f", 2, "A", "20x3", "Q01", "1"), obs("f", 3, "A", "2013", "Q01", "-"),
                                              obs("f", 4, "A", "2013", "Q02", "2")]})
    published = silver_series_load(spark, folder)
    assert published.count() == 1
    props = table_properties(spark, "silver_series_load")
    assert props["dropped.valid_year"] == "1" and props["dropped.valid_value"] == "1"
    assert props["dropped.valid_series_id"] == "0" and props["quality"] == "silver"


def test_dry_run_writes_nothing(spark):
    import os

    from strata.sinks.publish import tables_root

    folder = write_tables(spark, _tables())
    root = tables_root(spark)
    before = sorted(os.walk(root)) if os.path.exists(root) else []
    medallion.medallion_dry_run(spark, folder).collect()
    after = sorted(os.walk(root)) if os.path.exists(root) else []
    assert after == before


def test_published_answers_take_parameters(spark):
    records = [{"date": str(year), "value": 100 * year} for year in (2010, 2011, 2012)]
    fetches = [
        (n, area, "u", ts(n), 200, json.dumps([{"total": 3}, records if area == "BBB" else records[:1]])) for n, area in enumerate(["BBB", "AAA"])
    ]
    rows = [obs("f", 1, "S", "2011", "Q02", "7"), obs("f", 2, "S", "2013", "Q02", "8"), obs("f", 3, "S", "2011", "Q01", "9")]
    folder = write_tables(spark, {"obs_raw": rows, "pop_payloads": fetches})
    joined = medallion.series_population_join(spark, folder, series_id="S", period="Q02", area="BBB")
    assert [tuple(r) for r in joined.collect()] == [(2011, 7.0, 201100), (2013, 8.0, None)]
    properties = table_properties(spark, "series_population_join")
    assert (properties["parameter.area"], properties["parameter.period"], properties["quality"]) == ("BBB", "Q02", "gold")
    stats = {r.area: r.mean_population for r in medallion.population_range_stats(spark, folder, first=2011, last=2012).collect()}
    assert stats == {"AAA": None, "BBB": 201150.0}
