"""Population payloads on hand-built API responses (all bodies are made up for the test)."""

import json

from strata.plans import population
from tests.tables import ts, write_tables


def _body(records, indent=None, meta=None):
    return json.dumps([meta or {"page": 1}, records], indent=indent)


def _rec(date, value, **extra):
    return {"indicator": {"id": "P", "value": "Pop"}, "country": {"id": "Z", "value": "Zed"},
            "countryiso3code": "ZZA", "date": date, "value": value, "unit": "", "obs_status": "", "decimal": 0, **extra}


GOOD = [_rec("2014", 110), _rec("2013", 100), _rec("2012", 90)]
REVISED = [_rec("2014", 111), _rec("2013", 100), _rec("2012", 90)]


def _fixture_tables(spark):
    rows = [
        (1, "ZZA", "u", ts(0), 200, _body(GOOD, indent=2)),
        (2, "ZZA", "u", ts(1), 200, _body(GOOD)),  # same content, other layout
        (3, "ZZA", "u", ts(2), 503, "<html>busy</html>"),
        (4, "ZZA", "u", ts(3), 200, _body(GOOD)[:-5]),  # truncated
        (5, "ZZA", "u", ts(4), 200, _body(REVISED)),
        (6, "ZZB", "u", ts(0), 200, _body([_rec("2014", None), _rec("2013", 5)])),
        (7, "ZZC", "u", ts(0), 200, _body([_rec("2014", 7), _rec("2014", 9), _rec("2025Q1", 3), _rec("2013", 2.0)])),
        (8, "ZZD", "u", ts(0), 200, _body(GOOD)),
        (9, "ZZD", "u", ts(1), 200, json.dumps([{"message": "error"}])),
    ]
    return write_tables(spark, {"pop_payloads": rows})


def test_change_plan_and_stored_copy(spark):
    folder = _fixture_tables(spark)
    plan = {r["fetch_id"]: (r["valid"], r["changed"]) for r in population.content_change_plan(spark, folder).collect()}
    assert plan == {1: (True, True), 2: (True, False), 3: (False, False), 4: (False, False), 5: (True, True),
                    6: (True, True), 7: (True, True), 8: (True, True), 9: (True, True)}
    stored = {r["area"]: (r["fetch_id"], r["record_count"]) for r in
              population.land_population_payloads(spark, folder).collect()}
    assert stored == {"ZZA": (5, 3), "ZZB": (6, 2), "ZZC": (7, 4), "ZZD": (9, 0)}


def test_failing_areas_load_nothing_and_others_load(spark):
    folder = _fixture_tables(spark)
    failures = {r["area"]: r["rule"] for r in population.population_load_failures(spark, folder).collect()}
    assert failures == {"ZZB": "has_required_fields", "ZZD": "envelope_shape"}
    typed = sorted(tuple(r) for r in population.silver_population(spark, folder).collect())
    assert typed == [("ZZA", 2012, 90), ("ZZA", 2013, 100), ("ZZA", 2014, 111),
                     ("ZZC", 2013, 2), ("ZZC", 2014, 7), ("ZZC", 2014, 9)]


def test_range_stats_and_gaps(spark):
    folder = _fixture_tables(spark)
    stats = {r["area"]: (r["mean_population"], r["stddev_population"])
             for r in population.population_range_stats(spark, folder, 2013, 2013).collect()}
    assert stats == {"ZZA": (100.0, None), "ZZC": (2.0, None)}
    gaps = {r["area"]: (r["first_year"], r["last_year"], r["n_years"], list(r["missing"]))
            for r in population.population_year_gaps(spark, folder).collect()}
    assert gaps == {"ZZA": (2012, 2014, 3, []), "ZZC": (2013, 2014, 2, [])}


def test_validity_report_and_record_counts(spark):
    folder = _fixture_tables(spark)
    rep = {r["fetch_id"]: (r["parses"], r["envelope_ok"], r["records"], r["null_values"], r["bad_dates"], r["loadable"])
           for r in population.payload_validity_report(spark, folder).collect()}
    assert rep[3] == (False, False, 0, 0, 0, False)
    assert rep[6] == (True, True, 2, 1, 0, False)
    assert rep[7] == (True, True, 4, 0, 1, True)
    assert rep[9] == (True, False, 0, 0, 0, False)


def test_inferred_record_schema(spark):
    folder = _fixture_tables(spark)
    got = {r["field"]: (r["type"], r["nullable"]) for r in population.infer_record_schema(spark, folder).collect()}
    assert got["country"] == ("struct<id:string,value:string>", False)
    assert got["date"] == ("string", False)
    # ZZC mixes an integer and a fraction; ZZB holds a null.
    assert got["value"] == ("double", True)
    assert got["decimal"] == ("bigint", False)


def test_stored_payload_files_are_written_only_when_content_changes(spark):
    import os
    import tempfile

    folder = _fixture_tables(spark)
    landing = os.path.join(tempfile.mkdtemp(prefix="payload-files-"), "population")
    assert population.write_stored_payloads(spark, folder, landing) == ["ZZA", "ZZB", "ZZC", "ZZD"]
    assert population.write_stored_payloads(spark, folder, landing) == []
    # A later fetch that only re-lays out the stored content changes nothing either.
    relaid = write_tables(spark, {"pop_payloads": [
        (1, "ZZA", "u", ts(0), 200, _body(REVISED, indent=4)),
    ]})
    assert population.write_stored_payloads(spark, relaid, landing) == []
    # Pretty-printed payloads span many lines and still land as one file per area.
    pretty = write_tables(spark, {"pop_payloads": [(1, "ZZQ", "u", ts(0), 200, _body(GOOD, indent=2))]})
    assert population.write_stored_payloads(spark, pretty, landing) == ["ZZQ"]
    assert population.write_stored_payloads(spark, pretty, landing) == []
    assert population.write_stored_payloads(spark, relaid, landing) == []
    texts = {r["area"]: json.loads(r["value"]) for r in spark.read.text(landing, wholetext=True).collect()}
    assert texts["ZZA"] == json.loads(_body(REVISED))
