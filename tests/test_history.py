"""Histories and the landing chain against brute force over small made-up tables."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import ExpectationFailed
from strata.plans import file_versions, history, landed_answer, landing, medallion, population, revisions, typed_series
from strata.session import source_id
from strata.sinks.publish import tables_root
from strata.sources.tables import read_source
from tests.tables import obs, ts, write_tables


def deliveries(n=900):
    rng = random.Random(6)
    rows = []
    for i in range(n):
        value = rng.choice(["1", "2", "2.0", "30", "NaN", "-5", "-", "0", "-0.0"])
        rows.append(obs(f"f{rng.randrange(3)}", i, rng.choice("AB"), str(2000 + rng.randrange(4)), f"Q0{rng.randrange(1, 6)}", value, day=rng.randrange(300)))
    return rows + rows[:20]


def plain(value):
    return "nan" if value is not None and value != value else None if value is None else value + 0.0


def test_history_restores_the_values_of_any_time(spark):
    folder = write_tables(spark, {"obs_raw": deliveries()})
    raw = read_source(spark, folder, "obs_raw")
    kept = history.series_value_history(spark, folder)
    assert kept.columns == ["series_id", "year", "period", "version", "value", "valid_from", "valid_to"]
    for day in (0, 40, 155, 299):
        time = F.lit(ts(day))
        now = typed_series.current_values(raw.where(F.col("landed_at") <= time))
        expected = {(r.series_id, r.year, r.period): plain(r.value) for r in now.collect()}
        assert {(r.series_id, r.year, r.period): plain(r.value) for r in history.values_as_of(kept, time).collect()} == expected
    versions = defaultdict(list)
    for r in kept.orderBy("version").collect():
        versions[r.series_id, r.year, r.period].append(r)
    for rows in versions.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.valid_to == b.valid_from and plain(a.value) != plain(b.value) for a, b in zip(rows, rows[1:]))
        assert rows[-1].valid_to is None


def test_answer_changes_equal_an_answer_per_day(spark):
    rows = [r for r in deliveries() if r[5] != "NaN"] + [obs("late", 1, "A", "2009", "Q01", "NaN", day=290)]
    folder = write_tables(spark, {"obs_raw": rows})
    expected, last, totals = [], {}, defaultdict(float)
    for day in range(300):
        for r in rows:
            if r[7] == ts(day) and r[5] != "-" and r[4] != "Q05":
                totals[r[2], int(r[3])] += float(r[5])
        for series in "AB":
            own = {y: t for (s, y), t in totals.items() if s == series}
            if own:
                year = min(own, key=lambda y: (-float("inf") if own[y] != own[y] else -own[y], y))
                if year != last.get(series):
                    expected.append((series, ts(day).date(), last.get(series), year, plain(own[year])))
                last[series] = year
    out = history.best_year_answer_changes(spark, folder).collect()
    assert sorted((r.series_id, r.day, r.previous_best_year, r.best_year, plain(r.total_value)) for r in out) == sorted(expected)


def test_line_changes_equal_the_difference_of_multisets(spark):
    rng = random.Random(3)
    bodies = [("\n" if i % 2 else "\r\n").join(rng.choices(["a", "b", "b ", "", "é", "long line"], k=rng.randrange(9))).encode("latin-1") for i in range(40)]
    rows = [(i, 1, "xy"[i % 2], len(b), 200 if i % 7 else 404, ts(40 - i), b) for i, b in enumerate(bodies)]
    lines = lambda b: Counter(x for x in (y.removesuffix("\r") for y in b.decode("latin-1").split("\n")) if x)
    expected = []
    for name in "xy":
        own = sorted((r for r in rows if r[2] == name and r[4] == 200), key=lambda r: r[5])
        for a, b in zip(own, own[1:]):
            more, less = (sum((lines(p[6]) - lines(q[6])).values()) for p, q in ((b, a), (a, b)))
            expected.append((b[0], name, a[0], more, less, more + less > 0 and len(a[6]) == len(b[6])))
    folder = write_tables(spark, {"remote_files": rows})
    assert sorted(map(tuple, file_versions.file_version_changes(spark, folder).collect())) == sorted(expected)


SITE = "http://site.test/kq/"
HEADER = b"series_id\tyear\tperiod\tvalue\tfootnote_codes\n"


def site(bad_row=b""):
    """A made-up site: one file changes, one request fails, one stored file has left the listing."""
    page = "<a href='kq.data.1'>1</a><a href='kq.data.2'>2</a><a href='kq.txt'>t</a>"
    new = HEADER + b"A \t2013\tQ01\t 5\t\nA\t2014\tQ01\t4\t\nA\t2014\tQ02\t1.000000000001\t\n" + bad_row
    return {
        "listing_pages": [(1, 1, SITE, ts(1), page)],
        "remote_files": [(1, 1, "kq.data.1", len(new), 200, ts(1), new), (2, 1, "kq.data.2", None, 500, ts(1), None), (3, 1, "kq.txt", 5, 200, ts(1), b"caf\xe9!")],
        "local_files": [(n, len(b), ts(0), b) for n, b in [
            ("kq.data.1", HEADER), ("kq.data.2", HEADER + b"B\t2001\tQ04\t7\t\n"), ("kq.data.old", HEADER + b"C\t1999\tQ03\t1\t\n"), ("kq.data.none", b"")]],
    }


def test_landed_files_give_the_best_year(spark):
    folder = write_tables(spark, site())
    for _ in range(2):
        out = landed_answer.landing_to_best_year(spark, folder).collect()
        assert sorted((r.series_id, r.best_year) for r in out) == [("A", 2013), ("B", 2001), ("C", 1999)]
    state = f"{tables_root(spark)}/landing/series-{source_id(folder)}"
    files = {r.path.rpartition("/")[2]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{state}/files").collect()}
    assert files["kq.data.2"].endswith(b"7\t\n") and files["kq.txt"] == "café!".encode()
    assert len(files) == 4  # Spark doesn't list the empty file
    assert landed_answer.sync_landing_folder(spark, landing.land_series_files(spark, folder), state) == 0


def test_a_bad_landed_row_publishes_nothing(spark):
    landed_answer.landing_to_best_year(spark, write_tables(spark, site()))
    before = spark.table("strata.landed_best_year").count()
    with pytest.raises(ExpectationFailed):
        landed_answer.landing_to_best_year(spark, write_tables(spark, site(b"\t2014\tQ03\t1\t\n")))
    assert spark.table("strata.landed_best_year").count() == before == 3


def test_late_rows_of_a_merged_day_arrive(spark, tmp_path):
    rows = deliveries(200)
    first, late = rows[:150], rows[150:]
    revisions.merge_days(spark, read_source(spark, write_tables(spark, {"obs_raw": first}), "obs_raw"), str(tmp_path))
    folder = write_tables(spark, {"obs_raw": first + late})
    out = revisions.merge_days(spark, read_source(spark, folder, "obs_raw"), str(tmp_path))
    expected = typed_series.current_series_values(spark, folder)
    assert sorted(map(repr, out.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_failing_areas_are_stored_by_the_load(spark):
    good, bad = '[{}, [{"date": "2013", "value": 5}]]', '[{}, [{"date": "2013", "value": null}]]'
    folder = write_tables(spark, {"pop_payloads": [(1, "A", "u", ts(1), 200, good), (2, "B", "u", ts(1), 200, bad), (3, "C", "u", ts(1), 200, "[]")]})
    assert [r.area for r in medallion.bronze_population_load(spark, folder).collect()] == ["A"]
    failures = spark.table("strata.population_load_failures").orderBy("area").collect()
    assert [tuple(r) for r in failures] == [("B", 2, "has_required_fields"), ("C", 3, "envelope_shape")]


def test_number_spelling_counts_at_every_depth(spark):
    record = '{"a": {"b": 2.0, "c": [1, 1e2], "d": "2.0 \\" 3.5"}, "e": 7, "f": [{"g": 1}, {"g": 2.50}]}'
    folder = write_tables(spark, {"pop_payloads": [(1, "A", "u", ts(1), 200, f"[{{}}, [{record}]]")]})
    types = {r.field: r.type for r in population.infer_record_schema(spark, folder).collect()}
    assert types == {"a": "struct<b:double,c:array<double>,d:string>", "e": "bigint", "f": "array<struct<g:double>>"}
