"""Judged downloads, withdrawn files and trend breaks against plain Python over small made-up tables."""

import random

import numpy as np

from strata.plans import deliveries, trend_breaks, typed_series
from strata.sources.tables import read_source
from tests.tables import obs, ts, write_tables

HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes\n"


def test_downloads_are_judged_against_the_last_accepted_one(spark):
    good = "A\t2013\tQ01\t1\t\n"
    bodies = [good * 100, "", good * 89, good * 90, good * 85 + "A\t2013\tQ01\t-\t\n" * 5, good * 96 + "A\tx\tQ01\t1\t\n" * 4, good * 99 + "\t2013\tQ01\t1\t\n", good * 86, good * 90 + "A\t1\tQ01\t-\t\n" * 5]
    rows = [(i, 1, "kq.data.1", 1, 200, ts(i), (HEADER + b).encode()) for i, b in enumerate(bodies)]
    rows += [(50, 1, "kq.txt", 1, 200, ts(1), b"x"), (51, 1, "kq.data.2", 1, 500, ts(1), None)]
    out = deliveries.download_quality_gate(spark, write_tables(spark, {"remote_files": rows})).orderBy("check_id").collect()
    assert [(r.rows, r.bad_rows, r.reason, r.previous_check_id) for r in out] == [
        (100, 0, None, None), (0, 0, "empty", 0), (89, 0, "fewer_rows", 0), (90, 0, None, 0), (90, 5, "bad_rows", 3),
        (100, 4, None, 3), (100, 1, "required_fields", 5), (86, 0, "fewer_rows", 5), (95, 5, "bad_rows", 5),
    ]
    assert [tuple(r) for r in spark.table("strata.accepted_downloads").collect()] == [("kq.data.1", 5)]
    assert spark.table("strata.rejected_downloads").count() == 6


def test_withdrawing_a_file_restores_what_it_replaced(spark):
    rng = random.Random(1)
    rows = [obs(rng.choice(["f", "g", "bad"]), i, "A", str(2000 + rng.randrange(30)), "Q01", str(i), day=rng.randrange(50)) for i in range(120)]
    folder, without = write_tables(spark, {"obs_raw": rows}), write_tables(spark, {"obs_raw": [r for r in rows if r[0] != "bad"]})
    latest = lambda own: {r[3]: r for r in sorted(own, key=lambda r: (r[7], r[1], r[0]))}
    now, rest = latest(rows), latest([r for r in rows if r[0] != "bad"])
    expected = [("A", int(y), "Q01", float(r[5]), float(rest[y][5]) if y in rest else None, rest[y][0] if y in rest else None) for y, r in now.items() if r[0] == "bad"]
    for _ in range(2):
        assert sorted(map(tuple, deliveries.withdraw_series_file(spark, folder, "bad").collect()), key=str) == sorted(expected, key=str)
    values = typed_series.current_values(read_source(spark, without, "obs_raw"))
    assert sorted(map(str, spark.table("strata.remaining_series_values").collect())) == sorted(map(str, values.collect()))
    assert deliveries.withdraw_series_file(spark, folder, "none").collect() == []


def test_trend_breaks(spark):
    bent = [("bent", y, 3.0 * y if y < 2010 else 3.0 * 2010 - 7.0 * (y - 2010) + 50) for y in range(2000, 2021)]
    straight = [("straight", y, 1e9 + 2.0 * y) for y in range(2000, 2012)]
    noise = np.random.default_rng(2).normal(size=15)
    noisy = [("noisy", 1990 + i, float(v)) for i, v in enumerate(noise)]
    rows = bent + straight + noisy + [("short", y, float(y % 3)) for y in range(9)] + [("short", 9, float("nan"))]
    out = {r.series_id: r for r in trend_breaks.breaks_of(spark.createDataFrame(rows, "series_id string, year int, annual_value double")).collect()}
    assert set(out) == {"bent", "straight", "noisy"}
    assert (out["bent"].break_year, round(out["bent"].slope_before, 9), round(out["bent"].slope_after, 9), round(out["bent"].gain, 9)) == (2010, 3, -7, 1)
    assert tuple(out["straight"]) == ("straight", 12, None, None, None, None)
    years = np.arange(1990, 2005)
    left = lambda x, y: np.polyfit(x - 1990, y, 1, full=True)[1][0]
    errors = {int(years[k]): left(years[:k], noise[:k]) + left(years[k:], noise[k:]) for k in range(5, 11)}
    best = min(errors, key=errors.get)
    assert out["noisy"].break_year == best and abs(out["noisy"].gain - (1 - errors[best] / left(years, noise))) < 1e-9
