"""Population jobs against a plain-Python reading of the same responses (sf0.01 and the odd tables)."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from strata.plans import population
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _load(folder):
    t = pq.read_table(os.path.join(data_root(), folder, "pop_payloads.parquet")).to_pylist()
    return sorted(t, key=lambda r: (r["area"], r["fetched_at"], r["fetch_id"]))


def _exact(body):
    """Parsed body keeping key order and number spelling; None when not JSON."""
    try:
        return json.loads(body, object_pairs_hook=lambda p: ("obj", tuple(p)),
                          parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
    except ValueError:
        return None


def _records(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, list) and len(v) >= 2 and isinstance(v[1], list):
        return v[1]
    return None


def _replay(rows):
    stored, plan = {}, {}
    for r in rows:
        valid = r["status"] == 200 and _exact(r["body"]) is not None
        changed = valid and (r["area"] not in stored or _exact(stored[r["area"]]["body"]) != _exact(r["body"]))
        plan[r["fetch_id"]] = (valid, changed)
        if changed:
            stored[r["area"]] = r
    return stored, plan


def _int_text(s):
    s = s.strip(" \t\r\n\x0b\x0c") if isinstance(s, str) else None
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _typed(stored):
    out = []
    for area, r in stored.items():
        recs = _records(r["body"])
        if recs is None or any(not isinstance(x, dict) or x.get("date") is None or x.get("value") is None
                               for x in recs):
            continue
        for x in recs:
            year = _int_text(str(x["date"]))
            if year is not None:
                out.append((area, year, int(x["value"])))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_and_loads(spark, folder):
    rows = _load(folder)
    base = os.path.join(data_root(), folder)
    stored, plan = _replay(rows)
    got_plan = {r["fetch_id"]: (r["valid"], r["changed"]) for r in population.content_change_plan(spark, base).collect()}
    assert got_plan == plan
    got_stored = {r["area"]: r for r in population.land_population_payloads(spark, base).collect()}
    assert set(got_stored) == set(stored)
    for area, r in stored.items():
        g = got_stored[area]
        assert g["fetch_id"] == r["fetch_id"] and json.loads(g["payload"]) == json.loads(r["body"])
        assert g["record_count"] == len(_records(r["body"]) or [])
    typed = sorted(tuple(r) for r in population.silver_population(spark, base).collect())
    assert typed == sorted(_typed(stored))


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_records_and_grades(spark, folder):
    rows = _load(folder)
    base = os.path.join(data_root(), folder)
    expected = {}
    grades = {}
    for r in rows:
        recs = _records(r["body"])
        parses = _exact(r["body"]) is not None
        nulls = bad = 0
        for i, x in enumerate(recs or []):
            obj = x if isinstance(x, dict) else {}
            date, value = obj.get("date"), obj.get("value")
            expected[(r["fetch_id"], i)] = (x, None if date is None else str(date), value)
            nulls += value is None
            bad += not (date is not None and re.fullmatch(r"[0-9]+", str(date).strip()))
        ok = recs is not None
        grades[r["fetch_id"]] = (parses, ok, len(recs or []), nulls if ok else 0, bad if ok else 0,
                                 r["status"] == 200 and ok and nulls == 0)
    got = {(r["fetch_id"], r["position"]): r for r in population.read_json_envelope(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (x, date, value) in expected.items():
        g = got[k]
        assert (json.loads(g["record"]) if g["record"] is not None else None) == x
        assert g["date"] == date
        assert (None if g["value"] is None else float(g["value"])) == (None if value is None else float(value))
    rep = {r["fetch_id"]: (r["parses"], r["envelope_ok"], r["records"], r["null_values"], r["bad_dates"], r["loadable"])
           for r in population.payload_validity_report(spark, base).collect()}
    assert rep == grades


@pytest.mark.parametrize("folder", FOLDERS)
def test_population_analytics(spark, folder):
    rows = _load(folder)
    base = os.path.join(data_root(), folder)
    stored, _ = _replay(rows)
    typed = _typed(stored)
    by_year = {}
    for area, year, pop in typed:
        by_year.setdefault((area, year), []).append(pop)
    mean = {k: sum(v) / len(v) for k, v in by_year.items()}
    growth = {}
    for (area, year), p in mean.items():
        prior = mean.get((area, year - 1))
        if prior is not None:
            growth[(area, year)] = (p, prior, None if prior == 0 else 100 * (p - prior) / prior)
    got = {(r["area"], r["year"]): (r["population"], r["prior_population"], r["growth_pct"])
           for r in population.population_growth(spark, base).collect()}
    assert set(got) == set(growth)
    for k, v in growth.items():
        assert all((a is None and b is None) or math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k], v))
    # Forecasts: log-linear least squares over the latest ten positive years.
    fc = {(r["area"], r["year"]): r for r in population.population_forecast(spark, base).collect()}
    for area in {a for a, _ in mean}:
        pts = sorted(((y, p) for (a, y), p in mean.items() if a == area and p > 0), reverse=True)[:10]
        if len(pts) < 3:
            continue
        xs = [y for y, _ in pts]
        ys = [math.log(p) for _, p in pts]
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        last = max(xs)
        for h in (1, 2, 3):
            g = fc[(area, last + h)]
            assert math.isclose(g["forecast"], math.exp(my + slope * (last + h - mx)), rel_tol=1e-9)
            assert math.isclose(g["annual_growth"], math.exp(slope) - 1, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_population_revisions(spark, folder):
    rows = _load(folder)
    base = os.path.join(data_root(), folder)
    per = {}
    for r in rows:
        if r["status"] != 200:
            continue
        recs = _records(r["body"])
        if recs is None:
            continue
        best = {}
        for x in recs:
            if not isinstance(x, dict) or x.get("value") is None or x.get("date") is None:
                continue
            year = _int_text(str(x["date"]))
            if year is None:
                continue
            best[year] = max(best.get(year, int(x["value"])), int(x["value"]))
        for year, pop in best.items():
            per.setdefault((r["area"], year), []).append(((r["fetched_at"], r["fetch_id"]), pop))
    expected = {}
    for k, seq in per.items():
        seq.sort()
        pops = [p for _, p in seq]
        if len(seq) >= 2 and len(set(pops)) >= 2:
            expected[k] = (len(seq), len(set(pops)), pops[0], pops[-1])
    got = {(r["area"], r["year"]): (r["n_fetches"], r["n_values"], r["first_population"], r["latest_population"])
           for r in population.population_revisions(spark, base).collect()}
    assert got == expected
