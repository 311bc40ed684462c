"""Revision profiles against values followed delivery by delivery."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np

from strata.plans.revision_profile import revision_profile, series_revision_profile
from strata.sources.tables import read_source
from tests.tables import obs, ts, write_tables


def made_up_deliveries():
    rng, rows = random.Random(8), []
    for series, drift in (("RISES", 0.05), ("FALLS", -0.05), ("STEADY", 0.0), ("ODD", 0.02)):
        for year in range(2000, 2016):
            value, day = rng.uniform(50, 60), rng.randrange(250)
            for _ in range(rng.randrange(2, 5)):
                text = rng.choice(["0", "NaN", "-5", f"{value}"]) if series == "ODD" else f"{value}"
                rows.append(obs("f", len(rows), series, str(year), "Q01", text, day=day))
                day += rng.randrange(1, 60)
                value *= 1 + drift * rng.uniform(0.5, 1)
    return rows + rows[:9] + [obs("f", 10_000, "YOUNG", "2020", "Q01", "1", day=420)]


def brute_force(rows, min_days):
    newest, keys = max(r[7] for r in rows), defaultdict(list)
    for r in sorted(set(rows), key=lambda r: (r[7], r[1])):
        keys[r[2], r[3]].append((r[7], float(r[5])))
    series = defaultdict(list)
    for (name, _), values in keys.items():
        changes = [t for (_, a), (t, b) in zip(values, values[1:]) if a != b and not (a != a and b != b)]
        if (newest - values[0][0]).days >= min_days:
            first, last = values[0][1], values[-1][1]
            pct = 100 * (last - first) / abs(first) if first and math.isfinite(first) and math.isfinite(last) else None
            series[name].append((pct, (changes[-1] - values[0][0]).days if changes else None))
    out = {}
    for name, found in series.items():
        pct, days = [p for p, _ in found if p is not None], [d for _, d in found if d is not None]
        mean = statistics.mean(pct)
        clear = len(pct) >= 10 and abs(mean) * math.sqrt(len(pct)) > 2 * statistics.stdev(pct)
        bias = ("up" if mean > 0 else "down") if clear else None
        out[name] = (len(found), len(days), mean, statistics.mean(map(abs, pct)), float(np.percentile(days, 90)) if days else None, bias)
    return out


def test_equals_brute_force(spark):
    rows = made_up_deliveries()
    raw = read_source(spark, write_tables(spark, {"obs_raw": rows}), "obs_raw")
    for min_days in (90, 250):
        expected = brute_force(rows, min_days)
        found = {r[0]: tuple(r)[1:] for r in revision_profile(raw, min_days).collect()}
        assert set(found) == set(expected) == {"RISES", "FALLS", "STEADY", "ODD"}
        for name, values in expected.items():
            assert all(a == b if isinstance(b, str | None) else math.isclose(a, b, abs_tol=1e-9) for a, b in zip(found[name], values)), name
        if min_days == 90:  # later, fewer than ten figures of a series are left
            assert [found[n][-1] for n in ("RISES", "FALLS", "STEADY")] == ["up", "down", None]


def test_no_rows(spark):
    assert series_revision_profile(spark, write_tables(spark, {})).collect() == []
    unread = write_tables(spark, {"obs_raw": [("f", 1, None, None, None, None, None, ts(0))]})
    assert series_revision_profile(spark, unread).collect() == []
