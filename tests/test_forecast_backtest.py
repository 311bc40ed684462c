"""Backtest errors against forecasts made anew from each series cut off before the tested quarter."""

import math
import random

from strata.plans.forecast_backtest import backtest, forecast_backtest
from strata.plans.series_models import next_period_forecast
from tests.tables import obs, write_tables


def made_up_series():
    rng = random.Random(3)
    wave = lambda t: 50 + 0.4 * t + (5, -3, 1, -2)[t % 4] + rng.gauss(0, 2)
    series = {"WHOLE": {t: wave(t) for t in range(8001, 8030)}}
    series["GAPS"] = {t: wave(t) for t in range(8001, 8050) if t not in (8011, 8013, 8026, 8027)}
    series["FAR"] = {t: wave(t % 100) for t in (*range(8001, 8012), *range(2_000_000_001, 2_000_000_012))}
    series["SHORT"] = {t: wave(t) for t in range(8001, 8009)}
    series["YEARLY"] = {t: wave(t) for t in range(8001, 8101, 4)}
    return series


def rows_of(name, quarters):
    return [obs("f", t, name, str((t - 1) // 4), f"Q0{(t - 1) % 4 + 1}", repr(v)) for t, v in quarters.items()]


def test_equals_forecasts_of_series_cut_off_before_each_quarter(spark):
    series, cut, tested = made_up_series(), [], {}
    for name, quarters in series.items():
        for t in quarters:
            earlier = {s: v for s, v in quarters.items() if s < t}
            if len(earlier) >= 8 and t - 1 in earlier and t - 4 in earlier:
                tested[f"{name}|{t}"] = name, quarters[t], earlier[t - 4]
                cut += rows_of(f"{name}|{t}", earlier)
    ahead = next_period_forecast(spark, write_tables(spark, {"obs_raw": cut})).collect()
    errors = {}
    for r in ahead:
        name, value, year_ago = tested[r.series_id]
        errors.setdefault(name, []).append((abs(value - r.forecast), abs(value - year_ago)))
    folder = write_tables(spark, {"obs_raw": [row for name, quarters in series.items() for row in rows_of(name, quarters)]})
    found = {r.series_id: r for r in forecast_backtest(spark, folder).collect()}
    assert set(found) == set(errors) == {"WHOLE", "GAPS", "FAR"}
    for name, pairs in errors.items():
        own, naive = (sum(x) / len(pairs) for x in zip(*pairs))
        assert found[name].n_tested == len(pairs)
        assert math.isclose(found[name].mean_abs_error, own, rel_tol=1e-7)
        assert math.isclose(found[name].naive_error, naive, rel_tol=1e-9)
        assert math.isclose(found[name].skill, 1 - own / naive, rel_tol=1e-6, abs_tol=1e-9)


def test_constant_series_and_no_rows(spark):
    schema = "series_id string, t bigint, value double"
    flat = backtest(spark.createDataFrame([("S", t, 4.0) for t in range(-6, 14)], schema)).first()
    assert (flat.n_tested, flat.naive_error, flat.skill) == (12, 0, None) and flat.mean_abs_error < 1e-9
    assert backtest(spark.createDataFrame([], schema)).collect() == []
