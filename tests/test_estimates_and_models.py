"""Estimates against exact counts, the SQL forms against the DataFrame forms, and model sanity on built series."""

import math

from pyspark.sql import functions as F

from strata.plans import gold, series_analytics, series_models, typed_series
from tests.tables import obs, write_tables


def test_distinct_estimates_within_their_error(spark, sf_dir):
    est = series_analytics.approx_distinct_keys(spark, sf_dir).first()
    typed = typed_series.silver_series(spark, sf_dir)
    exact_keys = typed.select("series_id", "year", "period").distinct().count()
    exact_series = typed.select("series_id").distinct().count()
    assert abs(est["approx_keys"] - exact_keys) <= 0.05 * exact_keys
    assert abs(est["approx_series"] - exact_series) <= 0.05 * exact_series
    per_file = {r["src_file"]: r["approx_series"] for r in series_analytics.approx_series_count_per_file(spark, sf_dir).collect()}
    exact = {r["src_file"]: r["n"] for r in typed_series.raw_series(spark, sf_dir).groupBy("src_file").agg(
        F.count_distinct(F.trim("series_id")).alias("n")).collect()}
    for name, n in exact.items():
        assert per_file[name] == n if n <= 100 else abs(per_file[name] - n) <= 0.1 * n


def test_quantiles_lie_within_one_percent_of_rank(spark, sf_dir):
    q = {r["series_id"]: r for r in series_analytics.approx_value_quantiles(spark, sf_dir).collect()}
    cur = typed_series.current_series_values(spark, sf_dir).where(~F.isnan("value"))
    values = {}
    for r in cur.select("series_id", "value").collect():
        values.setdefault(r["series_id"], []).append(r["value"])
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[sid]["n_values"] == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, q[sid]["p50"]), (0.9, q[sid]["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(r - target) <= tol for r in ranks), (sid, p)


def test_sql_forms_equal_dataframe_forms(spark, sf_dir):
    rows = {r["result"]: (r["dataframe_rows"], r["sql_rows"], r["same"]) for r in
            gold.gold_sql_equivalence(spark, sf_dir).collect()}
    assert set(rows) == {"population_range_stats", "best_year_per_series", "series_population_join"}
    assert all(same and a == b for a, b, same in rows.values())


def test_seasonal_adjustment_recovers_a_fixed_seasonal_pattern(spark):
    # Made-up series: linear trend plus a fixed quarterly pattern that sums to zero.
    pattern = {1: 3.0, 2: -1.0, 3: -4.0, 4: 2.0}
    rows = []
    for year in range(2000, 2010):
        for q in range(1, 5):
            t = (year - 2000) * 4 + q
            rows.append(obs("f", t, "S", str(year), f"Q0{q}", str(100 + 0.5 * t + pattern[q])))
    folder = write_tables(spark, {"obs_raw": rows})
    adj = series_models.seasonal_adjustment(spark, folder).collect()
    for r in adj:
        assert abs(r["seasonal_effect"] - pattern[int(r["period"][-1])]) < 1e-9
    fc = series_models.next_period_forecast(spark, folder).first()
    assert (fc["year"], fc["period"]) == (2010, "Q01")
    assert abs(fc["forecast"] - (100 + 0.5 * 41 + pattern[1])) < 1e-6


def test_clustering_assigns_every_qualifying_series(spark, sf_dir):
    out = series_models.series_clustering(spark, sf_dir)
    assert out.where(F.col("cluster").isNull()).count() == 0
    assert out.select("series_id").distinct().count() == out.count()


def test_models_cover_every_series_and_far_years(spark):
    rows = [obs("f", i, "LINE", str(2000 + i // 4), f"Q0{1 + i % 4}", str(10 + 2 * i)) for i in range(40)]
    rows += [obs("f", 100 + i, "FAR", str(600_000_000 + i), "Q01", "1") for i in range(2)]
    rows += [obs("f", 200 + i, s, str(2000 + i), "A01", str(1 + i * i)) for s, n in (("LONG", 9), ("ALSO", 9), ("ONE", 1)) for i in range(n)]
    folder = write_tables(spark, {"obs_raw": rows})
    ahead = {r.series_id: r for r in series_models.next_period_forecast(spark, folder).collect()}
    assert (ahead["LINE"].year, ahead["LINE"].period, round(ahead["LINE"].forecast, 6), ahead["LINE"].n_used) == (2010, "Q01", 90, 40)
    assert (ahead["FAR"].year, ahead["FAR"].period, ahead["FAR"].forecast) == (600_000_001, "Q02", 1)
    clusters = {r.series_id: r.cluster for r in series_models.series_clustering(spark, folder).collect()}
    assert set(clusters) == {"LONG", "ALSO", "ONE"} and clusters["LONG"] == clusters["ALSO"]
    assert None not in clusters.values()
