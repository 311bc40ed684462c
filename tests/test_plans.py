"""Physical plans: filters and column pruning reach the scan, hot paths stay in the JVM."""

from strata.operators.series import latest_per_key, typed_series as typed_rows
from strata.plans import best_year, series_analytics, typed_series
from strata.sources.tables import parts_by_rows
from tests.tables import obs, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_series_has_no_python_and_prunes_columns(spark, sf_dir):
    plan = _plan(best_year.best_year_per_series(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_values_aggregate_is_partial_before_the_shuffle(spark, sf_dir):
    plan = _plan(typed_series.current_series_values(spark, sf_dir))
    assert "partial_max" in plan


def _made_up_rows() -> list[tuple]:
    """Series made up for the test: late deliveries, one key delivered often, and repeated rows."""
    rows = [obs(f"f{day}", n, f"S{n % 7}", str(2000 + n % 11), f"Q0{n % 4 + 1}", str(n + day), day=day) for day in range(3) for n in range(300)]
    often = [obs("g", n, "S1", "2001", "Q01", str(n), day=n % 5) for n in range(200)]
    return rows + often + rows[::3]


def test_queries_over_series_keys_hold_a_bounded_number_of_rows_in_a_task(spark):
    cores = spark.sparkContext.defaultParallelism
    assert parts_by_rows(spark.range(100 * cores + 1), 50) == 2 * cores + 1
    folder = write_tables(spark, {"obs_raw": _made_up_rows()})
    for query in (series_analytics.series_coverage_profile, series_analytics.partial_year_report):
        # No aggregate over whole file splits: rows are dealt by key first.
        below = _plan(query(spark, folder)).split("Exchange hashpartitioning(series_id")[-1]
        assert "REPARTITION_BY_NUM" in below and "Aggregate" not in below


def test_latest_rows_do_not_depend_on_partitions(spark):
    raw = typed_series.raw_series(spark, write_tables(spark, {"obs_raw": _made_up_rows()}))
    typed = typed_rows(raw, keep=("landed_at", "line_no", "src_file"))
    one, other = (sorted(map(tuple, latest_per_key(typed, parts).collect()), key=repr) for parts in (None, 5))
    assert one == other and len(one) == len({r[:3] for r in one}) > 50
