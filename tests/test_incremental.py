"""Streams and the day-by-day merge: results equal the batch jobs, restarts neither lose nor repeat rows."""

import os
import tempfile

from strata.plans import best_year, revisions, typed_series
from strata.sources.tables import read_source
from tests.tables import obs, write_tables


def _rows():
    out = []
    for day in range(6):
        for q in (1, 2, 3, 4):
            out.append(obs(f"f{day % 2}", 10 * day + q, "A", "2013", f"Q0{q}", str(day + q / 10), day=day))
    out.append(obs("f9", 1, "A", "2013", "Q01", "-", day=7))  # dropped later delivery never hides a valid one
    out.append(out[0])  # an exact repeat
    return out


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_resumes_after_a_stop_and_equals_current_values(spark):
    folder = write_tables(spark, {"obs_raw": _rows()})
    state = tempfile.mkdtemp(prefix="merge-")
    raw = read_source(spark, folder, "obs_raw")
    revisions.merge_days(spark, raw, state, days_per_step=2, max_steps=1)
    applied_once = spark.read.parquet(os.path.join(state, "applied")).count()
    assert applied_once == 2
    target = revisions.merge_days(spark, raw, state, days_per_step=2)
    expected = typed_series.current_series_values(spark, folder)
    cols = expected.columns
    assert _sorted(target.select(*cols)) == _sorted(expected)
    # A rerun over the same days applies nothing new and changes nothing.
    again = revisions.merge_days(spark, raw, state, days_per_step=2)
    assert _sorted(again.select(*cols)) == _sorted(expected)
