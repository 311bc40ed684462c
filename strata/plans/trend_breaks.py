"""The year in which a series' long-run trend broke."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_finite
from strata.functions.workers import ship_by_value
from strata.operators.series import annual_values
from strata.plans.typed_series import current_series_values

#: Years that a series needs, and that each side of a break needs.
LEAST_YEARS, LEAST_SIDE = 10, 5
_COLUMNS = "series_id string, n_years bigint, break_year int, slope_before double, slope_after double, gain double"


def _line(year: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
    """Slope of the least-squares line and what it leaves of each value."""
    x, y = year - year.mean(), value - value.mean()
    slope = float(x @ y / (x @ x))
    return slope, y - slope * x


def trend_break(year: np.ndarray, value: np.ndarray) -> tuple[int | None, float | None, float | None, float | None]:
    """Break year, both slopes and the share of squared error that two lines save over one; Nones when one line fits."""
    scale = np.abs(value).max() or 1.0
    value = value / scale
    _, rest = _line(year, value)
    if np.abs(rest).max() <= 1e-9:
        return None, None, None, None
    found = []
    for at in range(LEAST_SIDE, len(year) - LEAST_SIDE + 1):
        (before, left), (after, right) = _line(year[:at], value[:at]), _line(year[at:], value[at:])
        error = float(left @ left + right @ right)
        found.append((error if error > 1e-24 else 0.0, int(year[at]), before, after))  # below that, only rounding is left
    least = min(error for error, *_ in found)
    error, first, before, after = next(x for x in found if x[0] <= least * (1 + 1e-9))
    return first, before * scale, after * scale, 1 - error / float(rest @ rest)


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [trend_break(*np.array([(e["year"], e["value"]) for e in years], float).T) for years in batch.column(1).to_pylist()]
        kinds = [pa.int32(), pa.float64(), pa.float64(), pa.float64()]
        arrays = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)]
        n_years = pa.array([len(x) for x in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), n_years, *arrays], [c.split()[0] for c in _COLUMNS.split(", ")])


def breaks_of(annual: DataFrame) -> DataFrame:
    """Trend breaks over rows of (series_id, year, annual_value), one a year: a series is gathered as one short row."""
    years = annual.where(is_finite(F.col("annual_value"))).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("year", F.col("annual_value").alias("value")))).alias("years")
    )
    return years.where(F.size("years") >= LEAST_YEARS).mapInArrow(_breaks, _COLUMNS)


def series_trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year in which each series' trend broke, for series with ten annual values or more."""
    return breaks_of(annual_values(current_series_values(spark, base_dir)))


ship_by_value(__name__)
