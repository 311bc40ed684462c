"""Typed series rows and the aggregates built on them.

Raw series rows carry text exactly as published. Typing trims identifiers,
reads years and values strictly, and four drop rules remove rows whose key or
value could not be read. Everything here is a narrow projection or a hash
aggregate with a map-side combine, so a series that holds a large share of
the rows (a headline series re-delivered in every release) is pre-aggregated
on every partition before its key is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import exact_sum, parse_double, parse_int, trim_spaces
from strata.operators.quality import Rule, expect_or_drop

SERIES_KEY = ["series_id", "year", "period"]
TYPED_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]

# The four drop rules of the typed series layer, in reporting order.
SERIES_RULES = [
    Rule("valid_series_id", "series_id IS NOT NULL"),
    Rule("valid_year", "year IS NOT NULL"),
    Rule("valid_period", "period IS NOT NULL"),
    Rule("valid_value", "value IS NOT NULL"),
]

# Quarter codes summed by the best-year question, compared case-sensitively.
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
# Period codes the source publishes: quarters, annual average of quarters,
# months, annual average of months, and annual.
KNOWN_PERIODS = ["Q01", "Q02", "Q03", "Q04", "Q05"] + [f"M{m:02d}" for m in range(1, 14)] + ["A01"]


def type_series(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed projection of raw series rows, before any rule is applied.

    ``keep`` names raw columns carried through unchanged (for example
    ``landed_at`` or ``src_file``).
    """
    return raw.select(
        *keep,
        trim_spaces("series_id").alias("series_id"),
        parse_int("year").alias("year"),
        trim_spaces("period").alias("period"),
        parse_double("value").alias("value"),
        trim_spaces("footnote_codes").alias("footnote_codes"),
    )


def typed_series(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed series rows that pass every drop rule; repeats are kept."""
    return expect_or_drop(type_series(raw, keep), SERIES_RULES)


# Shares over which the deliveries of one key are dealt before they are combined.
KEY_SHARES = 16


def latest_per_key(typed: DataFrame, parts: int | None = None) -> DataFrame:
    """Per (series_id, year, period), the row with the greatest (landed_at, line_no, src_file).

    The input holds typed valid rows with their delivery columns; the output
    keeps them, so results of separate batches can be merged again by the
    same function (the merge is associative, commutative and idempotent).
    A partial max over a struct combines rows on each partition before the
    shuffle, so a key delivered many times costs one row per partition.

    A task of that plan holds all keys of its file split. With ``parts``, rows
    are dealt over that many partitions first, where each key is combined in a
    few shares, and then again by series and year, so more partitions mean less
    memory for a task. Rows are shuffled twice, which suits callers that read
    keys only.
    """
    if parts is None:
        return _latest(typed, SERIES_KEY)
    share = F.pmod(F.hash("landed_at", "line_no", "src_file"), F.lit(KEY_SHARES)).alias("share")
    dealt = typed.select("*", share).repartition(parts, *SERIES_KEY, "share")
    return _latest(_latest(dealt, [*SERIES_KEY, "share"]).repartition(parts, "series_id", "year"), SERIES_KEY)


def _latest(typed: DataFrame, keys: list[str]) -> DataFrame:
    latest = typed.groupBy(*keys).agg(
        F.max(F.struct("landed_at", "line_no", "src_file", "value", "footnote_codes")).alias("m")
    )
    return latest.select(
        *keys,
        F.col("m.value").alias("value"),
        F.col("m.footnote_codes").alias("footnote_codes"),
        F.col("m.landed_at").alias("landed_at"),
        F.col("m.line_no").alias("line_no"),
        F.col("m.src_file").alias("src_file"),
    )


CURRENT_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "landed_at"]


def current_values(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """The latest valid delivery of every (series_id, year, period).

    Exact repeated rows are identical in the ordering struct and collapse.
    ``parts`` is that of ``latest_per_key``.
    """
    typed = typed_series(raw, keep=("landed_at", "line_no", "src_file"))
    return latest_per_key(typed, parts).select(*CURRENT_COLUMNS)


def quarterly_rows(typed: DataFrame) -> DataFrame:
    """Rows whose period is exactly Q01 to Q04."""
    return typed.where(F.col("period").isin(QUARTERS))


def quarter_number(period: str | Column = "period") -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return F.substring(p, 3, 1).cast("int")


def quarter_index(year: str = "year", period: str = "period") -> Column:
    """Consecutive index of a quarter across years: 4 * year + quarter."""
    return F.lit(4) * F.col(year).cast("bigint") + quarter_number(period)


def quarterly_totals(typed: DataFrame) -> DataFrame:
    """Sum of quarterly values per (series_id, year), with row and quarter counts."""
    return (
        quarterly_rows(typed)
        .groupBy("series_id", "year")
        .agg(
            exact_sum("value").alias("total_value"),
            F.count(F.lit(1)).alias("n_rows"),
            # Distinct quarters as four presence flags: a plain hash aggregate, no distinct expansion.
            sum(F.max((F.col("period") == q).cast("int")) for q in QUARTERS).cast("int").alias("n_quarters"),
        )
    )


def best_year(totals: DataFrame) -> DataFrame:
    """Per series, the year with the largest total; NaN ranks highest, ties go to the earliest year.

    Written as a max over (total, -year) so it is a partial aggregate rather
    than a sort of every series' years.
    """
    best = totals.groupBy("series_id").agg(
        F.max(F.struct(F.col("total_value"), (-F.col("year")).alias("neg_year"))).alias("b")
    )
    return best.select(
        "series_id",
        (-F.col("b.neg_year")).cast("int").alias("best_year"),
        F.col("b.total_value").alias("total_value"),
    )


def near_best(totals: Column, tolerance: float = 1e-9) -> Column:
    """Of an array of (year, total) entries, the earliest whose total is the largest up to a relative tolerance."""
    largest = F.array_max(F.transform(totals, lambda e: e["total"]))
    # An infinite or NaN largest total ties only with its equals.
    near = lambda e, top: (e["total"] == top) | ((F.abs(top) < float("inf")) & (top - e["total"] <= tolerance * F.abs(top)))
    return F.transform(F.array(largest), lambda top: F.array_min(F.filter(totals, lambda e: near(e, top))))[0]


def best_year_near(totals: DataFrame) -> DataFrame:
    """Best year per series where totals within a relative 1e-9 of the largest tie and the earliest year wins."""
    years = totals.groupBy("series_id").agg(F.collect_list(F.struct("year", F.col("total_value").alias("total"))).alias("years"))
    best = years.select("series_id", near_best(F.col("years")).alias("best"))
    return best.select("series_id", F.col("best.year").alias("best_year"), F.col("best.total").alias("total_value"))


def annual_values(current: DataFrame) -> DataFrame:
    """One annual value per (series_id, year): A01, else Q05, else M13."""
    pref = (
        F.when(F.col("period") == "A01", 3)
        .when(F.col("period") == "Q05", 2)
        .when(F.col("period") == "M13", 1)
    )
    ranked = current.where(F.col("period").isin("A01", "Q05", "M13")).select(
        "series_id", "year", F.struct(pref.alias("pref"), F.col("value").alias("value")).alias("pv")
    )
    return ranked.groupBy("series_id", "year").agg(F.max("pv").alias("pv")).select(
        "series_id", "year", F.col("pv.value").alias("annual_value")
    )
