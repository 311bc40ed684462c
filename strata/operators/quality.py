"""Named data-quality rules that either fail a run or drop rows.

A rule is a name, a boolean SQL expression and an action. A rule whose
expression evaluates to NULL counts as broken, for every action alike.
Counting is always one aggregate pass: Spark combines the per-rule counts on
each partition before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = DROP

    def holds(self) -> Column:
        """True only when the predicate is true; NULL and false both break the rule."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is broken by at least one row."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{k}={v}" for k, v in violations.items())
        super().__init__(f"{table}: fail rules broken ({detail})")


def all_not_null(*cols: str) -> str:
    """SQL predicate: none of the columns is NULL. An empty string passes."""
    return " AND ".join(f"`{c}` IS NOT NULL" for c in cols)


def all_hold(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.holds() for r in rules], F.lit(True))


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep rows that satisfy every rule.

    The rule verdict is computed in the same projection as the columns and
    the row is kept by a generator over a one-element array. A plain filter
    would be pushed below the projection with every typed expression copied
    into its condition, so expensive typing (patterns, casts) would run
    twice per row; this way each expression runs once.
    """
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols], all_hold(rules).alias("_keep"))
    kept = df.select(F.inline(F.filter(F.array(row), lambda r: r["_keep"])))
    return kept.drop("_keep")


def violation_counts(df: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """Number of rows breaking each rule, in one aggregate pass."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~r.holds()).alias(r.name) for r in rules]).first()
    return {r.name: int(row[r.name]) for r in rules}


def expect_or_fail(df: DataFrame, rules: list[Rule], table: str) -> DataFrame:
    """Raise ExpectationFailed when any row breaks a rule, else return df unchanged.

    The check runs eagerly, so it cannot be optimised away by a later filter or
    projection, and nothing is written before it.
    """
    broken = {k: v for k, v in violation_counts(df, rules).items() if v}
    if broken:
        raise ExpectationFailed(table, broken)
    return df


def rule_metrics(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: (table_name, rule, action, passed, failed).

    Every rule is evaluated on its own over all rows, before any drop.
    """
    aggs = []
    for r in rules:
        aggs.append(F.count_if(r.holds()).alias(f"p_{r.name}"))
        aggs.append(F.count_if(~r.holds()).alias(f"f_{r.name}"))
    counts = df.agg(*aggs)
    per_rule = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"p_{r.name}").alias("passed"),
            F.col(f"f_{r.name}").alias("failed"),
        )
        for r in rules
    ])
    return counts.select(F.inline(per_rule))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    names = [F.when(~r.holds(), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def violations_by(df: DataFrame, keys: list[str], rules: list[Rule]) -> DataFrame:
    """Per key and rule, the number of rows breaking it; only counts above zero."""
    aggs = [F.count_if(~r.holds()).alias(r.name) for r in rules]
    stacked = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("violations")) for r in rules])
    return (
        df.groupBy(*keys).agg(*aggs)
        .select(*keys, F.inline(stacked))
        .where(F.col("violations") > 0)
    )
