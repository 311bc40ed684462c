"""Named rules: fail, drop, NULL as a violation and per-rule metrics."""

import pytest

from strata.operators.quality import (
    ExpectationFailed,
    Rule,
    all_not_null,
    expect_or_drop,
    expect_or_fail,
    rule_metrics,
    violations_by,
)


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame([("a", 1), (None, 2), ("", None), ("b", 3)], "k string, v int")


def test_all_not_null_lets_empty_strings_pass(spark, frame):
    rule = Rule("k_present", all_not_null("k"))
    assert expect_or_drop(frame, [rule]).count() == 3


def test_expect_or_fail_raises_with_counts(frame):
    with pytest.raises(ExpectationFailed) as err:
        expect_or_fail(frame, [Rule("k_present", "k IS NOT NULL", "fail")], "t")
    assert err.value.violations == {"k_present": 1}


def test_null_predicate_counts_as_violation(frame):
    rule = Rule("v_positive", "v > 0")
    metrics = {r["rule"]: (r["passed"], r["failed"]) for r in rule_metrics(frame, "t", [rule]).collect()}
    assert metrics == {"v_positive": (3, 1)}
    assert expect_or_drop(frame, [rule]).count() == 3


def test_violations_by_key_reports_only_broken_rules(frame):
    rules = [Rule("k_present", "k IS NOT NULL"), Rule("v_present", "v IS NOT NULL")]
    got = sorted(tuple(r) for r in violations_by(frame.withColumn("g", frame.k.isNull()), ["g"], rules).collect())
    assert got == [(False, "v_present", 1), (True, "k_present", 1)]
