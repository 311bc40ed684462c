"""Strict typing of published text and the typed series layer on hand-built rows."""

import math

from pyspark.sql import functions as F

from strata.functions.text import canonical_json, normal_series_code, parse_double, parse_int, trim_spaces
from strata.plans import typed_series
from tests.tables import obs, write_tables


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_int_accepts_sign_and_digits_only(spark):
    got = _one(spark, parse_int, ["2013", " 2013\t", "+7", "-12", "2013.0", "20x3", "    ", "", None, "99999999999",
                                  "\x01 2013 \x7f", "2013\u00a0"])
    assert got == [2013, 2013, 7, -12, None, None, None, None, None, None, 2013, None]


def test_parse_double_accepts_plain_decimal_notation(spark):
    got = _one(spark, parse_double, ["  12.5", "12.5\t", "-3", "1e3", ".5", "5.", "NaN", "Infinity", "-Infinity",
                                     "-", "(NA)", "1,234.5", "−1.0", "1.5d", "inf", None])
    assert got[:5] == [12.5, 12.5, -3.0, 1000.0, 0.5]
    assert got[5] == 5.0 and math.isnan(got[6]) and got[7] == float("inf") and got[8] == float("-inf")
    assert got[9:] == [None] * 7


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    got = _one(spark, trim_spaces, ["  A  ", "\tA", "A ", "   ", None])
    assert got == ["A", "\tA", "A ", "", None]


def test_normal_series_code_removes_all_outer_white_space(spark):
    got = _one(spark, normal_series_code, [" abc ", "\tABC ", "   "])
    assert got == ["ABC", "ABC", ""]


def test_canonical_json_ignores_layout_only(spark):
    got = _one(spark, canonical_json, ['[ 1 , {"a" : "x  y"} ]', '[1,{"a":"x  y"}]', '[1.0,{"a":"x  y"}]'])
    assert got[0] == got[1] and got[2] != got[0]


def test_canonical_json_ignores_how_characters_are_escaped(spark):
    got = _one(spark, canonical_json, [
        r'{"\u0041\/b": ["\u00e9 \ud83d\ude00", "a\"b\\", 1.0]}', r'{"A/b":["é 😀","a\u0022b\u005c",1.0]}', r'{"A/b":["é 😀","a\"b/",1.0]}', r'["\n", ""]', r'["\u000A",""]',
    ])
    assert got[0] == got[1] == r'{"A/b":["é 😀","a\"b\\",1.0]}' and got[2] != got[0]
    assert got[3] == got[4] == r'["\n",""]'


def test_silver_series_drops_and_trims(spark):
    rows = [
        obs("f", 2, "  A  ", "2013", " Q01 ", "  1.5", " R "),
        obs("f", 3, "A", "20x3", "Q01", "1.0"),
        obs("f", 4, "A", "2014", "Q01", "-"),
        obs("f", 5, "   ", "2014", "Q02", "2.0"),
        obs("f", 6, "B", "2014", "q01", "12.5\t"),
    ]
    folder = write_tables(spark, {"obs_raw": rows})
    got = sorted(tuple(r) for r in typed_series.silver_series(spark, folder).collect())
    assert got == [("", 2014, "Q02", 2.0, None), ("A", 2013, "Q01", 1.5, "R"), ("B", 2014, "q01", 12.5, None)]
    quarantined = typed_series.quarantine_series_rows(spark, folder).select("line_no", "failed_rules").collect()
    assert sorted((r[0], tuple(r[1])) for r in quarantined) == [(3, ("valid_year",)), (4, ("valid_value",))]


def test_current_values_prefers_latest_delivery_and_ignores_dropped_rows(spark):
    rows = [
        obs("a", 2, "A", "2013", "Q01", "1.0", day=0),
        obs("a", 2, "A", "2013", "Q01", "1.0", day=0),
        obs("b", 9, "A", "2013", "Q01", "2.0", day=5),
        obs("c", 1, "A", "2013", "Q01", "-", day=9),
        obs("b", 10, "A", "2013", "Q02", "3.0", day=5),
        obs("a", 10, "A", "2013", "Q02", "4.0", day=5),
    ]
    folder = write_tables(spark, {"obs_raw": rows})
    got = {(r["period"]): r["value"] for r in typed_series.current_series_values(spark, folder).collect()}
    # Q02: same landing time, equal line numbers are broken by the larger file name.
    assert got == {"Q01": 2.0, "Q02": 3.0}
