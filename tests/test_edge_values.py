"""Values and inputs at the edges: long literals, tiny and huge numbers, odd attributes, files in any order."""

from pyspark.sql import functions as F
from strata.functions.text import canonical_json, exact_sum
from strata.operators.series import quarter_index
from strata.plans.series_analytics import approx_series_count_per_file

RAW = "src_file string, line_no bigint, series_id string, year string, period string, value string, footnote_codes string, landed_at timestamp"


def test_long_json_literals_are_compared(spark):
    literal = '"' + "a b" * 300_000 + '\\" \\\\' * 100_000 + '"'
    texts = spark.createDataFrame([(f'{{ "k" :\n {literal} }}',)], "body string")
    assert texts.select(canonical_json("body")).first()[0] == f'{{"k":{literal}}}'


def test_sums_of_tiny_values_in_any_order(spark):
    tiny = spark.createDataFrame([(v,) for v in (1e-13, 3e-13, 4e-13, 0.1, 0.2)], "v double")
    assert tiny.where("v < 0.01").agg(exact_sum("v")).first()[0] == 8e-13
    forth, back = (tiny.orderBy(o).coalesce(1).agg(exact_sum("v")).first()[0] for o in (F.asc("v"), F.desc("v")))
    assert forth == back


def test_quarter_index_of_a_far_year(spark):
    row = spark.createDataFrame([(999_999_999, "Q02")], "year int, period string")
    assert row.select(quarter_index()).first()[0] == 4 * 999_999_999 + 2


def test_an_empty_code_counts_as_a_series(spark, tmp_path):
    rows = [("kq.data.1", 2, "", "2020", "Q01", "1", "", None), ("kq.data.1", 3, "A", "2020", "Q01", "1", "", None)]
    spark.createDataFrame(rows, RAW).write.parquet(str(tmp_path / "obs_raw.parquet"))
    assert approx_series_count_per_file(spark, str(tmp_path)).first()["approx_series"] == 2
