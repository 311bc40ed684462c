"""Jobs over the raw series table: typing, current values and data profiles.

Each public function takes a session and the folder holding the source
tables and returns a DataFrame. Constants ending in ``_SQL`` state the same
result in DuckDB's SQL dialect over the source tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normal_series_code, trim_spaces
from strata.operators.quality import broken_rules, violations_by
from strata.operators.series import (
    KNOWN_PERIODS,
    SERIES_RULES,
    TYPED_COLUMNS,
    current_values,
    type_series,
    typed_series,
)
from strata.sources.tables import parts_by_rows, read_source, spread

RAW_COLUMNS = ["src_file", "line_no", "series_id", "year", "period", "value", "footnote_codes", "landed_at"]


def raw_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw series table, spread over all cores when it scans as fewer splits than cores."""
    return spread(read_source(spark, base_dir, "obs_raw"), "src_file", "line_no")


def silver_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed series rows (the silver layer), repeats and revisions kept."""
    return typed_series(raw_series(spark, base_dir)).select(*TYPED_COLUMNS)


def current_series_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid delivery of every series key, so revisions replace older values."""
    return current_values(raw_series(spark, base_dir))


def current_series_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows for callers that read their keys only, in tasks whose memory does not grow with the table."""
    return current_values(raw_series(spark, base_dir), parts_by_rows(read_source(spark, base_dir, "obs_raw")))


def quarantine_series_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows the typed layer drops, kept verbatim with the rules each one broke.

    Together with the typed rows this accounts for every raw row exactly once.
    """
    raw = raw_series(spark, base_dir)
    typed = type_series(raw, keep=tuple(RAW_COLUMNS)).toDF(*[f"raw_{c}" for c in RAW_COLUMNS], *TYPED_COLUMNS)
    flagged = typed.select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS],
        broken_rules(SERIES_RULES).alias("failed_rules"),
    )
    return flagged.where(F.size("failed_rules") > 0)


def file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: raw rows, rows surviving typing, series covered, landing span."""
    typed = type_series(raw_series(spark, base_dir), keep=("src_file", "landed_at"))
    ok = F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("period").isNotNull() & F.col("value").isNotNull()
    return typed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_distinct("series_id").alias("n_series"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def rule_violation_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed-layer rule violations per landed file and rule (only non-zero counts)."""
    typed = type_series(raw_series(spark, base_dir), keep=("src_file",))
    return violations_by(typed, ["src_file"], SERIES_RULES)


def landing_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours between each file's last landing and the newest landing in the table."""
    raw = raw_series(spark, base_dir).select("src_file", "landed_at")
    per_file = raw.groupBy("src_file").agg(
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("landed_at").alias("deliveries"),
    )
    newest = per_file.agg(F.max("last_landed").alias("newest"))
    # One-row side: joining it is a broadcast of a single row.
    return per_file.crossJoin(F.broadcast(newest)).select(
        "src_file",
        "last_landed",
        ((F.unix_micros("newest") - F.unix_micros("last_landed")) / F.lit(3_600_000_000.0)).alias("age_hours"),
        "deliveries",
    )


def exact_repeat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows landed more than once verbatim, with their number of copies."""
    raw = raw_series(spark, base_dir)
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("src_file", "line_no", "landed_at", "copies")
    )


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series keys occurring in two or more typed rows, with their distinct values."""
    typed = silver_series(spark, base_dir)
    return (
        typed.groupBy("series_id", "year", "period")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_rows") >= 2)
    )


def period_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows and series per exact period text, flagging codes outside the published set."""
    typed = silver_series(spark, base_dir)
    return typed.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series_id").alias("n_series"),
    ).select("period", "rows", "n_series", F.col("period").isin(KNOWN_PERIODS).alias("known"))


def footnote_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and series per footnote code; codes are the comma-separated parts of footnote_codes."""
    typed = silver_series(spark, base_dir).where(F.col("footnote_codes").isNotNull())
    codes = typed.select(
        "series_id",
        F.explode(F.array_distinct(F.transform(F.split("footnote_codes", ","), lambda p: F.trim(p)))).alias("code"),
    ).where(F.col("code") != "")
    return codes.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series_id").alias("n_series"),
    )


def bad_value_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw year and value texts that do not parse, with how often and in how many files."""
    from strata.functions.text import parse_double, parse_int

    raw = raw_series(spark, base_dir).select("src_file", "year", "value")
    tokens = raw.select(
        "src_file",
        F.explode(
            F.array(
                F.when(parse_int("year").isNull(), F.struct(F.lit("year").alias("field"), trim_spaces("year").alias("token"))),
                F.when(parse_double("value").isNull(), F.struct(F.lit("value").alias("field"), trim_spaces("value").alias("token"))),
            )
        ).alias("t"),
    ).where(F.col("t").isNotNull())
    return tokens.groupBy(F.col("t.field").alias("field"), F.col("t.token").alias("token")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_file").alias("n_files"),
    )


def series_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series codes that differ only by case or outer white space."""
    raw = raw_series(spark, base_dir).select("series_id")
    # Pre-aggregate by the raw code so each distinct text is one row before the regroup.
    per_code = raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    forms = per_code.select(
        normal_series_code("series_id").alias("normal_id"),
        trim_spaces("series_id").alias("variant"),
        "n",
    )
    grouped = forms.groupBy("normal_id").agg(
        F.array_sort(F.collect_set("variant")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def typed_rule_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed projection of every raw row before any drop, for rule metrics."""
    return type_series(raw_series(spark, base_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as an oracle.

TYPED_SERIES_CTE_SQL = r"""
typed_all AS (
  SELECT src_file, line_no, landed_at,
         trim(series_id, ' ') AS series_id,
         CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
         trim(period, ' ') AS period,
         CASE WHEN regexp_full_match(v, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
              THEN TRY_CAST(ltrim(v, '+') AS DOUBLE) END AS value,
         trim(footnote_codes, ' ') AS footnote_codes
  FROM (SELECT *,
               regexp_replace(year, '^[\s\p{Cc}]+|[\s\p{Cc}]+$', '', 'g') AS y,
               regexp_replace(value, '^[\s\p{Cc}]+|[\s\p{Cc}]+$', '', 'g') AS v
        FROM obs_raw)
),
typed AS (
  SELECT * FROM typed_all
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
),
cur AS (
  SELECT series_id, year, period, value, footnote_codes, landed_at FROM typed
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period
                             ORDER BY landed_at DESC, line_no DESC, src_file DESC) = 1
)
"""

SILVER_SERIES_LOAD_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, year, period, value, footnote_codes FROM typed
"""

CURRENT_SERIES_VALUES_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT * FROM cur
"""

FILE_ROW_COUNTS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT src_file, count(*) AS rows,
       count(*) FILTER (WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
                        AND value IS NOT NULL) AS valid_rows,
       count(DISTINCT series_id) AS n_series,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM typed_all GROUP BY src_file
"""

RULE_VIOLATION_COUNTS_BY_FILE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT * FROM (
  SELECT src_file, 'valid_series_id' AS rule, count(*) FILTER (WHERE series_id IS NULL) AS violations FROM typed_all GROUP BY 1
  UNION ALL SELECT src_file, 'valid_year', count(*) FILTER (WHERE year IS NULL) FROM typed_all GROUP BY 1
  UNION ALL SELECT src_file, 'valid_period', count(*) FILTER (WHERE period IS NULL) FROM typed_all GROUP BY 1
  UNION ALL SELECT src_file, 'valid_value', count(*) FILTER (WHERE value IS NULL) FROM typed_all GROUP BY 1
) WHERE violations > 0
"""

LANDING_FRESHNESS_SQL = """
WITH f AS (SELECT src_file, max(landed_at) AS last_landed, count(DISTINCT landed_at) AS deliveries
           FROM obs_raw GROUP BY 1)
SELECT src_file, last_landed,
       (epoch_us((SELECT max(last_landed) FROM f)) - epoch_us(last_landed)) / 3600000000.0 AS age_hours,
       deliveries
FROM f
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT src_file, line_no, landed_at, count(*) AS copies
FROM obs_raw
GROUP BY src_file, line_no, series_id, year, period, value, footnote_codes, landed_at
HAVING count(*) >= 2
"""

DUPLICATE_KEY_REPORT_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT series_id, year, period, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM typed GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

PERIOD_CODE_PROFILE_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT period, count(*) AS rows, count(DISTINCT series_id) AS n_series,
       period IN ('Q01','Q02','Q03','Q04','Q05','M01','M02','M03','M04','M05','M06','M07','M08',
                  'M09','M10','M11','M12','M13','A01') AS known
FROM typed GROUP BY 1
"""

FOOTNOTE_CODE_COUNTS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
codes AS (
  SELECT DISTINCT rid, series_id, trim(c, ' ') AS code
  FROM (SELECT row_number() OVER () AS rid, series_id, unnest(string_split(footnote_codes, ',')) AS c
        FROM typed WHERE footnote_codes IS NOT NULL)
)
SELECT code, count(*) AS rows, count(DISTINCT series_id) AS n_series
FROM codes WHERE code <> '' GROUP BY 1
"""

BAD_VALUE_TOKENS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
raw_t AS (
  SELECT r.src_file, r.year AS raw_year, r.value AS raw_value, t.year, t.value
  FROM (SELECT row_number() OVER () AS rid, * FROM obs_raw) r
  JOIN (SELECT row_number() OVER () AS rid, * FROM typed_all) t USING (rid)
)
SELECT field, token, count(*) AS rows, count(DISTINCT src_file) AS n_files FROM (
  SELECT 'year' AS field, trim(raw_year, ' ') AS token, src_file FROM raw_t WHERE year IS NULL
  UNION ALL
  SELECT 'value', trim(raw_value, ' '), src_file FROM raw_t WHERE value IS NULL
) GROUP BY 1, 2
"""

SERIES_ID_VARIANTS_SQL = r"""
SELECT normal_id, list_sort(list(DISTINCT variant)) AS variants, count(*) AS rows
FROM (SELECT upper(regexp_replace(series_id, '^[\s\p{Cc}\x{00A0}]+|[\s\p{Cc}\x{00A0}]+$', '', 'g')) AS normal_id,
             trim(series_id, ' ') AS variant
      FROM obs_raw)
GROUP BY 1 HAVING count(DISTINCT variant) >= 2
"""

LANDED_ROWS_PER_DAY_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, src_file, count(*) AS rows,
       count(*) FILTER (WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
                        AND value IS NOT NULL) AS valid_rows
FROM typed_all GROUP BY 1, 2
"""

QUARANTINE_SERIES_ROWS_SQL = "WITH " + TYPED_SERIES_CTE_SQL + """,
r AS (SELECT row_number() OVER () AS rid, * FROM obs_raw),
t AS (SELECT row_number() OVER () AS rid, * FROM typed_all)
SELECT r.src_file, r.line_no, r.series_id, r.year, r.period, r.value, r.footnote_codes, r.landed_at,
       list_filter([CASE WHEN t.series_id IS NULL THEN 'valid_series_id' END,
                    CASE WHEN t.year IS NULL THEN 'valid_year' END,
                    CASE WHEN t.period IS NULL THEN 'valid_period' END,
                    CASE WHEN t.value IS NULL THEN 'valid_value' END], lambda x: x IS NOT NULL) AS failed_rules
FROM r JOIN t USING (rid)
WHERE t.series_id IS NULL OR t.year IS NULL OR t.period IS NULL OR t.value IS NULL
"""


def publish_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table beside the typed series table and return it."""
    from strata.sinks.publish import publish

    return publish(spark, quarantine_series_rows(spark, base_dir), "quarantine_series_rows",
                   "Raw series rows the typed layer drops, with the rules each broke",
                   {"quality": "quarantine", "layer": "typed"})
