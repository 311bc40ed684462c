"""Headered, tab-separated text carried in table cells or stored as files.

A landed file is one row whose text is split into lines on the executor that
holds it; the header is read from the same row, so parsing needs no join
and no shuffle. Fields are assigned to header names by position, with no
quoting, and padding is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import strip_outer_whitespace

SERIES_FIELDS = ["series_id", "year", "period", "value", "footnote_codes"]


def _without_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def parse_delimited_text(
    df: DataFrame, text: Column, keep: list[str], fields: list[str] = SERIES_FIELDS, sep: str = "\t"
) -> DataFrame:
    """One row per non-empty data line of each text: keep columns, line_no and the named fields.

    Lines split at '\\n' with a trailing '\\r' removed. Line 1 is the header,
    whose names lose outer white space. A field missing from a line, or
    empty, is NULL; a name missing from the header gives NULL throughout;
    extra fields are ignored. line_no is the 1-based line number in the text.
    """
    with_lines = df.select(*keep, F.split(text, "\n", -1).alias("_lines"))
    header = F.transform(
        F.split(_without_cr(F.element_at("_lines", 1)), sep, -1), lambda h: strip_outer_whitespace(h)
    )
    # The header is taken in its own projection so the exploded rows carry
    # only the header, never the whole array of lines.
    with_header = with_lines.select(*keep, header.alias("_header"), "_lines")
    exploded = with_header.select(*keep, "_header", F.posexplode("_lines").alias("_pos", "_line"))
    data = exploded.where(F.col("_pos") > 0).select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        "_header",
        _without_cr(F.col("_line")).alias("_line"),
    ).where(F.col("_line") != "")
    split = data.select(*keep, "line_no", "_header", F.split("_line", sep, -1).alias("_f"))
    cols = []
    for name in fields:
        idx = F.array_position(F.col("_header"), name).cast("int")
        raw = F.when((idx > 0) & (idx <= F.size("_f")), F.element_at(F.col("_f"), F.greatest(idx, F.lit(1))))
        cols.append(F.when(raw != "", raw).alias(name))
    return split.select(*keep, "line_no", *cols)


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read headered text files with every column as a string and padding kept.

    Column names lose outer white space; values are untouched. Files are
    split across tasks by Spark's text reader, so one large file is read in
    parallel.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.toDF(*[c.strip() for c in df.columns])
