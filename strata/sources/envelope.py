"""Enveloped JSON responses: ``[metadata, [record, record, ...]]``.

Bodies are parsed with Spark's variant type, so parsing runs on executors,
one body per row, and never passes through the Python process or the
driver. Metadata at index 0 is accepted in any shape and ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a raw population record, as the records define them.
RECORD_SCHEMA = (
    "indicator struct<id:string,value:string>, country struct<id:string,value:string>, "
    "countryiso3code string, date string, value bigint, unit string, obs_status string, decimal bigint"
)
RECORD_FIELDS = ["indicator", "country", "countryiso3code", "date", "value", "unit", "obs_status", "decimal"]
_RECORD_TYPES = {
    "indicator": "struct<id:string,value:string>",
    "country": "struct<id:string,value:string>",
    "countryiso3code": "string",
    "date": "string",
    "value": "bigint",
    "unit": "string",
    "obs_status": "string",
    "decimal": "bigint",
}


def parsed(body: str | Column) -> Column:
    """The body as a variant, NULL when it is not valid JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def record_array(v: Column) -> Column:
    """The second element of a parsed body as an array of variants.

    NULL unless the body is an array of at least two elements whose second
    element is itself an array.
    """
    return F.try_variant_get(v, "$[1]", "array<variant>")


def record_count(v: Column) -> Column:
    """Number of records an envelope carries; 0 for any other shape or invalid JSON."""
    return F.coalesce(F.size(record_array(v)), F.lit(0)).cast("bigint")


def is_object(rec: Column) -> Column:
    return F.coalesce(F.schema_of_variant(rec).startswith("OBJECT"), F.lit(False))


def field_text(rec: Column, name: str) -> Column:
    """A record field as text: NULL when absent, JSON null, or when the record is not an object."""
    return F.when(is_object(rec), F.try_variant_get(rec, f"$.{name}", "string"))


def records(df: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """One row per element of each qualifying envelope: keep columns, position and the record variant."""
    return df.select(*keep, F.posexplode(record_array(parsed(body))).alias("position", "rec"))


def typed_record_columns(rec: Column) -> list[Column]:
    """Record fields as the raw population table's columns; missing fields are NULL."""
    return [F.try_variant_get(rec, f"$.{k}", t).alias(k) for k, t in _RECORD_TYPES.items()]
