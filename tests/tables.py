"""Small hand-built source tables written as Parquet into a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

OBS_RAW_SCHEMA = (
    "src_file string, line_no bigint, series_id string, year string, period string, value string, "
    "footnote_codes string, landed_at timestamp"
)
POP_SCHEMA = "fetch_id bigint, area string, url string, fetched_at timestamp, status int, body string"
LOCAL_SCHEMA = "name string, size bigint, modified_at timestamp, content binary"
REMOTE_SCHEMA = (
    "check_id bigint, run_id bigint, name string, remote_size bigint, status int, checked_at timestamp, content binary"
)
PAGES_SCHEMA = "page_id bigint, run_id bigint, base_url string, fetched_at timestamp, html string"

SCHEMAS = {
    "obs_raw": OBS_RAW_SCHEMA,
    "pop_payloads": POP_SCHEMA,
    "local_files": LOCAL_SCHEMA,
    "remote_files": REMOTE_SCHEMA,
    "listing_pages": PAGES_SCHEMA,
}


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) under a new folder and return the folder."""
    folder = tempfile.mkdtemp(prefix="strata-src-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def obs(src, line, sid, year, period, value, foot=None, day=0):
    return (src, line, sid, year, period, value, foot, ts(day))
