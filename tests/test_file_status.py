"""Landed files against the listings that name them."""

from strata.plans.file_status import file_status, landed_file_status
from tests.tables import ts, write_tables

LANDED, LISTED = "name string, size bigint", "name string, page_id bigint, fetched_at timestamp"


def test_files_missing_from_the_newest_listing_are_withdrawn(spark):
    pages = {0: ["kq.a", "kq.b"], 1: ["kq.a", "kq.b", "kq.a"], 2: ["kq.a"], 3: ["kq.a", "py.x"], 4: ["py.x"]}
    links = [(name, page, ts(page)) for page, names in pages.items() for name in names]
    landed = [(name, 1) for name in ("kq.a", "kq.b", "kq.old", "py.x", "population.json")]
    found = file_status(spark.createDataFrame(landed, LANDED), spark.createDataFrame(links, LISTED)).collect()
    assert {r.name: (r.status, r.last_listed and r.last_listed.day, r.listings_since) for r in found} == {
        "kq.a": ("listed", 4, 0),  # the page of day 5 shows no file of this source
        "kq.b": ("withdrawn", 2, 2),
        "kq.old": ("withdrawn", None, 4),
        "py.x": ("listed", 5, 0),
        "population.json": ("unknown", None, None),
    }


def test_status_after_sync_runs(spark):
    page = lambda *names: "".join(f'<a href="/pub/kq/{n}">{n}</a>' for n in names)
    folder = write_tables(spark, {
        "listing_pages": [(n, n, "https://site.example/pub/kq/", ts(n), html) for n, html in enumerate([page("kq.data.1", "kq.data.2"), page("kq.data.2"), "busy"])],
        "remote_files": [(n, 0, f"kq.data.{n}", 3, 200, ts(0), b"abc") for n in (1, 2)],
        "local_files": [("kq.data.0", 1, ts(0), b"a")],
    })
    found = {r.name: (r.status, r.listings_since) for r in landed_file_status(spark, folder).collect()}
    assert found == {"kq.data.0": ("withdrawn", 2), "kq.data.1": ("withdrawn", 1), "kq.data.2": ("listed", 0)}
    assert landed_file_status(spark, write_tables(spark, {})).collect() == []
