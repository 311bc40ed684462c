"""Listings, change plans and the replay of sync runs on hand-built landing tables.

All pages, file names and bodies here are made up for the test.
"""

from strata.plans import landing
from tests.tables import ts, write_tables

BASE = "https://files.example/pub/ts/zz/"


def _page(page_id, run_id, day, anchors):
    return (page_id, run_id, BASE, ts(day), "<html><body>" + "".join(anchors) + "</body></html>")


def test_anchor_extraction_handles_quoting_case_comments_and_entities(spark):
    html = (
        '<A HREF="/pub/ts/zz/zz.data.1.A">one</A>'
        "<a href='zz.data.2.B?v=1&amp;w=2'>two</a>"
        "<a href=zz.data.3.C>three</a><a href=zz.data.3.C>again</a>"
        '<!-- <a href="zz.data.9.Old">old</a> -->'
        '<script>var s = "<a href=\\"zz.data.8.Js\\">";</script>'
        '<a name="top"></a><a href="/pub/ts/">up</a><a href="ZZ.data.4.D">upper</a>'
        '<a title="x > y" href="zz.data.5.E">gt</a>'
    )
    folder = write_tables(spark, {"listing_pages": [(1, 0, BASE, ts(0), html)]})
    links = [(r["position"], r["href"]) for r in landing.extract_listing_links(spark, folder).orderBy("position").collect()]
    assert links == [
        (0, "/pub/ts/zz/zz.data.1.A"), (1, "zz.data.2.B?v=1&w=2"), (2, "zz.data.3.C"), (3, "zz.data.3.C"),
        (4, ""), (5, "/pub/ts/"), (6, "ZZ.data.4.D"), (7, "zz.data.5.E"),
    ]
    names = [r["name"] for r in landing.select_data_files(spark, folder).orderBy("position").collect()]
    assert names == ["zz.data.1.A", "zz.data.2.B?v=1&w=2", "zz.data.3.C", "zz.data.3.C", "zz.data.5.E"]


def _brute_force_replay(pages, remote, local):
    """Plain sequential replay of the sync runs, as the landing job defines it."""
    import re

    stored = {n: (s, c, None) for n, s, _, c in local}
    outcomes = {}
    for page_id, run_id, base, fetched_at, html in sorted(pages, key=lambda p: (p[3], p[1])):
        counts = outcomes.setdefault(run_id, [0, 0, 0])
        prefix = base.rstrip("/").split("/")[-1] + "."
        for href in re.findall(r"href=\"([^\"]*)\"", html):
            name = href.split("/")[-1]
            if not name or not name.startswith(prefix):
                continue
            row = next((r for r in remote if r[1] == run_id and r[2] == name.split("?")[0]), None)
            r_size = row[3] if row else None
            cur = stored.get(name)
            needed = cur is None or r_size is None or cur[0] != r_size
            if not needed:
                counts[1] += 1
            elif row is not None and row[4] == 200:
                body = row[6].decode("latin-1").encode("utf-8")
                stored[name] = (len(body), body, run_id)
                counts[0] += 1
            else:
                counts[2] += 1
    return stored, outcomes


def test_replay_matches_sequential_brute_force(spark):
    latin = "série\n".encode("latin-1")
    pages = [
        _page(1, 10, 0, ['<a href="zz.data.1">a</a>', '<a href="zz.data.2">b</a>', '<a href="zz.data.2">b</a>']),
        _page(2, 11, 1, ['<a href="zz.data.1">a</a>', '<a href="zz.data.3?x=1">c</a>', '<a href="zz.other">o</a>']),
        _page(3, 12, 2, ['<a href="zz.data.1">a</a>', '<a href="zz.data.2">b</a>']),
        _page(4, 13, 3, []),
    ]
    remote = [
        (1, 10, "zz.data.1", 5, 200, ts(0), b"aaaaa"),
        (2, 10, "zz.data.2", 0, 200, ts(0), latin),
        (3, 11, "zz.data.1", 5, 200, ts(1), b"bbbbb"),
        (4, 11, "zz.data.3", None, 500, ts(1), None),
        (5, 12, "zz.data.1", 6, 404, ts(2), None),
        (6, 12, "zz.data.2", len(latin), 200, ts(2), latin),
    ]
    local = [("zz.data.1", 4, ts(0), b"xxxx"), ("zz.old", 3, ts(0), b"old")]
    folder = write_tables(spark, {"listing_pages": pages, "remote_files": remote, "local_files": local})

    stored, outcomes = _brute_force_replay(pages, remote, local)
    # One chunk per run exercises the chunked scan; the default puts all runs in one chunk.
    for chunk_seconds in (86400, landing.CHUNK_SECONDS):
        got_files = {r["name"]: (r["size"], bytes(r["content"]), r["written_by"])
                     for r in landing.land_series_files(spark, folder, chunk_seconds).collect()}
        assert got_files == stored
    got_counts = {r["run_id"]: [r["downloaded"], r["skipped"], r["failed"]]
                  for r in landing.sync_outcome_counts(spark, folder, 86400).collect()}
    # A run without selected anchors still reports zeros.
    assert got_counts == outcomes | {13: [0, 0, 0]}
    # The second listing of zz.data.2 in run 10 is decided against the copy the first wrote.
    assert got_counts[10] == [3, 0, 0]


def test_size_plan_and_upsert(spark):
    remote = [
        (1, 0, "same", 10, 200, ts(0), b"0123456789"),
        (2, 0, "grown", 12, 200, ts(0), b"0123456789ab"),
        (3, 0, "new", 3, 200, ts(0), b"abc"),
        (4, 0, "unknown", None, 500, ts(0), None),
        (5, 0, "nolength", 0, 200, ts(1), b"\xe9"),
    ]
    local = [("same", 10, ts(0), b"9876543210"), ("grown", 10, ts(0), b"0123456789"),
             ("unknown", 10, ts(0), b"0123456789"), ("nolength", 10, ts(0), b"0123456789"),
             ("kept", 1, ts(0), b"k")]
    folder = write_tables(spark, {"remote_files": remote, "local_files": local})
    plan = {r["name"]: r["fetch"] for r in landing.size_change_plan(spark, folder).collect()}
    assert plan == {"same": False, "grown": True, "new": True, "unknown": True, "nolength": True}
    files = {r["name"]: (r["size"], bytes(r["content"]), r["check_id"])
             for r in landing.apply_file_changes(spark, folder).collect()}
    assert files["nolength"] == (2, "é".encode("utf-8"), 5)
    assert files["kept"] == (1, b"k", None) and files["unknown"][2] is None


def test_tab_separated_parsing_keeps_padding_and_pads_ragged_rows(spark):
    text = (
        "series_id   \t year\tperiod\tvalue  \tfootnote_codes\r\n"
        "A           \t2013\tQ01\t   1.5\t\r\n"
        "B\t2014\tQ02\n"
        "\n"
        "C\t2015\tQ03\t2.0\tR\textra\n"
    )
    local = [("zz.data.1.X", len(text), ts(0), text.encode("utf-8")), ("zz.series", 3, ts(0), b"a\tb")]
    folder = write_tables(spark, {"local_files": local})
    rows = [tuple(r) for r in landing.bronze_series_load(spark, folder).orderBy("line_no").collect()]
    assert rows == [
        ("zz.data.1.X", 2, "A           ", "2013", "Q01", "   1.5", None),
        ("zz.data.1.X", 3, "B", "2014", "Q02", None, None),
        ("zz.data.1.X", 5, "C", "2015", "Q03", "2.0", "R"),
    ]


def test_missing_required_field_fails_the_raw_load(spark):
    import pytest

    from strata.operators.quality import ExpectationFailed

    text = "series_id\tyear\tperiod\tvalue\nA\t2013\t\t1\n"
    folder = write_tables(spark, {"local_files": [("zz.data.1", len(text), ts(0), text.encode())]})
    with pytest.raises(ExpectationFailed):
        landing.bronze_series_load(spark, folder)


def test_chunked_replay_matches_on_a_long_random_history(spark):
    import random

    rng = random.Random(5)
    pages, remote, check = [], [], 0
    names = ["zz.data.1", "zz.data.2", "zz.data.3"]
    for run in range(40):
        listed = [rng.choice(names) for _ in range(rng.randint(0, 4))]
        pages.append(_page(run, run, run, [f'<a href="{n}">x</a>' for n in listed]))
        for n in set(listed):
            if rng.random() < 0.2:
                continue  # no answer: the request fails
            body = bytes(rng.choice([b"ab", b"abc", b"\xe9\xe9"]))
            size = rng.choice([len(body), 0, None, len(body) + 1])
            status = 200 if rng.random() < 0.8 else 500
            remote.append((check, run, n, size, status, ts(run), body if status == 200 else None))
            check += 1
    local = [("zz.data.1", 2, ts(0), b"ab")]
    folder = write_tables(spark, {"listing_pages": pages, "remote_files": remote, "local_files": local})
    stored, outcomes = _brute_force_replay(pages, remote, local)
    for chunk_seconds in (86400, 5 * 86400):
        got = {r["name"]: (r["size"], bytes(r["content"]), r["written_by"])
               for r in landing.land_series_files(spark, folder, chunk_seconds).collect()}
        assert got == stored
        counts = {r["run_id"]: [r["downloaded"], r["skipped"], r["failed"]]
                  for r in landing.sync_outcome_counts(spark, folder, chunk_seconds).collect()}
        assert {k: v for k, v in counts.items() if k in outcomes} == outcomes
