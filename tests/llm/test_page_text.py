from pyspark.sql import Row

from strata.llm.page_text import extract_text, main_text, read_page

PAGE = (
    "<!DOCTYPE html><html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li>Home</li></ul></nav>"
    "<div class='ad'>Buy {n}</div><article><h1>Title&nbsp;{n}</h1><p>One <b>bold</b>\n  word &amp; more {n}<br>next<p>Two {n}</p>"
    "<p>All rights of this site</p><div class='comments'><p>First!</p></div></article><footer>&copy; {n}</footer></body></html>"
)
SCHEMA = "page_id bigint, url string, html string, host string, part string, template string"


def test_blocks_of_an_article():
    assert main_text(read_page(PAGE.format(n=1))) == "Title 1\nOne bold word & more 1 next\nTwo 1\nAll rights of this site"


def test_template_of_a_host_is_removed(spark):
    rows = [(i, f"http://one.test/{i}", PAGE.format(n=i), "x", "y", "z") for i in range(20)]
    rows += [(100, "http://two.test/", PAGE.format(n=100), None, None, None)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(texts) == 21
    assert texts[3] == "Title 3\nOne bold word & more 3 next\nTwo 3"
    assert texts[100].endswith("All rights of this site")  # one page alone has no template


def test_lines_that_many_articles_share_stay(spark):
    page = "<body><article><h1>{h}</h1><h1>{h}</h1><p>Text {n}</p></article></body>"
    rows = [(i, "http://one.test/", page.format(n=i, h="Same" if i % 2 else f"Own {i}"), "", "", "") for i in range(20)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[1] == "Same\nSame\nText 1"


def test_an_article_with_many_copies_stays(spark):
    page = "<body><div class='ad'>Buy {n}</div><article><h1>News</h1><p>A long first part</p><p>{own}</p></article></body>"
    plain = "<body><div class='ad'>Buy {n}</div><div><h1>News</h1><p>A long first part</p></div></body>"
    rows = [(i, "http://copies.test/", page.format(n=i, own="End" if i else "Another end"), "", "", "") for i in range(20)]
    rows += [(100 + i, "http://edited.test/", page.format(n=i, own=f"Edit {i}"), "", "", "") for i in range(20)]
    rows += [(200 + i, "http://plain.test/", plain.format(n=i), "", "", "") for i in range(20)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[0] == "News\nA long first part\nAnother end"
    assert {texts[i] for i in range(1, 20)} == {"News\nA long first part\nEnd"}
    assert all(texts[100 + i] == f"News\nA long first part\nEdit {i}" for i in range(20))
    assert {texts[200 + i] for i in range(20)} == {"News\nA long first part"}


def test_each_layout_of_a_host_has_its_template(spark):
    page = "<body class='{look}'><article><h1>{n}</h1><p>{n} is the number of this page</p><p>Written for {look}</p></article></body>"
    rows = [(i, "http://looks.test/", page.format(n=i, look="old" if i % 3 else "new"), "", "", "") for i in range(60)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {i: f"{i}\n{i} is the number of this page" for i in range(60)}


def test_a_usual_heading_alone_is_no_template(spark):
    page = "<body><article><h1>{h}</h1><p>Text of page {n}</p></article></body>"
    rows = [(i, "http://heading.test/", page.format(n=i, h="News" if i else "Own"), "", "", "") for i in range(40)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {i: f"{'News' if i else 'Own'}\nText of page {i}" for i in range(40)}


def test_edited_copies_in_a_container_of_their_own_stay(spark):
    copy = "<body><div id='post-7'><p>A long first part of the story</p><p>And its end</p><p>Edit {n}</p></div></body>"
    rows = [(i, "http://mixed.test/", copy.format(n=i) if i < 20 else f"<body><p>Other {i}</p></body>", "", "", "") for i in range(60)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(texts[i] == f"A long first part of the story\nAnd its end\nEdit {i}" for i in range(20))
    assert all(texts[i] == f"Other {i}" for i in range(20, 60))


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "no scheme", ""), (2, "no scheme", ""), (None, "http://a.test", "<p>a <"), (4, "http://a.test", "<article>" + "<p>long</p>" * 20_000), (5, "", "</div></p>plain &lt;b&gt;")]
    out = extract_text(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)).collect()
    assert sorted((r.page_id or 0, r.text[:9], r.n_chars) for r in out) == [(0, "a <", 3), (1, "", 0), (2, "", 0), (2, "", 0), (4, "long\nlong", 99_999), (5, "plain <b>", 9)]
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
    assert isinstance(out[0], Row)


def test_a_page_cut_off_inside_a_tag(spark):
    cut = "<p>Text</p><a " + "".join(f"data-{i}=\"it's {i}\" " for i in range(1000))
    pages = [cut, cut + 'title="', "<p>Text</p>" + "<a " * 200_000, "<p>Text</p>" + "<a b='" * 200_000, "<p title=\"a > b\">Text</p>"]
    assert [main_text(read_page(p)) for p in pages] == ["Text"] * 5
