import random
import re

from strata.llm.url_rules import RULES, build_cascade, judge_urls


def judged(url):
    found = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule in RULES:
        of_host, slash, of_path = rule.partition("/")
        if (host == of_host or host.endswith("." + of_host)) and path.startswith(slash + of_path):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_longest_rule_decides(spark):
    rng = random.Random(5)
    hosts = ["example.net", "EXAMPLE.net", "a.example.net", "notexample.com", "b.example.com", "x.org", "org", "net", "", "example.com:80"]
    paths = ["", "/", "/en/1", "/en", "/de/x?y=/fr/", "/fr/2#/de/", "/DE/", "?a=1", "//en/"]
    urls = [f"{rng.choice(['http', 'ftp'])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "http:/x.net/", "a://b://c.net/"]
    pages = spark.createDataFrame([(u, "x", "y", "z") for u in urls * 2], "url string, host string, rule string, key string")
    out = judge_urls(pages, RULES).collect()
    assert len(out) == 2 * len(urls)
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url), r.url
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).selectExpr("cast(id as string) key")
    listed = universe.where("key % 7 = 0")
    cascade = build_cascade(listed, universe)
    inside = universe.select("key", cascade.contains(universe.key).alias("inside")).collect()
    assert all(r.inside == (int(r.key) % 7 == 0) for r in inside)
    assert len(cascade.levels) > 1
