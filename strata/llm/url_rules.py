"""URL rules by a cascade of Bloom filters: exact membership without joining the corpus.

A listed key is a host and a path prefix, such as ``example.net/en/``. The
first filter holds the listed keys; the second holds those keys of the corpus
that the first one wrongly accepts; the third those listed keys that the
second wrongly accepts, and so on until no false positive is left. Because
the levels were built over every key that occurs in the corpus, the answer for
each of them is exact, and a lookup is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.publish import written
from strata.sources.tables import read_source

#: Listed keys and what they mean for a URL. Paths end in a slash.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for NULL or when there is no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for NULL or when there is no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_keys(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Keys that would fit a URL, longest first: parent hosts times path prefixes that end in a slash.

    ``labels`` and ``slashes`` are the most that any listed key has; longer keys can't be listed.
    """
    names, folders = F.split(host, r"\."), F.split(path, "/")
    least = F.greatest(F.size(names) - labels + 1, F.lit(1))
    hosts = F.transform(F.sequence(least, F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    depth = F.least(F.size(folders) - 1, F.lit(slashes))
    prefixes = F.when(
        depth > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda i: F.array_join(F.slice(folders, 1, i), "/")),
    ).otherwise(F.expr("cast(array() as array<string>)"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p, F.lit("/")))))
    longest_first = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("size"), k.alias("key"))))
    return F.transform(longest_first, lambda k: k["key"])


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words in decimal text, so that it is a single literal."""

    words: str
    bits: int
    hashes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        hit = lambda at: F.call_function("getbit", F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
        out = F.lit(True)
        for at in _positions(key, self.bits, self.hashes, self.seed):
            out = out & hit(at)
        return out


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def _level(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """A filter over ``keys`` (one column, key) that accepts other keys at about the given rate."""
    hashes = max(1, round(math.log2(1 / rate)))
    bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, hashes, seed))).alias("at"))
    word = F.floor(F.col("at") / 64).alias("word")
    bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
    rows = dict(map(tuple, at.groupBy(word).agg(F.bit_or(bit)).collect()))
    return Level(",".join(str(rows.get(i, 0)) for i in range(bits // 64)), bits, hashes, seed)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for every key of the universe the cascade was built over."""
        out = F.lit(False)
        for level in reversed(self.levels):
            out = level.accepts(key) & ~out
        return out


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that separates the listed keys from all others of the universe.

    Both frames have one column, key; NULLs and repeats don't matter, and either
    may be empty. The first filter's rate falls with the share of listed keys, so
    its false positives are about as many as the listed keys and the cascade's
    size is bounded by the list, not by the corpus. What reaches the driver are
    the filters' words.
    """
    inside = written(listed.select("key").where("key is not null").distinct(), "url-cascade")
    n_inside = inside.count()
    if n_inside == 0:
        return Cascade(())
    universe = universe.select("key").where("key is not null")
    n_all = universe.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, max(n_inside / max(n_all, 1) * math.sqrt(0.5), 1e-9))
    levels = [_level(inside, n_inside, rate, seed=0)]
    accepted = universe.where(levels[0].accepts(F.col("key"))).distinct()
    outside = written(accepted.join(inside, "key", "left_anti"), "url-cascade")
    to_hold, to_reject = outside, inside
    while (count := to_hold.count()) > 0:
        levels.append(_level(to_hold, count, 0.5, seed=len(levels)))
        wrong = written(to_reject.where(levels[-1].accepts(F.col("key"))), "url-cascade")
        to_hold, to_reject = wrong, to_hold
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row with a ``url``.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path; the longest fitting rule decides. ``rule`` is NULL when none
    fits, and the verdict is then ``default``: the key is on no list. A NULL or
    malformed URL has an empty host and path and no rule. Rows that repeat are
    judged alike; existing columns of these names are replaced.
    """
    spark = pages.sparkSession
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    slashes = max((r.count("/") for r in rules), default=1)
    parts = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    keys = rule_keys(F.col("host"), F.col("path"), labels, slashes)
    universe = parts.select(F.explode(keys).alias("key"))
    lists = {}
    for verdict in sorted(set(rules.values())):
        names = [F.lit(r) for r, v in rules.items() if v == verdict]
        listed = spark.range(1).select(F.explode(F.array(*names)).alias("key"))
        lists[verdict] = build_cascade(listed, universe)
    of_key = F.lit(None).cast("string")
    for verdict, cascade in lists.items():
        of_key = F.when(cascade.contains(F.col("rule")), F.lit(verdict)).otherwise(of_key)
    any_list = lambda key: F.array_contains(F.array(F.lit(False), *[c.contains(key) for c in lists.values()]), True)
    return parts.withColumn("rule", F.get(F.filter(keys, any_list), F.lit(0))).withColumn(
        "verdict", F.when(F.col("rule").isNull(), default).otherwise(of_key)
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_source(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
