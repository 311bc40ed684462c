"""Secrets in text: known credential shapes plus windows of unusually high entropy.

Everything here is a column expression, so a scan runs inside the JVM in one
pass without a shuffle. A span is ``(start, end)`` in code points, end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_source

#: Kind, pattern, capture group whose length counts, least length. Order decides ties on start.
SHAPES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
ENTROPY_KIND = "entropy"
WINDOW = 20
#: Character classes of candidate strings and the bits per character a window must reach.
CLASSES = ((r"[0-9A-Fa-f]", 3.1), (r"[A-Za-z0-9+/_=-]", 3.9))
#: Candidates of these forms are harmless: plain words and numbers, slugs and paths, UUIDs, placeholders.
ALLOWED = (
    r"^[A-Za-z_=-]+$",
    r"^[0-9_=+/-]+$",
    r"^([A-Za-z]+|[0-9]+)([/_=+-]+([A-Za-z]+|[0-9]+))+$",
    r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|x{6,}",
)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All non-overlapping matches, leftmost first: array of (start, end, value of the group).

    The text between matches (``split``) and the matches themselves alternate,
    so running lengths give the positions.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(between.alias("between"), found.alias("found"), values.alias("value"))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    spans = F.aggregate(F.slice(parts, F.lit(1), F.size(found)), begin, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _tagged(spans: Column, kind: str, order: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def shape_spans(text: Column, kind: str) -> Column:
    """Spans of one known credential shape that are long enough."""
    order = [s[0] for s in SHAPES].index(kind)
    _, pattern, group, least = SHAPES[order]
    if group == 0 and kind == "hex":  # every run is one match, so short runs need not be listed first
        pattern = r"[0-9a-f]{%d,}" % least
    long_enough = F.filter(matches(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    return _tagged(long_enough, kind, order)


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any window of the candidate.

    The window slides one character at a time: the count of the leaving character
    falls, that of the entering one rises, and the sum of c*log2(c) changes by those
    two counts only. Only the window's own characters are kept, so the cost of a step is fixed.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    count = lambda chars, char: F.size(F.filter(chars, lambda c: c == char))

    def leave(state: Column) -> Column:
        n = count(state["last"], F.get(state["last"], F.lit(0)))
        moved = F.struct(
            F.slice(state["last"], 2, window).alias("last"),
            (state["sum"] - F.get(weight, n) + F.get(weight, n - 1)).alias("sum"),
            state["least"].alias("least"),
        )
        return F.when(F.size(state["last"]) == window, moved).otherwise(state)

    def enter(state: Column, char: Column) -> Column:
        n = count(state["last"], char)
        total = state["sum"] + F.get(weight, n + 1) - F.get(weight, n)
        return F.struct(
            F.concat(state["last"], F.array(char)).alias("last"),
            total.alias("sum"),
            F.when(F.size(state["last"]) == window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    def step(state: Column, char: Column) -> Column:
        # The inner fold over one element evaluates the state without its first character once.
        return F.aggregate(F.array(char), leave(state), enter)

    begin = F.struct(
        F.expr("cast(array() as array<string>)").alias("last"), F.lit(0.0).alias("sum"), F.lit(float(window * window)).alias("least")
    )
    return F.aggregate(F.split(candidate, ""), begin, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def uncovered(span: Column, known: Column) -> Column:
    """The parts of a span (start, end, value) that no known span covers; ``known`` is sorted by start."""
    part = lambda start, end: F.struct(
        start.alias("start"), end.alias("end"), F.substring(span["value"], (start - span["start"] + 1).cast("int"), (end - start).cast("int")).alias("value")
    )
    add = lambda state, end: F.when(end > state["at"], F.concat(state["parts"], F.array(part(state["at"], end)))).otherwise(state["parts"])
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")
    touching = F.filter(known, lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))
    cut = F.aggregate(
        touching,
        F.struct(span["start"].alias("at"), none.alias("parts")),
        lambda state, k: F.struct(F.greatest(state["at"], k["end"]).alias("at"), add(state, k["start"]).alias("parts")),
        lambda state: add(state, span["end"]),
    )
    return F.when(F.size(touching) == 0, F.array(span)).otherwise(cut)


def entropy_spans(text: Column, known: Column) -> Column:
    """Spans of candidate strings with a high-entropy window, apart from allowed forms.

    Of a candidate that known spans cover in part, the rest is a candidate.
    """
    harmless = lambda value: F.array_contains(F.array(*[value.rlike(p) for p in ALLOWED]), True)
    found = []
    for chars, bits in CLASSES:
        spans = F.flatten(F.transform(matches(text, chars + "{%d,}" % WINDOW), lambda s: uncovered(s, known)))
        found.append(
            F.filter(
                spans,
                lambda s, bits=bits: F.when(
                    (F.length(s["value"]) < WINDOW) | harmless(s["value"]),
                    F.lit(False),
                ).otherwise(peak_entropy(s["value"]) >= bits),
            )
        )
    return F.array_distinct(_tagged(F.concat(*found), ENTROPY_KIND, len(SHAPES)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (known shapes) and ``all_spans`` (with the entropy ones) to each row.

    Both are arrays of (start, order, end, kind) sorted by start, then kind. A
    NULL text counts as empty and has no spans. Rows are neither dropped nor
    merged; existing columns of these two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(F.concat(*[shape_spans(whole, s[0]) for s in SHAPES]))
    with_base = docs.withColumn("base_spans", base)
    return with_base.withColumn(
        "all_spans", F.array_sort(F.concat("base_spans", entropy_spans(whole, F.col("base_spans"))))
    )


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by a mark; overlapping spans are replaced once."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        fresh = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, begin, step, rest))


def mask(docs: DataFrame) -> DataFrame:
    """All rows and columns, with secrets in ``text`` replaced by a mark and ``n_chars`` (if present) kept true."""
    found = find_secrets(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    text = redact(F.col("text"), F.col("all_spans"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        size = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.size("all_spans") > 0, size).otherwise(F.col("row.n_chars")))
    return found.select(row.alias("row")).select("row.*")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per known shape, a digest of their spans, and all spans."""
    found = find_secrets(read_source(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(s[0]).alias(f"n_{s[0]}") for s in SHAPES],
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("all_spans")).alias("spans"),
    )
