"""Quality rules for documents, judged for each text and for its host as a whole.

A document fails on its own when it is short or repeats itself. A host whose
documents mostly fail loses the rest as well; the failure rates of hosts with few
documents are first drawn towards the rate that hosts have in general.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.sinks.publish import written
from strata.sources.tables import read_source

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words
#: A host is rejected when its shrunken failure rate is above this.
MOST_FAILURES = 0.8
_SPACES, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    total, end = 0, 0
    for i, window in enumerate(windows):
        if window in often:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; words are separated by ASCII white space, NULL has none."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, _SPACES))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(x.as_py()) for x in batch.column(2)]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(MEASURES))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "host", *MEASURES])


def host_verdicts(docs: DataFrame, most: float = MOST_FAILURES) -> DataFrame:
    """For each host (column ``host``) its documents, failures (``base_failed``) and ``host_rejected``.

    The beta prior has the mean and spread of the hosts' own rates, after the
    spread that chance alone gives is taken out. The NULL host is a host.
    """
    hosts = docs.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("bigint")).alias("failed"))
    rate = F.col("failed") / F.col("docs")
    fit = hosts.agg(
        (F.sum("failed") / F.sum("docs")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("docs")).alias("noise")
    ).first()
    mean = fit["mean"] if fit["mean"] is not None else 0.5
    chance = mean * (1 - mean)
    spread = max((fit["spread"] or 0.0) - chance * (fit["noise"] or 0.0), chance / 1000, 1e-9)
    strength = max(chance / spread - 1, 1.0)
    shrunk = (F.col("failed") + mean * strength) / (F.col("docs") + strength)
    return hosts.select("host", "docs", "failed", shrunk.alias("failure_rate"), (shrunk > most).alias("host_rejected"))


def judge_documents(docs: DataFrame, host: str = "source", most: float = MOST_FAILURES) -> DataFrame:
    """One row per input row: doc_id, host, the measures, ``base_failed`` and ``kept``.

    Whole texts are measured once and the narrow result is written, since it is
    both summed by host and joined with the hosts' verdicts. The join keeps every
    row, with NULL hosts and repeated rows; adaptive execution splits a host that
    holds a large share of them.
    """
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    schema = ", ".join([f"doc_id {dict(rows.dtypes)['doc_id']}", "host string", *[f"{m} bigint" for m in MEASURES]])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = written(rows.mapInArrow(_measured, schema).withColumn("base_failed", failed), "host-quality")
    verdicts = host_verdicts(measured, most).select(F.col("host").alias("of_host"), "host_rejected")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    return joined.select(*measured.columns, (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    judged = judge_documents(read_source(spark, base_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


ship_by_value(__name__)
