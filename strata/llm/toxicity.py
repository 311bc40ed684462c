"""Toxicity from two class-conditional Kneser-Ney models over characters.

One model describes toxic text, the other ordinary text. Both predict a
character from the up to five before it in the same word, discount what they
have seen, and back off to one distribution that they share. An expression too
rare to tell the classes apart is therefore about as likely under either. The
difference of the two log-likelihoods, per word and for the text per word on
average, is turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import broadcast_by_value, ship_by_value
from strata.llm.text_arrays import mix, pieces
from strata.sources.tables import read_source

ORDER = 6
DISCOUNT = 2.0
#: The models learn from about this many labelled documents at most, which bounds their size.
MOST_LABELLED = 200_000
#: The logistic curve is fitted on about this many labelled documents.
CALIBRATION_ROWS = 20_000
THRESHOLD = 0.7
#: Evidence of a word, in nats, from which it counts towards a text's excess.
STRONG = 4.0
_PIECE_CHARS = 1 << 20
#: Different n-grams that a task holds before it passes their counts on.
_HELD_GRAMS = 1 << 20
#: Bits of a code point.
_CODE_BITS = 21
_U = np.uint64
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 16, dtype=_U) * _U(2) + _U(1)
_ASCII_BREAK = np.array([not chr(i).isalnum() for i in range(128)])
_COUNTS = ("ordinary_0", "ordinary_1", "toxic_0", "toxic_1")


class Grams:
    """Every predicted character of some texts: its n-gram and bigram, text and whether it ends a word.

    The 64-bit key of an n-gram is that of its context plus a multiple of the character, so ``contexts_of`` finds
    the context again. A bigram is the character before, then the character.
    """

    def __init__(self, texts: list[str]):
        lower = [t.lower() for t in texts]
        codes = np.frombuffer(("\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(_U)
        breaks = (codes < 128) & _ASCII_BREAK[np.minimum(codes, _U(127)).astype(np.int64)]
        codes = np.where(breaks, _U(0), codes)
        at = np.arange(len(codes))
        last = np.concatenate([[-1], np.maximum.accumulate(np.where(breaks, at, -1))[:-1]])
        before = at - last - 1  # letters of the same word before this character
        context = np.minimum(before, ORDER - 1).astype(_U) * _FACTORS[0]
        for k in range(1, ORDER):
            context[k:] += np.where(before[k:] >= k, codes[:-k] * _FACTORS[k], _U(0))
        used = ~(breaks & (before == 0))
        rows = np.repeat(np.arange(len(lower)), [len(t) + 1 for t in lower])
        previous = np.where(before >= 1, np.concatenate([[_U(0)], codes[:-1]]), _U(0))[used]
        codes = codes[used]
        self.gram = mix(context[used]) + codes * _FACTORS[7]
        self.short = (previous << _U(_CODE_BITS)) | codes
        self.row, self.ends_word = rows[used], breaks[used]


def contexts_of(gram: np.ndarray, short: np.ndarray) -> np.ndarray:
    return gram - (short & _U((1 << _CODE_BITS) - 1)) * _FACTORS[7]


def _added_up(gram: np.ndarray, short: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each n-gram once, with the sums of its counts (a row for each kind)."""
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[: len(gram)])
    sums = np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts
    return gram[first], short[order[first]], sums


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by class and half of the training rows, summed over the task as far as they fit."""
    nothing = np.zeros(0, _U), np.zeros(0, _U), np.zeros((len(_COUNTS), 0), np.int64)

    def passed_on(gram: np.ndarray, short: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [gram.view(np.int64), short.view(np.int64), *counts]
        for low in range(0, len(gram), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[low : low + 100_000]) for c in columns], ["gram", "short", *_COUNTS])

    held = nothing
    for batch in batches:
        texts, kinds = [x or "" for x in batch.column(0).to_pylist()], batch.column(1).to_numpy()
        for low, high in pieces(np.array([len(t) for t in texts]), _PIECE_CHARS):
            grams = Grams(texts[low:high])
            kind = kinds[low:high][grams.row]
            found, first, which = np.unique(grams.gram, return_index=True, return_inverse=True)
            counts = np.stack([np.bincount(which[kind == k], minlength=len(found)) for k in range(len(_COUNTS))])
            fresh = found, grams.short[first], counts
            held = _added_up(*[np.concatenate(x, axis=-1) for x in zip(held, fresh)])
            if len(held[0]) > _HELD_GRAMS:
                yield from passed_on(*held)
                held = nothing
    yield from passed_on(*held)


def count_grams(labelled: DataFrame) -> DataFrame:
    """One row for each different n-gram of all rows of (text, toxic, half), with its bigram and counts."""
    kind = (F.col("toxic") * 2 + F.col("half")).cast("int").alias("kind")
    schema = ", ".join(f"{n} bigint" for n in ["gram", "short", *_COUNTS])
    counted = labelled.select("text", kind).mapInArrow(_count_grams, schema)
    return counted.groupBy("gram").agg(F.min("short").alias("short"), *[F.sum(n).alias(n) for n in _COUNTS])


class Positions:
    """Finds 64-bit keys in an array of different ones: a hash table of positions, four slots or more for each key."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._last = (1 << (4 * len(keys)).bit_length()) - 1
        self._slots = np.full(self._last + 1, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        at = self._home(keys)
        while len(left):
            free = self._slots[at] < 0
            self._slots[at[free]] = left[free]
            waits = self._slots[at] != left
            left, at = left[waits], (at[waits] + 1) & self._last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> _U(32))) & _U(self._last)).astype(np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key, -1 if it is not there."""
        if not len(self.keys):
            return np.full(len(wanted), -1, np.int32)
        at = self._home(wanted)
        found = self._slots[at]
        going = np.flatnonzero((found >= 0) & (self.keys[found] != wanted))
        at = at[going]
        while len(going):
            at = (at + 1) & self._last
            found[going] = now = self._slots[at]
            more = (now >= 0) & (self.keys[now] != wanted[going])
            going, at = going[more], at[more]
        return found


class GramTable:
    """The different n-grams that models are made of, and their contexts."""

    def __init__(self, gram: np.ndarray, short: np.ndarray):
        contexts, self.context = np.unique(contexts_of(gram, short), return_inverse=True)
        self.grams, self.contexts = Positions(gram), Positions(contexts)
        _, bigram, types = np.unique(short, return_inverse=True, return_counts=True)
        _, letter, followers = np.unique(short >> _U(_CODE_BITS), return_inverse=True, return_counts=True)
        self.shared = (types[bigram] + 0.1) / (followers[letter] + 20.0)

    def __getstate__(self) -> dict:
        return {"grams": self.grams, "contexts": self.contexts}  # what scoring needs


class ClassModels:
    """Log-likelihood ratios, toxic over ordinary, by n-gram and (for unseen n-grams) by context."""

    def __init__(self, table: GramTable, ordinary: np.ndarray, toxic: np.ndarray):
        self.table = table
        context, n = table.context, len(table.contexts.keys)
        likelihood, left = [], []
        for counts in (ordinary, toxic):
            total = np.bincount(context, counts, n)
            kept = np.maximum(counts - DISCOUNT, 0)
            rest = np.where(total > 0, 1 - np.bincount(context, kept, n) / np.maximum(total, 1), 1.0)
            likelihood.append(kept / np.maximum(total[context], 1) + rest[context] * table.shared)
            left.append(np.maximum(rest, 1e-6))
        # The last entry, at -1, is for contexts that were never seen.
        self.by_context = np.append(np.log(left[1] / left[0]), 0).astype(np.float32)
        self.by_gram = np.log(likelihood[1] / likelihood[0]).astype(np.float32)

    def ratios(self, grams: Grams) -> np.ndarray:
        at = self.table.grams.of(grams.gram)
        out = self.by_gram[at].astype(np.float64)
        new = np.flatnonzero(at < 0)
        out[new] = self.by_context[self.table.contexts.of(contexts_of(grams.gram[new], grams.short[new]))]
        return out

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: mean ratio of its words, the highest of a word, and the log of the strong words' excess."""
        out = np.zeros((len(texts), 3))
        for low, high in pieces(np.array([len(t) for t in texts]), _PIECE_CHARS):
            grams = Grams(texts[low:high])
            ends = np.flatnonzero(grams.ends_word)
            if len(ends) == 0:
                continue
            ratio = self.ratios(grams)
            words, rows = np.add.reduceat(ratio, np.concatenate([[0], ends[:-1] + 1])), grams.row[ends]
            n = high - low
            out[low:high, 0] = np.bincount(rows, words, n) / np.maximum(np.bincount(rows, minlength=n), 1)
            np.maximum.at(out[low:high, 1], rows, words)
            out[low:high, 2] = np.log1p(np.bincount(rows, np.maximum(words - STRONG, 0), n))
        return out


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (intercept first) by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _evidence_of(models) -> object:
    """A task function: id columns and the evidence of the text in column 0 under the model its row names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(0).to_pylist()]
            which = batch.column(1).to_numpy(zero_copy_only=False)
            found = np.zeros((len(texts), 3))
            for k in np.unique(which):
                rows = np.flatnonzero(which == k)
                found[rows] = models()[k].evidence([texts[i] for i in rows])
            columns = [batch.column(2), *[pa.array(found[:, j]) for j in range(3)]]
            yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[2], "mean", "highest", "excess"])

    return run


class Scorer:
    """Fitted models and curve; ``score`` applies them to any documents."""

    def __init__(self, spark: SparkSession, models: ClassModels | None, weights: np.ndarray):
        self._models = broadcast_by_value(spark, [models]) if models else None
        self._weights = [float(w) for w in weights]

    def score(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """The key column and ``score`` (0 to 1) for each row; NULL and empty texts get the score of no evidence."""
        kind = dict(docs.dtypes)[key]
        names = ["mean", "highest", "excess"]
        rows = docs.select("text", F.lit(0).alias("model"), F.col(key).alias("key"))
        if self._models is None:
            return rows.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
        found = rows.mapInArrow(_evidence_of(self._models), f"key {kind}, " + ", ".join(f"{n} double" for n in names))
        total = F.lit(self._weights[0])
        for name, weight in zip(names, self._weights[1:]):
            total = total + F.col(name) * weight
        return found.select(F.col("key").alias(key), (1 / (1 + F.exp(-total))).alias("score"))


def _about(known: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of the id."""
    share = min(1.0, most / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most_labelled: int = MOST_LABELLED) -> Scorer:
    """Fit both models on the labelled documents for which ``learn_from`` (over doc_id) holds.

    Beyond ``most_labelled`` of them, about that many are chosen by a hash of the id.

    The curve is fitted on evidence that each half of the documents gets from
    the models of the other half, so it has not seen its own words. Copies of a text
    are in the same half. Labels other than 0 and 1 are ignored, a document with both
    counts as toxic, and without any toxic label every score is 0.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", "text")
    if learn_from is not None:
        rows, known = rows.where(learn_from), known.where(learn_from)
    known = _about(known, most_labelled)
    half = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2))
    labelled = rows.join(known.hint("merge"), "doc_id").select("text", "toxic", half.alias("half"))
    counted = count_grams(labelled).toArrow()
    table = {n: counted.column(n).to_numpy() for n in counted.column_names}
    if not len(table["gram"]) or not (table["toxic_0"].any() or table["toxic_1"].any()):
        return Scorer(spark, None, np.zeros(4))
    known_grams = GramTable(table["gram"].view(np.uint64), table["short"].view(np.uint64))
    whole = ClassModels(known_grams, table["ordinary_0"] + table["ordinary_1"], table["toxic_0"] + table["toxic_1"])
    others = [ClassModels(known_grams, table[f"ordinary_{k}"], table[f"toxic_{k}"]) for k in (1, 0)]
    picked = rows.join(F.broadcast(_about(known, CALIBRATION_ROWS)), "doc_id")  # about CALIBRATION_ROWS rows, whatever the input
    crossed = picked.select("text", half.cast("int").alias("half"), "toxic").mapInArrow(
        _evidence_of(broadcast_by_value(spark, others)), "toxic int, mean double, highest double, excess double"
    )
    sample = crossed.toArrow()
    evidence = np.column_stack([sample.column(n).to_numpy() for n in ("mean", "highest", "excess")])
    return Scorer(spark, whole, fit_curve(evidence, sample.column("toxic").to_numpy()))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scores = fit(docs, labels).score(docs.select("text", row.alias("row")), "row")
    return scores.where(F.col("score") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document. A third of the documents, by a checksum of the id, is held out of learning."""
    docs, labels = read_source(spark, base_dir, "documents"), read_source(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = fit(docs, labels, ~held_out).score(docs)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


ship_by_value(__name__)
