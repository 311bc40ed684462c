"""Near-duplicate texts by ProbMinHash signatures of weighted word shingles.

Each shingle is a source of random arrivals whose rate is its weight; every
arrival picks a register, and a register keeps the shingle that arrived first.
Two texts agree in a register with the probability Jaccard similarity of their
shingles. Bands of registers propose pairs, and the shingle sets of a pair decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.llm.components import connected
from strata.llm.text_arrays import SubstringHashes, mix, pieces, text_bytes, word_ranges
from strata.sinks.publish import written
from strata.sources.tables import read_source

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 registers propose a pair of similarity 0.8 with probability 0.99995.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Texts of a bucket that are compared with each other, or with as many others, in one step.
BLOCK = 1024
#: Shingles that a block's overlaps are counted over at a time.
_COLUMNS = 4096
_PIECE_BYTES = 1 << 21
_U = np.uint64
_FACTORS = np.random.default_rng(3).integers(1, 1 << 62, 32, dtype=_U) * _U(2) + _U(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of five words; a text of one to four words is one shingle."""
    starts, ends, rows = word_ranges(data, offsets)
    words = SubstringHashes(data).of(starts, ends)
    n = len(words)
    out = words * _FACTORS[0]
    whole = np.ones(n, bool)
    for k in range(1, SHINGLE_WORDS):
        same = np.zeros(n, bool)
        same[: max(n - k, 0)] = rows[k:] == rows[: max(n - k, 0)]
        out[: max(n - k, 0)] += np.where(same[: max(n - k, 0)], words[k:] * _FACTORS[k], _U(0))
        whole &= same
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    few = np.bincount(rows, minlength=len(offsets))[rows] < SHINGLE_WORDS
    used = whole | (first & few)
    return mix(out[used]), rows[used]


def signatures(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """ProbMinHash registers for each row; a shingle found n times weighs 1 + ln(n)."""
    _, at, counts = np.unique(mix(hashes + mix(rows.astype(_U))), return_index=True, return_counts=True)
    item, row = hashes[at], rows[at]
    scale = 1 / (1 + np.log(counts))
    time = np.zeros(len(item))
    first = np.full(n_rows * REGISTERS, np.inf)
    kept = np.zeros(n_rows * REGISTERS, _U)
    draw = item
    while len(item):
        draw = mix(draw + _FACTORS[10])
        time = time - np.log((((draw >> _U(11)).astype(np.float64)) + 1) * 2.0**-53) * scale
        register = row * REGISTERS + (mix(draw + _FACTORS[11]) % _U(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = item[won]
        open_until = first.reshape(n_rows, REGISTERS).max(axis=1)
        going = time < open_until[row]  # later arrivals can't enter a register any more
        item, row, scale, time, draw = item[going], row[going], scale[going], time[going], draw[going]
    return kept.reshape(n_rows, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    parts = signature.reshape(len(signature), BANDS, BAND_REGISTERS)
    return mix((parts * _FACTORS[12 : 12 + BAND_REGISTERS]).sum(axis=2, dtype=_U) + np.arange(BANDS, dtype=_U)).astype(np.int64)


def _lower_pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(pc.utf8_lower(batch.column(1)))
    for low, high in pieces(np.diff(offsets), _PIECE_BYTES):
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in _lower_pieces(batch):
            hashes, rows = shingles(data, offsets)
            keys = band_keys(signatures(hashes, rows, high - low))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            some = np.bincount(rows, minlength=high - low) > 0
            lists = pc.if_else(pa.array(some), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), lists], ["node", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in _lower_pieces(batch):
            hashes, rows = shingles(data, offsets)
            short = (hashes >> _U(32)).astype(np.uint32)
            ends = np.searchsorted(rows, np.arange(high - low + 1))
            sets = [np.unique(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(sets, pa.binary())], ["node", "set"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            similar.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.bool_())], ["a", "b", "similar"])


def text_node(text: Column) -> Column:
    """Identity of a text: the digest of its bytes. NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _overlaps(sets: list[np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number of shingles that each of ``rows`` shares with each of ``others``."""
    values = np.concatenate(sets)
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one text alone is in no overlap
    of, column = of[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    out = np.zeros((len(rows), len(others)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        begin, end = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[of[begin:end], column[begin:end] - low] = 1
        out += has[rows] @ has[others].T
    return out


def block_links(sets: list[np.ndarray], labels: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the classes of a block's texts, after comparing all texts of different classes.

    Texts marked ``second`` meet the unmarked ones only; without any mark, all meet all.
    """
    names, label = np.unique(labels, return_inverse=True)
    small = label != np.bincount(label).argmax()  # texts of the largest class needn't meet each other
    if second.any():
        sides = [(~second & small, second), (~second & ~small, second & small)]
    else:
        sides = [(small, np.ones(len(sets), bool))]
    sizes = np.array([len(x) for x in sets])
    a, b = [], []
    for rows, others in (tuple(map(np.flatnonzero, side)) for side in sides):
        if len(rows) and len(others):
            both = _overlaps(sets, rows, others)
            similar = both >= SIMILARITY * (sizes[rows][:, None] + sizes[others] - both)
            x, y = np.nonzero(similar & (label[rows][:, None] != label[others]))
            a.append(label[rows[x]])
            b.append(label[others[y]])
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (a, b))
    least, before = np.arange(len(names)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    joined = np.flatnonzero(least != np.arange(len(names)))
    return names[joined], names[least[joined]]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within blocks, whose rows (key, first, last, part, label, set) follow each other."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        labels = np.array([r[4] for r in rows], object)
        found = block_links([np.frombuffer(r[5], np.uint32) for r in rows], labels, np.array([r[3] != r[1] for r in rows]))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in found], ["a", "b"])

    block: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if block and row[:3] != block[0][:3]:
                yield links(block)
                block = []
            block.append(row)
    if block:
        yield links(block)


def _blocks(members: DataFrame) -> DataFrame:
    """Members of each bucket in blocks, so that any two texts of a bucket are together in one.

    A bucket is dealt to parts of about BLOCK texts, and each two parts meet in a block. Of buckets
    with the same texts one is enough.
    """
    same = F.struct(F.count("*").alias("texts"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
    different = members.groupBy("key").agg(same.alias("same")).groupBy("same").agg(F.min("key").alias("key"))
    parts = different.select("key", F.ceil(F.col("same.texts") / BLOCK).cast("int").alias("parts"))
    dealt = members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("key", "node"), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("key", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("last"), "part", "label", "node")


def classes(texts: DataFrame) -> DataFrame:
    """Label of every text that has a near duplicate, given (node, text) without repeats.

    In every band's bucket, texts are first compared with its leader: the text that shares the
    most buckets with others, as the original of many edited copies does. That joins large
    groups at a cost in proportion to their size. Where a bucket's texts are still in
    several classes, all texts of different classes are compared.
    """
    signed = texts.mapInArrow(_sign, "node binary, bands array<bigint>")
    keyed = written(signed.select("node", F.explode("bands").alias("key")), "near-duplicates")
    shared = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    members = written(keyed.join(shared, "key"), "near-duplicates")
    central = members.groupBy("node").agg(F.sum("texts").alias("met"))
    wanted = texts.join(central, "node", "left_semi")
    sets = written(wanted.mapInArrow(_shingle_sets, "node binary, set binary"), "near-duplicates")
    leaders = members.join(central, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("first"))
    leaders = written(leaders.select("key", F.col("first.node").alias("leader")), "near-duplicates")
    pairs = members.join(leaders, "key").where("node != leader").select("node", "leader").distinct()
    leader_sets = sets.select(F.col("node").alias("leader"), F.col("set").alias("leader_set"))
    pairs = pairs.join(sets, "node").join(leader_sets, "leader").select("node", "leader", "set", "leader_set")
    judged = pairs.mapInArrow(_compare, "a binary, b binary, similar boolean")
    led = connected(judged.where("similar").select("a", "b"))

    waiting = members.where("texts > 2").join(leaders.select("key", F.col("leader").alias("node")), ["key", "node"], "left_anti")
    waiting = waiting.join(led, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    apart = waiting.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    blocks = _blocks(written(waiting.join(apart, "key", "left_semi"), "near-duplicates")).join(sets, "node")
    order = ["key", "first", "last"]
    together = blocks.select(*order, "part", "label", "set").repartition(*order).sortWithinPartitions(*order)
    settled = together.mapInArrow(_settle, "a binary, b binary")
    return connected(settled.unionByName(led.select(F.col("node").alias("a"), F.col("label").alias("b"))))


def _one_row_per_text(docs: DataFrame) -> DataFrame:
    """For each different text its node and, as a struct, the row with the least doc_id."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.groupBy(text_node(F.col("text")).alias("node")).agg(F.min_by(row, F.struct("doc_id")).alias("row"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id and ``class_id``, the least doc_id of its class.

    Texts are in one class when a chain of links of similarity 0.8 or more (Jaccard, over
    distinct runs of five lower-cased words) connects them. Equal texts always are, the
    empty ones (and NULL) among them; a text without any copy has a class of its own.
    """
    rows = docs.select("doc_id", text_node(F.col("text")).alias("node"))
    texts = _one_row_per_text(docs.select("doc_id", "text")).select("node", "row.*")
    texts = written(texts, "near-duplicates")
    labels = written(classes(texts.select("node", "text")), "near-duplicates")
    labelled = texts.select("node", "doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.join(labels.select("label").distinct(), "label", "left_semi").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    class_of = labelled.join(least, "label", "left").select("node", F.coalesce("class_id", "doc_id").alias("class_id"))
    return rows.join(class_of, "node", "left").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the row with the least doc_id, all columns kept."""
    ones = written(_one_row_per_text(docs), "near-duplicates")
    labels = written(classes(ones.select("node", "row.text")), "near-duplicates")
    in_class = ones.select("node", "row.doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    winners = in_class.groupBy("label").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    return ones.join(winners.select("first.node"), "node", "left_semi").select("row.*")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_source(spark, base_dir, "documents"))


ship_by_value(__name__)
