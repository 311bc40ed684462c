"""A training mix with a fixed share of words for each source.

The documents of a source are packed one after another into blocks of a fixed
number of words. A source's target gives the number of slots it fills; its slots
run through pseudorandom permutations of its blocks, so every block is used
equally often, and each slot draws an output shard. A shard's source counts are
thus a multinomial draw whose totals are exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.llm.text_arrays import mix
from strata.sinks.publish import written
from strata.sources.tables import read_source

BLOCK_WORDS = 64
SHARD_BLOCKS = 8192
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and the most that a source may repeat.
MIX_SHARE, MOST_REPEATS = 1.5, 2
WORD = r"[^\x20\x09-\x0D]+"
_U = np.uint64
_STREAM = ["src", "stream"]


def permuted(at: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Image of each index under a pseudorandom permutation of range(size) that the seed names.

    A four-round Feistel network permutes the next power of four; indexes that leave the range walk on.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(_U)
    low = (_U(1) << half) - _U(1)
    out, todo = at.astype(_U), np.ones(len(at), bool)
    while todo.any():
        x, h, m, s = out[todo], half[todo], low[todo], seed[todo].astype(_U)
        left, right = x >> h, x & m
        for k in range(4):
            left, right = right, left ^ (mix(right + mix(s + _U(k))) & m)
        out[todo] = (left << h) | right
        todo = out >= size.astype(_U)
    return out.astype(np.int64)


def _slot_indexes(n_shards: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, slot, blocks, name = (batch.column(i) for i in range(4))
            slot, blocks, name = slot.to_numpy(), blocks.to_numpy(), name.to_numpy().astype(_U)
            turn = (slot // blocks).astype(_U)
            index = permuted(slot % blocks, blocks, mix(name + turn + _U(seed)))
            draw = mix(mix(name + _U(seed + 1)) + slot.astype(_U))
            shard = (draw % _U(n_shards)).astype(np.int64)
            place = mix(draw).astype(np.int64)
            arrays = [src, pa.array(index), pa.array(shard), pa.array(place)]
            yield pa.RecordBatch.from_arrays(arrays, ["src", "index", "shard", "place"])

    return run


def with_targets(sources: DataFrame, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    The mix's words are shared by weight; a target stops at ``most`` times its
    source's size and the excess is shared again among the others. Only sums reach the driver.
    """
    parts = written(sources.repartitionByRange("source").withColumn("part", F.spark_partition_id()), "mixing")
    first = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.where("source is not null").groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(first), F.lit(0)))
    in_part = F.row_number().over(Window.partitionBy("part", F.isnull("source")).orderBy("source")) - 1
    named = parts.where("source is not null").count()
    rank = F.when(F.isnull("source"), named).otherwise(F.col("before") + F.col("in_part"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int"))
    weighed = written(
        parts.withColumn("in_part", in_part).join(before, "part", "left").select("source", "source_size", weight.alias("weight")), "mixing"
    )
    limit = F.col("source_size") * most
    words = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    unit, full = 0.0, -1
    while True:
        over = limit <= F.col("weight") * unit
        held, open_weight, n = weighed.agg(
            F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))
        ).first()
        if n == full or not open_weight:
            break
        unit, full = (words - (held or 0)) / open_weight, n
    return weighed.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(unit))))


def _packed(docs: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Rows with their size and their place in a stream of their source.

    A source is cut into streams by a hash of the id, so that no source has to be summed in one task.
    """
    src = F.when(F.isnull(source), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    rows = docs.select(F.col(source).cast("string").alias("source"), src.alias("src"), size.alias("size"), F.xxhash64("text").alias("digest"), *columns)
    n = docs.count()
    streams = math.ceil(n / max(1000, math.isqrt(n))) or 1
    rows = rows.withColumn("stream", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(streams)))
    order = Window.partitionBy(*_STREAM).orderBy("doc_id", "digest")
    rows = rows.withColumn("row", F.row_number().over(order)).withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows


def _streams(summary: DataFrame, block_words: int) -> DataFrame:
    """Each stream's first block and its range of slots, with its source's size, blocks and target."""
    summary = written(summary, "mixing")
    targets = with_targets(summary.groupBy("source").agg(F.sum("words").alias("source_size")))
    blocks = F.ceil(F.col("words") / block_words)
    before = Window.partitionBy("src").orderBy("stream").rowsBetween(Window.unboundedPreceding, 0)
    placed = summary.withColumn("stream_blocks", blocks).withColumn("first", F.sum("stream_blocks").over(before) - F.col("stream_blocks"))
    totals = summary.groupBy("source").agg(F.sum(blocks).alias("blocks"))
    totals = totals.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.col("blocks"))).otherwise(0).cast("bigint")
    totals = totals.select(F.col("source").alias("of"), "source_size", "target", "blocks", slots.alias("slots"))
    return written(placed.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source"), "mixing")


def _slots(streams: DataFrame, seed: int) -> DataFrame:
    """Every slot of the mix: the source's block that fills it, its shard and its place there.

    Streams are dealt to all tasks before they unfold, since a few rows make as many slots as there are blocks.
    """
    n_shards = max(1, math.ceil((streams.dropDuplicates(["src"]).agg(F.sum("slots")).first()[0] or 0) / SHARD_BLOCKS))
    share = lambda at: F.floor(F.col("slots").cast("decimal(19,0)") * at.cast("decimal(19,0)") / F.col("blocks")).cast("bigint")
    low, high = share(F.col("first")), share(F.col("first") + F.col("stream_blocks"))
    tasks = int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = streams.where("stream_blocks > 0").where(high > low).repartition(tasks, *_STREAM).select(
        "src", F.explode(F.sequence(low, high - 1)).alias("slot"), "blocks", F.xxhash64("src").alias("name")
    )
    return each.mapInArrow(_slot_indexes(n_shards, seed), "src string, index bigint, shard bigint, place bigint")


def _pieces(rows: DataFrame, streams: DataFrame, block_words: int) -> DataFrame:
    """One row for each block that a document reaches into; a document without words has one row and no block."""
    joined = rows.join(streams, _STREAM)
    start = F.col("end") - F.col("size")
    reached = F.when(F.col("size") > 0, F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words)))
    cut = joined.withColumn("start", start).withColumn("block", F.explode_outer(reached))
    begin = F.greatest("start", F.col("block") * block_words)
    stop = F.least("end", (F.col("block") + 1) * block_words)
    return cut.withColumn("from_word", begin - F.col("start")).withColumn("n", stop - begin).withColumn("index", F.col("first") + F.col("block"))


def taken_words(docs: DataFrame, source: str = "source", block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """One row per input row: doc_id, size, source_size, target and ``taken``, the words the mix takes from it.

    NULL texts have no words, and the NULL source is a source. The result depends on the rows and
    the seed, not on their order or partitions.
    """
    rows = written(_packed(docs, source, ["doc_id"]), "mixing")
    streams = _streams(rows.groupBy("source", *_STREAM).agg(F.sum("size").alias("words")), block_words)
    times = _slots(streams, seed).groupBy("src", "index").agg(F.count("*").alias("times"))
    used = _pieces(rows.drop("source"), streams, block_words).join(times.hint("merge"), ["src", "index"], "left")
    one = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    taken = F.coalesce(F.sum(F.col("n") * F.col("times")), F.lit(0)).cast("bigint")
    return used.groupBy(*_STREAM, "row").agg(*one, taken.alias("taken")).drop(*_STREAM, "row")


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of each packed document, cut in one pass over its words."""
    word = re.compile(WORD)
    for batch in batches:
        src, first, start, doc_id, texts, size = (batch.column(i).to_pylist() for i in range(6))
        block_words = batch.column(6)[0].as_py() if batch.num_rows else 1
        out: tuple[list, ...] = ([], [], [], [], [])
        for s, f, at, d, text in zip(src, first, start, doc_id, texts):
            spans = [m.span() for m in word.finditer(text or "")]
            i = 0
            while i < len(spans):
                block = (at + i) // block_words
                stop = min(len(spans), (block + 1) * block_words - at)
                for column, value in zip(out, (s, f + block, at + i, d, text[spans[i][0] : spans[stop - 1][1]])):
                    column.append(value)
                i = stop
        kinds = [pa.string(), pa.int64(), pa.int64(), batch.schema.field(3).type, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["src", "index", "at", "doc_id", "text"])


def mixed_blocks(docs: DataFrame, source: str = "source", block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mix itself: a row for each slot with shard, place (order within the shard), source, doc_ids and text.

    Documents that meet in a block are joined by an empty line. Texts are shuffled twice, once to
    pack them and once to meet their slots.
    """
    rows = _packed(docs, source, ["doc_id"])
    streams = _streams(rows.groupBy("source", *_STREAM).agg(F.sum("size").alias("words")), block_words)
    with_text = _packed(docs, source, ["doc_id", "text"])
    placed = with_text.where("size > 0").drop("source").join(streams.select(*_STREAM, "first"), _STREAM)
    kind = dict(docs.dtypes)["doc_id"]
    cut = placed.select("src", "first", (F.col("end") - F.col("size")).alias("start"), "doc_id", "text", "size", F.lit(block_words).alias("block_words"))
    pieces = cut.mapInArrow(_blocks_of, f"src string, index bigint, at bigint, doc_id {kind}, text string")
    parts = F.array_sort(F.collect_list(F.struct("at", "doc_id", "text")))
    blocks = pieces.groupBy("src", "index").agg(parts.alias("parts"))
    joined = blocks.join(_slots(streams, seed).hint("merge"), ["src", "index"])
    return joined.select(
        "shard",
        "place",
        F.when(F.col("src") != "", F.substring("src", 2, 1 << 30)).alias("source"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.array_join("parts.text", "\n\n").alias("text"),
    )


def mixing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    return taken_words(read_source(spark, base_dir, "documents"))


ship_by_value(__name__)
