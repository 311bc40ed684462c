"""Exact duplicates of whole texts, found through an extendible-hash index on shared storage.

A text's key is a 64-bit hash. The directory maps the leading bits of keys to buckets;
it starts with one bucket and doubles while a bucket holds more bytes of text than
its capacity, so buckets stay even whatever the texts. Each task owns a
run of buckets, that is a range of keys. It chains the different texts of a key,
comparing them byte by byte, and writes one entry for each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.sinks.publish import written
from strata.sources.tables import read_source

#: Bytes of different texts that a bucket holds before it splits.
CAPACITY = 1 << 20
#: Bits of a key that the directory can tell apart; it has 65,536 cells at most.
MOST_BITS = 16
#: A text with more than this share of all rows is looked up without a shuffle; there are fewer than 1000 such texts.
HOT_SHARE = 1000

_ENTRY = "bucket int, key bigint, text_sha256 string, keep_id bigint, group_size bigint"


def directory(load: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every cell, for the bytes under each of the finest cells.

    A bucket is named by the first of the finest cells it covers. Each turn doubles the
    directory and splits the buckets that are still too full.
    """
    cells, full = np.zeros(1, np.int64), np.ones(1, bool)
    while len(cells) < len(load):
        full &= load.reshape(len(cells), -1).sum(axis=1) > capacity
        if not full.any():
            break
        cells, full = np.repeat(cells, 2), np.repeat(full, 2)
        upper = np.flatnonzero(full)[1::2]
        cells[upper] = upper * (len(load) // len(cells))
    return cells


def _owners(cells: np.ndarray, load: np.ndarray, tasks: int) -> np.ndarray:
    """The task that owns each cell's bucket: runs of buckets with about the same bytes."""
    before = np.concatenate([[0], np.cumsum(load)])[cells]
    return np.minimum(before * tasks // max(1, int(load.sum())), tasks - 1).astype(np.int32)


def _routed(cells: np.ndarray, owners: np.ndarray):
    """Copies within a batch become one row, which goes to the owner of its key."""
    shift = np.uint64(64 - (len(cells).bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("doc_id", "max"), ([], "count_all")])
            keys = one["key"].to_numpy().view(np.uint64)
            cell = (keys >> shift).astype(np.int64) if len(cells) > 1 else np.zeros(len(keys), np.int64)
            columns = [owners[cell], cells[cell].astype(np.int32), one["key"], one["text"], one["doc_id_max"], one["count_all"]]
            yield from pa.table(columns, ["owner", "bucket", "key", "text", "keep_id", "group_size"]).to_batches()

    return run


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the keys in turn; the different texts of one key form a chain."""
    place: tuple | None = None
    chain: list[list] = []
    done: list[tuple] = []

    def entries() -> pa.RecordBatch:
        columns = zip(*done) if done else ([],) * 5
        kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        done.clear()
        return pa.RecordBatch.from_arrays(arrays, ["bucket", "key", "text_sha256", "keep_id", "group_size"])

    def close() -> None:
        done.extend((*place, hashlib.sha256(text).hexdigest(), keep, n) for text, keep, n in chain)

    for batch in batches:
        buckets, keys, texts, keeps, sizes = (batch.column(i) for i in range(1, 6))
        for bucket, key, text, keep, n in zip(
            buckets.to_pylist(), keys.to_pylist(), texts.cast(pa.binary()).to_pylist(), keeps.to_pylist(), sizes.to_pylist()
        ):
            if (bucket, key) != place:
                close()
                place, chain = (bucket, key), []
            known = next((x for x in chain if x[0] == text), None)
            if known is None:
                chain.append([text, keep, n])
            else:
                known[1] = keep if known[1] is None or keep is not None and keep > known[1] else known[1]
                known[2] += n
        yield entries()
    close()
    yield entries()


def build_index(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, capacity: int = CAPACITY) -> DataFrame:
    """One entry for each different text: its bucket, key, digest, largest doc_id and number of rows.

    ``key`` may be any 64-bit function of the text: texts that collide cost time, not correctness.
    The index lies under the session's checkpoint folder, one file for each owner, sorted by bucket and key.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), key(text).alias("key"))
    sizes = keyed.groupBy("key").agg(F.max(F.octet_length("text")).alias("size"))
    cell = F.shiftrightunsigned("key", 64 - MOST_BITS).cast("int")
    load = np.zeros(1 << MOST_BITS, np.int64)
    for at, size in sizes.groupBy(cell.alias("cell")).agg(F.sum("size")).collect():
        load[at] = size
    cells = directory(load, capacity)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = keyed.mapInArrow(
        _routed(cells, _owners(cells, load, tasks)), "owner int, bucket int, key bigint, text string, keep_id bigint, group_size bigint"
    )
    owned = routed.repartitionById(tasks, "owner").sortWithinPartitions("bucket", "key")
    return written(owned.mapInArrow(_chained, _ENTRY), "exact-index")


def exact_copies(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, capacity: int = CAPACITY) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are; NULL counts as the empty text. The largest
    doc_id of a group stays (a NULL id only stays when the whole group has none). Rows that share both
    text and doc_id are the same document: all of them are kept or none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", key(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "exact-index")
    entries = build_index(docs, key, capacity).drop("bucket")
    on, total = ["key", "text_sha256"], rows.count()
    hot = F.broadcast(entries.where(F.col("group_size") * HOT_SHARE > total))
    others = entries.where(F.col("group_size") * HOT_SHARE <= total)
    found = rows.join(hot, on).unionByName(rows.join(hot.select(*on), on, "left_anti").join(others, on))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, one for each different text, with all their columns."""
    kept = build_index(docs).select(F.col("keep_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_digest"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def exact_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_copies(read_source(spark, base_dir, "documents"))


ship_by_value(__name__)
