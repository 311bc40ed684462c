"""Removal of repeated passages: every byte covered by a 100-byte string that occurs earlier.

Strings are compared by their ranks in two rounds. A rank is the hash of a
string, so equal strings have equal ranks on every machine. The first round
ranks a short string in each neighbourhood (the one with the least hash among those in a
window, so that equal windows pick equal strings). Unique ones drop out. The
next rank reaches over all windows around the short string: where it recurs, all of
them do. Only at the borders of repeated passages are single windows ranked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.llm.text_arrays import SubstringHashes, mix, pieces, text_bytes
from strata.sinks.publish import written
from strata.sources.tables import read_source

LENGTH = 100
SEED = 32
_PIECE_BYTES = 1 << 20
_U = np.uint64
_NAMES = ["rank", "wider", "doc", "at", "reach"]
_SCHEMA = ", ".join(f"{n} bigint" for n in _NAMES)
#: ``at`` holds the start in its low 40 bits and a digest of the text above, which tells repeated ids apart.
_START_BITS = 40


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every run of ``width`` values."""
    least, size = values, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def neighbourhoods(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rank, wider rank, first window and number of further windows of each chosen short string."""
    none = np.zeros(0, _U), np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - SEED + 1)
    marked = (hashes.of(at, at + SEED) & ~_U(0xFFFFFFFF)) | at.astype(_U)
    chosen = (_sliding_least(marked, LENGTH - SEED + 1) & _U(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(chosen))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    whole = starts + LENGTH <= offsets[row + 1]
    starts, chosen = starts[whole], chosen[whole]
    if not len(starts):
        return none
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    seed = chosen[new]
    wider = mix(hashes.of(first, last + LENGTH) + mix(((seed - first) << 20 | (last - first)).astype(_U)))
    return hashes.of(seed, seed + SEED), wider, first, last - first


def _local_repeats(rank: np.ndarray, wider: np.ndarray, doc: np.ndarray, at: np.ndarray, reach: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle. What recurs within the batch is settled here: it gets a rank of its own and reach < 0.

    So a passage of a third of all documents sends a few rows from each batch, not one from each document.
    """
    order = np.lexsort((at, doc, wider))
    rank, wider, doc, at, reach = (x[order] for x in (rank, wider, doc, at, reach))
    again = np.zeros(len(wider), bool)
    again[1:] = (wider[1:] == wider[:-1]) & ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1]))
    spread = mix(doc.astype(_U) + mix(at.astype(_U)))
    rank, wider, reach = np.where(again, spread, rank), np.where(again, _U(0), wider), np.where(again, -1 - reach, reach)
    columns = [rank.view(np.int64), wider.view(np.int64), doc, at, reach]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(batch.column(2))
    for low, high in pieces(np.diff(offsets), _PIECE_BYTES):
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def _rank_neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, digest = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        found = []
        for low, high, data, offsets in _texts(batch):
            rank, wider, first, reach = neighbourhoods(data, offsets)
            row = np.searchsorted(offsets, first, side="right") - 1
            at = (digest[low:high][row] << _START_BITS) | (first - offsets[row])
            found.append((rank, wider, doc[low:high][row], at, reach))
        if found:
            yield _local_repeats(*(np.concatenate(x) for x in zip(*found)))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by rank, wider rank and place; gives those that recur (open = 0) or may do so in part (1).

    Only one row is held from batch to batch: the first of a rank, until another wider rank follows it.
    """
    last: tuple = (None,) * 4
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(5)]
        fresh = np.zeros(batch.num_rows, bool)  # rows that repeat a place (an id and its text) count once
        for column, value in zip(columns[:4], last):
            fresh[1:] |= column[1:] != column[:-1]
            fresh[:1] |= value is None or column[:1] != value
        rank, wider, doc, at, reach = (x[fresh] for x in columns)
        if not len(rank):
            continue
        last_rank, last_wider = last[:2]
        new_rank, new_wider = np.ones(len(rank), bool), np.ones(len(rank), bool)
        new_rank[1:] = rank[1:] != rank[:-1]
        new_rank[0] = last_rank is None or rank[0] != last_rank
        new_wider[1:] = wider[1:] != wider[:-1]
        new_wider[0] = last_wider is None or wider[0] != last_wider
        new_wider |= new_rank
        another = new_wider & ~new_rank
        group = np.cumsum(new_rank)
        mixed = np.bincount(group, another, group[-1] + 1) > 0
        open_rows = another | (new_rank & mixed[group])
        gone = ~new_wider | (reach < 0)
        rows = np.flatnonzero((gone | open_rows) & ~((reach < 0) & open_rows & ~gone))
        out = [doc[rows], at[rows], np.where(reach < 0, -1 - reach, reach)[rows], (~gone[rows]).astype(np.int64)]
        if held is not None and mixed[0]:
            out = [np.append(x, y) for x, y in zip(out, [*held, 1])]
            held = None
        if group[-1] > 0:  # the last rank began in this batch
            k = int(np.flatnonzero(new_rank)[-1])
            held = None if mixed[group[-1]] or reach[k] < 0 else [doc[k], at[k], reach[k]]
        last = rank[-1], wider[-1], doc[-1], at[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["doc", "at", "reach", "open"])


def _settled(ranked: DataFrame) -> DataFrame:
    ordered = ranked.repartition("rank").sortWithinPartitions(*_NAMES[:4])
    return written(ordered.mapInArrow(_settle, "doc bigint, at bigint, reach bigint, open bigint"), "repeated-passages")


def _rank_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single window of the open neighbourhoods; columns: doc, digest, text, list of (start, reach)."""
    for batch in batches:
        found = []
        doc, digest = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        spans = batch.column(3)
        for low, high, data, offsets in _texts(batch):
            own = spans.slice(low, high - low)
            flat, counts = own.flatten(), np.diff(own.offsets.to_numpy())
            row = np.repeat(np.arange(high - low), counts)
            first, many = flat.field("start").to_numpy(), flat.field("reach").to_numpy() + 1
            start = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
            row = np.repeat(row, many)
            begin = offsets[row] + start
            rank = SubstringHashes(data).of(begin, begin + LENGTH)
            found.append((rank, rank, doc[low:high][row], (digest[low:high][row] << _START_BITS) | start, np.zeros(len(rank), np.int64)))
        if found:
            yield _local_repeats(*(np.concatenate(x) for x in zip(*found)))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [])
        spans = batch.column(3)
        for low, high, data, offsets in _texts(batch):
            for i in range(high - low):
                text = data[offsets[i] : offsets[i + 1]]
                found = spans[low + i].values
                if found is None or not len(found):
                    values = len(text), 0, 0, hashlib.sha256(text.tobytes()).hexdigest()
                else:
                    starts, reach = found.field("start").to_numpy(), found.field("reach").to_numpy()
                    depth = np.zeros(len(text) + 1, np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + reach + LENGTH, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    values = len(text), int(gone.sum()), n_spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()
                for column, value in zip(out, values):
                    column.append(value)
        arrays = [pa.array(c, k) for c, k in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(4), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _by_document(found: DataFrame) -> DataFrame:
    """Settled rows gathered per document: as many as its text has neighbourhoods or windows at most."""
    start = F.col("at").bitwiseAND((1 << _START_BITS) - 1)
    spans = F.collect_list(F.struct(start.alias("start"), "reach")).alias("spans")
    return found.groupBy("doc", F.shiftright("at", _START_BITS).alias("digest")).agg(spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes that stay).

    Texts count as UTF-8 bytes, NULL as none; strings never reach over two documents.
    Of equal strings the one with the least doc_id, then the earliest start, stays. Rows that
    repeat an id and its text are one place and don't remove each other; a NULL id comes first.
    """
    text = F.coalesce("text", F.lit(""))
    doc: Column = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    rows = docs.select(doc.alias("doc"), F.pmod(F.xxhash64(text), F.lit(1 << 23)).alias("digest"), text.alias("text"), "doc_id")
    keyed = rows.select("doc", "digest", "text")
    first = _settled(keyed.mapInArrow(_rank_neighbourhoods, _SCHEMA))
    open_texts = keyed.dropDuplicates(["doc", "digest"]).join(_by_document(first.where("open = 1")).hint("merge"), ["doc", "digest"])
    single = _settled(open_texts.select("doc", "digest", "text", "spans").mapInArrow(_rank_windows, _SCHEMA))
    gone = first.where("open = 0").unionByName(single.where("open = 0"))
    judged = rows.join(_by_document(gone).hint("merge"), ["doc", "digest"], "left").select("doc", "digest", "text", "spans", "doc_id")
    kind = dict(rows.dtypes)["doc_id"]
    return judged.mapInArrow(_summaries, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return remove_repeats(read_source(spark, base_dir, "documents"))


ship_by_value(__name__)
