"""Benchmark passages in documents, found by the q-gram lemma and verified by alignment.

A region of n characters that matches a passage with at most e edits shares at
least n + 1 - q - q*e runs of q characters with it, all near one diagonal of the
alignment matrix. Shared runs are counted in overlapping bands of diagonals; only
bands that reach the bound are aligned. Short passages must occur whole and unedited, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import broadcast_by_value, ship_by_value
from strata.llm.text_arrays import SubstringHashes, mix, pieces, text_bytes
from strata.sources.tables import read_source

Q = 10
#: A leak is a region of this many bytes (or the whole passage if that is shorter) with few edits.
REGION = 100
EDIT_SHARE = 0.06
#: Passages with fewer bytes than this are too short to allow edits.
LEAST_PASSAGE = 40
#: Benchmark text is broadcast in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
_PIECE_BYTES = 1 << 21
_FILTER_BITS = 22
_U = np.uint64
_LETTER_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=_U)
_ODD, _ODD_2, _ODD_4 = (_U(pow(0xD6E8FEB86659FD93, k, 1 << 64)) for k in (1, 2, 4))


def _plain_table() -> np.ndarray:
    """ASCII letters in lower case; white space and ASCII punctuation as a space; other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    for i in range(128):
        table[i] = ord(chr(i).lower()) if chr(i).isalnum() else 32
    return table


_PLAIN = _plain_table()


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes that are compared, each text's offsets among them, and where each stood before.

    Case, punctuation and the amount of white space don't matter: every run of
    such characters is one space.
    """
    out = _PLAIN[data]
    kept = np.ones(len(out), bool)
    kept[1:] = (out[1:] != 32) | (out[:-1] != 32)
    kept[offsets[:-1][offsets[:-1] < len(out)]] = True
    at = np.flatnonzero(kept)
    return out[at], np.searchsorted(at, offsets), at


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the q characters from each position on (q = 10, put together from runs of 1, 2, 4 and 8)."""
    if len(text) < Q:
        return np.zeros(0, _U)
    one = _LETTER_VALUES[text]
    two = one[:-1] * _ODD + one[1:]
    four = two[:-2] * _ODD_2 + two[2:]
    eight = four[:-4] * _ODD_4 + four[4:]
    n = len(text) - Q + 1
    return mix(eight[:n] * _ODD + two[8 : 8 + n])


def edit_budget(size: int) -> int:
    return int(size * EDIT_SHARE)


class Passages:
    """Benchmark passages with a sorted index of their q-grams."""

    def __init__(self, ids: list, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        self.text, self.offsets, _ = plain(data, offsets)
        self.ids = ids
        sizes = np.diff(self.offsets)
        regions = np.minimum(sizes, REGION)
        self.region = regions
        self.need = np.maximum(regions + 1 - Q - Q * (regions * EDIT_SHARE).astype(np.int64), 1)
        grams = gram_hashes(self.text)
        at = np.arange(len(grams))
        item = np.searchsorted(self.offsets, at, side="right") - 1
        whole = (at + Q <= self.offsets[item + 1]) & (sizes[item] >= LEAST_PASSAGE)
        order = np.argsort(grams[whole], kind="stable")
        self.grams, self.item, self.at = grams[whole][order], item[whole][order], (at - self.offsets[item])[whole][order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> _U(64 - _FILTER_BITS)] = True
        self.short: dict[bytes, list[int]] = {}
        for k in np.flatnonzero(sizes < LEAST_PASSAGE):
            if words := self.passage(k).tobytes().strip(b" "):
                self.short.setdefault(words, []).append(int(k))
        self.short_hashes: dict[int, np.ndarray] = {}
        for size in {len(x) for x in self.short}:
            same = np.frombuffer(b"".join(x for x in self.short if len(x) == size), np.uint8)
            starts = np.arange(0, len(same), size)
            self.short_hashes[size] = SubstringHashes(same).of(starts, starts + size)

    def passage(self, item: int) -> np.ndarray:
        return self.text[self.offsets[item] : self.offsets[item + 1]]

    def candidates(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(row, item, diagonal) for each band that shares enough q-grams of a passage with a text."""
        grams = gram_hashes(text)
        at = np.flatnonzero(self.maybe[grams >> _U(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[at], side="left")
        many = np.searchsorted(self.grams, grams[at], side="right") - low
        at, low, many = at[many > 0], low[many > 0], many[many > 0]
        which = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum()) if len(at) else low
        at = np.repeat(at, many)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + Q <= offsets[row + 1]
        at, row, item, place = at[inside], row[inside], self.item[which][inside], self.at[which][inside]
        if not len(at):
            return []
        diagonal = at - place + len(self.text)  # never negative
        width = 2 * max(edit_budget(REGION), 1)
        found: dict[tuple[int, int, int], None] = {}
        for shift in (0, width // 2):
            band = (diagonal + shift) // width
            order = np.lexsort((place, band, item))
            b, i, p = band[order], item[order], place[order]
            new_group = np.ones(len(b), bool)
            new_group[1:] = (b[1:] != b[:-1]) | (i[1:] != i[:-1])
            distinct = new_group.copy()
            distinct[1:] |= p[1:] != p[:-1]
            starts = np.flatnonzero(new_group)
            counts = np.add.reduceat(distinct.astype(np.int64), starts)
            for k in starts[counts >= self.need[i[starts]]]:
                found[(int(row[order[k]]), int(i[k]), int(b[k] * width - shift + width // 2 - len(self.text)))] = None
        return list(found)


def short_matches(text: np.ndarray, offsets: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, start, end) wherever a short passage stands between word borders."""
    if not known.short or not len(text):
        return
    hashes = SubstringHashes(text)
    border = np.append(text == 32, True)  # a passage may end before these places
    border[offsets] = True
    begins = text != 32
    begins[1:] &= border[1:-1] | (text[:-1] == 32)
    begins = np.flatnonzero(begins)
    rows = np.searchsorted(offsets, begins, side="right") - 1
    for size, wanted in known.short_hashes.items():
        fits = begins + size <= offsets[rows + 1]
        at, row = begins[fits], rows[fits]
        ends = border[at + size]
        at, row = at[ends], row[ends]
        hit = np.isin(hashes.of(at, at + size), wanted)
        for start, r in zip(at[hit].tolist(), row[hit].tolist()):
            for item in known.short.get(text[start : start + size].tobytes(), ()):
                yield r, item, start, start + size


def align(text: np.ndarray, passage: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Best local alignment near a diagonal: score, start and end in the text.

    A match scores 1 and an edit costs 3. Each row of the matrix is computed at once; runs of
    insertions follow from a running maximum.
    """
    offsets = np.arange(-band, band + 1)
    n = len(offsets)
    slope = 3 * np.arange(n)
    score, start = np.zeros(n, np.int64), np.zeros(n, np.int64)
    best = (0, 0, 0)
    for i, letter in enumerate(passage):
        at = diagonal + i + offsets
        valid = (at >= 0) & (at < len(text))
        same = valid & (text[np.clip(at, 0, len(text) - 1)] == letter)
        ahead = score + np.where(same, 1, -3)
        skipped = np.append(score[1:] - 3, -1)
        take = skipped > ahead
        new = np.where(take, skipped, ahead)
        origin = np.where(take, np.append(start[1:], 0), np.where(score > 0, start, at))
        key = np.maximum.accumulate((new + slope) * n + np.arange(n))
        source = key % n
        new, origin = new[source] + slope[source] - slope, origin[source]
        score = np.where(valid, np.maximum(new, 0), 0)
        start = origin
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (int(score[k]), int(start[k]), int(at[k]) + 1)
    return best


def leaks_in(column: pa.Array, known: Passages) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Start, end and score of the best region for each (row, item) that share a passage."""
    band = 2 * max(edit_budget(REGION), 1)
    data, offsets = text_bytes(column)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for low, high in pieces(np.diff(offsets), _PIECE_BYTES):
        text, ends, origin = plain(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        for row, item, diagonal in known.candidates(text, ends):
            own = text[ends[row] : ends[row + 1]]
            score, start, end = align(own, known.passage(item), diagonal - int(ends[row]), band)
            size = int(known.region[item])
            if score >= size - 4 * edit_budget(size) and score > best.get((low + row, item), (0, 0, 0))[2]:
                first = int(offsets[low + row] - offsets[low])
                begin, last = (int(origin[ends[row] + x]) - first for x in (start, end - 1))
                best[low + row, item] = begin, last + 1, score
        for row, item, start, end in short_matches(text, ends, known):
            first = int(offsets[low + row] - offsets[low])
            best.setdefault((low + row, item), (int(origin[start]) - first, int(origin[end - 1]) + 1 - first, end - start))
    return best


def _report(passages) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted(leaks_in(batch.column(1), passages()).items())
            columns = [batch.column(0).take(pa.array([row for (row, _), _ in found], pa.int64()))]
            columns.append(pa.array([passages().ids[item] for (_, item), _ in found], pa.int64()))
            columns += [pa.array([region[j] for _, region in found], pa.int64()) for j in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "score"])

    return run


def _drop(passages, text: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, _ in leaks_in(batch.column(text), passages())]] = False
            yield batch.filter(pa.array(clean))

    return run


def _passage_blocks(benchmark: DataFrame) -> Iterator:
    """The benchmark as broadcast indexes of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null").dropDuplicates()
    n_blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).orderBy("item_id", "text").collect()
        yield broadcast_by_value(benchmark.sparkSession, Passages([r["item_id"] for r in block], [r["text"] for r in block]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Columns: doc_id, item_id, ``start`` and ``end`` (byte offsets in the text) of the best region,
    and its score (matches less three for each edit). A row of the documents that repeats is reported
    again. NULL or empty texts share nothing; passages under 40 bytes must occur word for word.
    The benchmark is broadcast in blocks of bounded size, each searched in all documents.
    """
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, item_id bigint, start bigint, end bigint, score bigint"
    parts = [rows.mapInArrow(_report(block), schema) for block in _passage_blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns, in one pass for each block."""
    for block in _passage_blocks(benchmark):
        docs = docs.mapInArrow(_drop(block, docs.columns.index("text")), docs.schema)
    return docs


def leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_leaks(read_source(spark, base_dir, "documents"), read_source(spark, base_dir, "benchmark"))


ship_by_value(__name__)
