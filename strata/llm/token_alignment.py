"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers cut the same bytes. Tokens that overlap, directly or through
others, form a group, and every pair of tokens in a group is linked. How many
documents hold a pair tells which token of one vocabulary stands for a token of
the other.

Groups are found by pointer jumping: every token points to the token of the other
tokenizer that reaches farthest to the right of those it overlaps, and pointers are
followed at doubling distances until each token has its group's last one.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.llm.text_arrays import pieces
from strata.sinks.publish import written
from strata.sources.tables import read_source

#: Bytes of text that one block of documents holds (a longer document is a block of its own).
BLOCK_BYTES = 2 << 20
#: Blocks, of some megabytes each, that a task writes or reads at once.
BLOCKS_AT_ONCE = 4
#: A task forgets the words it has aligned beyond this many, to bound its memory.
MOST_KNOWN = 400_000
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
_A_BITS = 32


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokenizer(content: bytes):
    """An encoder of strings that start with a space, and the bytes of every id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(content.decode())
    own.no_truncation()
    own.no_padding()
    own.encode_special_tokens = True
    letters = _byte_level_alphabet()
    entries = {i: bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode() for token, i in own.get_vocab().items()}
    return lambda texts: [x.ids for x in own.encode_batch_fast(texts, add_special_tokens=False)], entries


def piece_tokenizer(content: bytes):
    """The same for a tokenizer that adds the leading space itself."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    entries = {i: bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)}
    return lambda texts: own.encode([x[1:] for x in texts], num_threads=1), entries


def splits_at_spaces(a: bytes, b: bytes) -> bool:
    """Whether both tokenizers always cut before a single space between two visible characters.

    True for byte-level pair encoding with its usual split pattern, and for pieces that
    hold a space at their start only. Texts may then be aligned word by word.
    """
    definition = json.loads(a)
    split = definition.get("pre_tokenizer") or {}
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return usual and not definition.get("normalizer") and not any(b" " in x.lstrip(b" ") for x in piece_tokenizer(b)[1].values())


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the number of its group's last token of B.

    Ends are byte offsets of tokens that cover the same bytes without gaps.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the B token that holds the last byte of each A token
    over_b = np.searchsorted(ends_a, ends_b)
    farther = ends_a[over_b] > ends_b
    jump = np.concatenate([n + over_a, np.where(farther, over_b, n + np.arange(len(ends_b)))])
    while not np.array_equal(further := jump[jump], jump):
        jump = further
    return jump - n


class Words:
    """Alignments of words seen so far, as columns indexed by a word's number."""

    def __init__(self, a: bytes, b: bytes):
        self.encoders = []
        for encode, entries in (byte_level_tokenizer(a), piece_tokenizer(b)):
            lengths = np.zeros(max(entries) + 1, np.int64)
            lengths[[*entries]] = [*map(len, entries.values())]
            self.encoders.append((encode, entries, lengths))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A, of B, groups, links
        self.pairs = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words; one whose tokens don't give its bytes back has groups None."""
        if not words:
            return
        whole = [w.encode() for w in words]
        size, fine, flat, word, ends = np.array([*map(len, whole)]), np.ones(len(words), bool), [], [], []
        for encode, entries, lengths in self.encoders:
            ids = encode(words)
            flat.append(np.fromiter(itertools.chain.from_iterable(ids), np.int64))
            word.append(np.repeat(np.arange(len(words)), [*map(len, ids)]))
            same = np.bincount(word[-1], lengths[flat[-1]], len(words)) == size
            if not same.all() or b"".join(map(entries.__getitem__, flat[-1].tolist())) != b"".join(whole):
                same = [b"".join(map(entries.__getitem__, x)) == w for x, w in zip(ids, whole)]
            fine &= same
        for k, (_, _, lengths) in enumerate(self.encoders):
            flat[k], word[k] = flat[k][fine[word[k]]], word[k][fine[word[k]]]
            ends.append(np.cumsum(lengths[flat[k]]))
        n_a, n_b = len(flat[0]), len(flat[1])
        last = last_of_group(*ends) if n_a else np.zeros(0, np.int64)
        label_a, label_b = last[:n_a], last[n_a:]
        closing, first_b = np.unique(label_b, return_index=True)
        group = np.searchsorted(closing, label_a)
        size_b = np.diff(np.append(first_b, n_b))
        times = size_b[group]
        links = (np.repeat(flat[0], times) << _A_BITS) | flat[1][_runs(first_b[group], times)]
        counted = [word[0], word[1], word[1][first_b], np.repeat(word[0], times)]
        sizes = np.stack([np.bincount(x, minlength=len(words)) for x in counted], axis=1)

        first_a = np.searchsorted(group, np.arange(len(closing) + 1))
        a, b = ([str(t) for t in x.tolist()] for x in flat)
        edges_b = np.append(first_b, n_b).tolist()
        named = [",".join(a[i:j]) + "|" + ",".join(b[k:m]) for i, j, k, m in zip(first_a, first_a[1:], edges_b, edges_b[1:])]
        at = np.append(0, np.cumsum(sizes[:, 2])).tolist()
        for i, w in enumerate(words):
            self.number[w] = len(self.groups)
            self.groups.append(";".join(named[at[i] : at[i + 1]]) if fine[i] else None)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs = np.concatenate([self.pairs, links])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes[:, 3]))


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes first[i] up to first[i] + sizes[i] for all i, one after another."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


_BLOCK = (
    "block bigint, doc_id array<{kind}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, n_pairs array<bigint>, pair array<int>, times array<int>, pairs array<bigint>, held array<bigint>"
)


def _aligned_block(known: Words, texts: list[str | None], by_word: bool) -> list:
    """Columns of one block: sizes and digests of its documents, and which pairs of tokens each one links how often."""
    split = [(_WORD_STARTS.split(" " + t) if by_word else [" " + t]) if t else [] for t in texts]
    if len(known.groups) > MOST_KNOWN:
        known.clear()
    known.learn(list({w for x in split for w in x}.difference(known.number)))
    numbers = [[*map(known.number.__getitem__, x)] for x in split]
    named = [[*map(known.groups.__getitem__, x)] for x in numbers]
    for i, x in enumerate(named):
        if None in x:
            numbers[i] = []
    digests = [hashlib.sha256(";".join(x).encode()).hexdigest() if k else "" for x, k in zip(named, numbers)]
    doc = np.repeat(np.arange(len(texts)), [len(x) for x in numbers])
    flat = np.array([k for x in numbers for k in x], np.int64)
    sizes = [np.bincount(doc, known.sizes[flat, i], len(texts)).astype(np.int64) for i in range(4)]

    most = len(known.groups) + 1
    each, times = np.unique(doc * most + flat, return_counts=True)
    doc, flat = each // most, each % most
    n = known.first[flat + 1] - known.first[flat]
    pairs, pair = np.unique(known.pairs[_runs(known.first[flat], n)], return_inverse=True)
    linked = np.repeat(doc, n) * (len(pairs) + 1) + pair
    order = np.argsort(linked, kind="stable")
    starts = np.flatnonzero(np.diff(linked[order], prepend=-1))
    times = np.add.reduceat(np.repeat(times, n)[order], starts) if len(starts) else times[:0]
    linked = linked[order][starts]
    doc, pair = linked // (len(pairs) + 1), linked % (len(pairs) + 1)
    return [*sizes, digests, np.bincount(doc, minlength=len(texts)), pair, times, pairs, np.bincount(pair, minlength=len(pairs))]


def _align(a: bytes, b: bytes, by_word: bool, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = Words(a, b), TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high in pieces(batch.column(2).to_numpy(), block_bytes):
                found = _aligned_block(known, batch.column(1)[low:high].to_pylist(), by_word)
                kinds = [pa.int64()] * 4 + [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                ids = pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), batch.column(0)[low:high])
                lists = [_lists(x, np.array([len(x)]), k) for x, k in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), ids, *lists], re.findall(r"(\w+) (?:array|bigint)", _BLOCK))
                block += 1

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents again, with the corpus-wide counts of the pairs they link."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].values for name in batch.schema.names if name not in ("block", "counts")}
            array = lambda name: row[name].to_numpy(zero_copy_only=False)
            counts = batch.column("counts")[i].values
            total, best = np.zeros((2, 0), np.int64)
            if counts is not None and len(counts):
                order = np.argsort(counts.field("pair").to_numpy())
                total = counts.field("total").to_numpy()[order]
                best = counts.field("best").to_numpy(zero_copy_only=False)[order].astype(np.int64)
            doc, pair, times = np.repeat(np.arange(len(row["doc_id"])), array("n_pairs")), array("pair"), array("times").astype(np.int64)
            add = lambda x: _sums(doc, x, len(row["doc_id"]))
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
            columns = [row[n] for n in names] + [pa.array(add(best[pair] * times)), pa.array(add(total[pair] * times)), row["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_best", "count_sum", "groups_sha256"])


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of integers for each of n sorted groups."""
    total = np.append(0, np.cumsum(values))
    return total[np.searchsorted(of, np.arange(n), side="right")] - total[np.searchsorted(of, np.arange(n))]


def aligned_blocks(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of documents, each with its documents' alignments and the pairs of tokens they link, written once."""
    a, b = (open(f, "rb").read() for f in (tokenizer_a, tokenizer_b))
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    run = _align(a, b, splits_at_spaces(a, b), block_bytes)
    return written(rows.mapInArrow(run, _BLOCK.format(kind=dict(docs.dtypes)["doc_id"])), "alignment", BLOCKS_AT_ONCE)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many documents link each pair of tokens: a_id, b_id, n_docs, and whether no other partner of a_id has more."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("x.*")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("n_docs"))
    a_id = F.shiftright("pair", _A_BITS)
    counts = written(counts.select(a_id.alias("a_id"), F.col("pair").bitwiseAND((1 << _A_BITS) - 1).alias("b_id"), "pair", "n_docs"), "alignment")
    most = counts.groupBy("a_id").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a_id").withColumn("best", F.col("n_docs") == F.col("most")).drop("most")


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: tokens of both tokenizers, groups, links and how common the links are in the corpus.

    A text is read as a space followed by the text. NULL and empty texts, and texts that one
    tokenizer does not give back byte for byte, have no tokens: their figures are 0 and the digest is ''.
    Every row counts as a document, repeated rows too.
    """
    blocks = aligned_blocks(docs, tokenizer_a, tokenizer_b, block_bytes)
    counts = pair_counts(blocks).select("pair", F.col("n_docs").alias("total"), "best")
    wanted = blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
    of_block = wanted.groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("counts"))
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return blocks.drop("pairs", "held").join(of_block, "block", "left").mapInArrow(_summed, schema)


def alignment_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of byte_bpe_50k.json (A) and piece_bpe_32k.model (B) over all documents.

    The tokenizers lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_source(spark, base_dir, "documents"), *files)


ship_by_value(__name__)
