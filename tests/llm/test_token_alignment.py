import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer
from pyspark.sql import functions as F

from strata.llm import token_alignment
from strata.llm.token_alignment import align_tokens, aligned_blocks, pair_counts
from tests.llm.rows import documents, odd_rows

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text):
    """Groups of (A ids, B ids) between the offsets at which tokens of both end, from whole texts."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = token_alignment._byte_level_alphabet()
    of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    of_b = [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    if not text or any(b"".join(x for _, x in own) != whole for own in (of_a, of_b)):
        return []
    groups, group, at = [], ([], []), [0, 0]
    while of_a or of_b:
        k = 0 if at[0] <= at[1] else 1
        token, piece = (of_a, of_b)[k].pop(0)
        group[k].append(token)
        at[k] += len(piece)
        if at[0] == at[1]:
            groups.append(group)
            group = ([], [])
    return groups


def by_brute_force(rows):
    found = [groups_of(text or "") for _, text, *_ in rows]
    links = [[(a, b) for g in groups for a in g[0] for b in g[1]] for groups in found]
    counts = Counter(pair for x in links for pair in set(x))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for r, groups, own in zip(rows, found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        n = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        best = sum(counts[p] == most[p[0]] for p in own)
        out.append((r[0], *n, len(groups), len(own), best, sum(counts[p] for p in own), digest))
    return sorted(out, key=repr), counts


ODD = [
    "a  b \n c<s> é x ﬁ \t", "a▁b c", "▁", " ", "  leading", "trailing ", "<|endoftext|> in a text", "don't stop", "naïve café déjà vu",
    "日本語の 文章 です", "emoji 😀😃 and no-break", "x\x00y \x1c z", "l1\r\nl2 \x85 l3", "word " * 50, " a 　b", "résumé's ' 12345 67 ...",
]


def corpus():
    rng = random.Random(2)
    sentences = ["The quick brown fox", "unbelievable misunderstandings", "tokenization differs", "Überraschung für alle", "12,345.67 dollars"]
    return [(i, t) for i, t in enumerate(ODD)] + [(100 + i, " ".join(rng.choices(sentences, k=rng.randrange(1, 6)))) for i in range(60)]


def test_alignment_equals_brute_force_on_whole_texts(spark):
    rows = corpus()
    expected, counts = by_brute_force(rows)
    for block_bytes in (200, 1 << 20):
        docs = documents(spark, rows).repartition(3)
        assert sorted(map(tuple, align_tokens(docs, *FILES, block_bytes).collect()), key=repr) == expected
    pairs = pair_counts(aligned_blocks(docs, *FILES)).collect()
    assert {(r.a_id, r.b_id): r.n_docs for r in pairs} == counts


def test_odd_rows(spark):
    rows = [r for r in odd_rows() if r[0] not in (6, 7)]
    out = align_tokens(documents(spark, rows), *FILES).collect()
    assert sorted(map(tuple, out), key=repr) == by_brute_force(rows)[0]
    long = align_tokens(documents(spark, odd_rows()).where(F.col("doc_id") > 5), *FILES, 1000).collect()
    assert all(r.n_a > 0 and r.n_groups > 0 for r in long)
    assert align_tokens(documents(spark, []), *FILES).collect() == []


def test_few_blocks_are_written_and_read_at_once(spark):
    blocks = aligned_blocks(documents(spark, corpus()).coalesce(1), *FILES, 200)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in blocks.inputFiles()]
    sizes = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(sizes) == blocks.count() > 4 * token_alignment.BLOCKS_AT_ONCE
    assert max(sizes) <= token_alignment.BLOCKS_AT_ONCE
