import random
import re
from collections import Counter

import numpy as np

from strata.llm.mixing import BLOCK_WORDS, _slots, mixed_blocks, permuted, taken_words
from tests.llm.rows import documents, odd_rows, words


def corpus():
    rng = random.Random(9)
    return [(i, words(rng, rng.randrange(300)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]


def test_sources_come_near_their_targets(spark):
    rows = corpus()
    out = taken_words(documents(spark, rows)).collect()
    assert len(out) == len(rows)
    source_of, taken, target = {r[0]: r[2] for r in rows}, Counter(), {}
    for r in out:
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 * BLOCK_WORDS for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in out)) < 1
    again = taken_words(documents(spark, rows[::-1]).repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_blocks_hold_the_words_taken(spark):
    docs = documents(spark, corpus())
    blocks = mixed_blocks(docs).collect()
    n_words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", b.text)) for b in blocks)
    assert n_words == sum(r.taken for r in taken_words(docs).collect())


def test_permutation_hits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        image = permuted(np.arange(size), np.full(size, size), np.full(size, 3))
        assert sorted(image) == list(range(size))


def test_odd_rows(spark):
    out = taken_words(documents(spark, odd_rows())).collect()
    assert len(out) == len(odd_rows())
    assert {r.doc_id: r.size for r in out}[1] == 0
    assert taken_words(documents(spark, [])).collect() == []
    assert mixed_blocks(documents(spark, [])).collect() == []


def test_slots_of_a_source_with_billions_of_blocks(spark):
    many = 4_000_000_000
    stream = spark.createDataFrame([("=a", 7, many - 3, 3, many, 2 * many)], "src string, stream bigint, first bigint, stream_blocks bigint, blocks bigint, slots bigint")
    out = _slots(stream, 1)
    assert out.count() == 6
