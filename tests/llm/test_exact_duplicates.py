import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from strata.llm.exact_duplicates import directory, exact_copies, without_copies
from tests.llm.rows import documents, odd_rows, words


def by_brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    out = []
    for r in rows:
        ids = groups[r[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((r[0], keep, len(ids), r[0] == keep, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def corpus():
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(60)) for _ in range(150)]
    texts += [t + " " for t in texts[:20]] + [t.upper() for t in texts[:20]]
    return [(i, rng.choice(texts) if i % 3 else "the common text") for i in range(1200)]


def test_copies_equal_brute_force(spark):
    rows = corpus()
    out = exact_copies(documents(spark, rows).repartition(5), capacity=500)
    assert sorted(map(tuple, out.collect()), key=repr) == by_brute_force(rows)


def test_texts_that_share_a_key_are_told_apart(spark):
    rows = corpus()
    collide = lambda text: F.length(text).cast("bigint")
    assert sorted(map(tuple, exact_copies(documents(spark, rows), key=collide).collect()), key=repr) == by_brute_force(rows)


def test_directory_splits_only_full_buckets():
    load = np.zeros(16, np.int64)
    load[[0, 1, 2, 3, 12]] = [5, 5, 5, 5, 8]
    cells = directory(load, 10)
    assert cells.tolist() == [0, 2, 4, 4, 8, 8, 8, 8]
    assert directory(load, 100).tolist() == [0]
    assert len(directory(np.full(16, 99), 10)) == 16


def test_one_row_stays_for_each_text(spark):
    rows = corpus()
    out = without_copies(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in out) == sorted({r[1] for r in by_brute_force(rows)})
    assert len(out[0]) == 8


def test_odd_rows(spark):
    out = exact_copies(documents(spark, odd_rows())).collect()
    assert sorted(map(tuple, out), key=repr) == by_brute_force(odd_rows())
    assert exact_copies(documents(spark, [])).collect() == []
