import numpy as np
from pyspark.sql import functions as F

from strata.llm import hard_negatives as module
from strata.llm.hard_negatives import Tree, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, leaf string"


def by_brute_force(rows, every, window=(80, 100)):
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows}
    out = []
    for a, (x, own) in whole.items():
        if a % every:
            continue
        score = {i: int(x @ y) for i, (y, _) in whole.items()}
        first = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in first if whole[i][1] == own and i != a][:5]:
            fits = [i for i in first if whole[i][1] != own and window[0] * score[p] <= window[1] * score[i] <= window[1] * score[p]]
            out += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:5], 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [*map(float, v)], label, None, "x") for i, v, label in rows], SCHEMA)


def corpus(n=1500, width=6):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(7, width))
    rows = [(i, (centres[i % 7] + 0.3 * rng.normal(size=width)).astype(np.float32), int(rng.integers(3))) for i in range(n)]
    return rows + [(n + i, np.round(rows[0][1], 1), i % 3) for i in range(300)]  # many copies of one vector


def test_negatives_equal_brute_force(spark, monkeypatch):
    rows = corpus()
    expected = by_brute_force(rows, 50)
    out = hard_negatives(vectors(spark, rows).repartition(3), F.col("vec_id") % 50 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, out.collect())) == expected
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(module, "SAMPLE", 150)
    out = hard_negatives(vectors(spark, rows), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, out.collect())) == expected


def test_tree_skips_subtrees_and_loses_nothing():
    x = np.floor(np.random.default_rng(5).normal(size=(3000, 3)) * 256)
    tree = Tree(x[:1000])
    leaf = tree.place(x)
    far = np.sqrt(((x[:50, None] - x) ** 2).sum(2))
    inner, outer = np.full(50, 60.0), np.full(50, 90.0)
    seen = {(int(i), found) for found, rows in tree.meeting(x[:50], inner, outer) for i in rows}
    needed = {(int(i), int(leaf[j])) for i, j in zip(*np.nonzero((far >= 60) & (far <= 90)))}
    assert needed <= seen
    assert len(seen) < 0.5 * 50 * tree.leaves


def test_odd_rows(spark):
    nan = float("nan")
    odd = [(0, [1, 0], 1), (1, [1, 0], 1), (2, [0.9, 0], 2), (3, [1, nan], 2), (4, None, 2), (5, [1, 0], None), (6, [0.95], 2), (7, [], 2), (7, [], 2)]
    out = hard_negatives(vectors(spark, odd), F.col("vec_id") == 0)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(0, 1, 1, 6, 65536, 62208), (0, 1, 2, 2, 65536, 58880)]
    assert hard_negatives(vectors(spark, []), F.col("vec_id") == 0).collect() == []
