import random

import numpy as np

from strata.llm import near_duplicates
from strata.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from tests.llm.rows import documents, odd_rows, words


def shingle_set(text):
    parts = text.split()
    return {tuple(parts[i : i + 5]) for i in range(max(len(parts) - 4, 1))}


def classes_by_brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {k: low if v == high else v for k, v in of.items()}
    return of


def variants(rng):
    rows = []
    for _ in range(12):
        text = words(rng, rng.randrange(60, 200)).split()
        for _ in range(rng.randrange(1, 8)):
            rows.append((len(rows), " ".join(text)))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = "changed"
    return rows


def test_classes_equal_brute_force(spark):
    rows = variants(random.Random(8))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, rows)).collect()}
    expected = classes_by_brute_force(rows)
    assert got == expected
    kept = keep_one_of_each(documents(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert kept.columns == documents(spark, rows).columns


def test_copies_linked_only_by_their_original(spark):
    """Each copy has 18 changed words of its own: 0.83 similar to the original, 0.71 to other copies."""
    rng = random.Random(4)
    original = words(rng, 1000, 100_000).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 3001):
        copy = list(original)
        for k in range(18):
            copy[k * 55 + rng.randrange(50)] = f"own{i}x{k}"
        rows.append((i, " ".join(copy)))
    got = near_duplicate_classes(documents(spark, rows)).collect()
    assert len(got) == 3001 and {r.class_id for r in got} == {0}


def test_blocks_find_every_link(monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 32, 100, dtype=np.uint32)
    sets = [np.unique(np.concatenate([base[rng.random(100) < 0.93], rng.integers(0, 1 << 32, 4, dtype=np.uint32)])) for _ in range(60)]
    monkeypatch.setattr(near_duplicates, "_COLUMNS", 16)
    labels = np.array([bytes([i]) for i in range(60)], object)
    for second in (np.zeros(60, bool), np.arange(60) % 3 == 0):
        links = {(labels[i], labels[j]) for i in range(60) for j in range(60) if (second[i] != second[j] or not second.any()) and len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))}
        of = {x: x for x in labels}
        for a, b in links:
            low, high = sorted((of[a], of[b]))
            of = {k: low if v == high else v for k, v in of.items()}
        a, b = near_duplicates.block_links(sets, labels, second)
        assert {k: v for k, v in of.items() if k != v} == dict(zip(a, b))


def test_odd_rows(spark):
    out = near_duplicate_classes(documents(spark, odd_rows())).collect()
    assert len(out) == len(odd_rows())
    of = {r.doc_id: r.class_id for r in out}
    assert of[1] == of[2] == 1 and of[6] == 6
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    assert keep_one_of_each(documents(spark, [])).collect() == []
