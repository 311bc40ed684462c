import random
from collections import Counter

from strata.llm.host_quality import MEASURES, judge_documents, measure
from tests.llm.rows import documents, odd_rows, words


def repeated(parts):
    often = Counter(zip(parts, parts[1:], parts[2:]))
    return len({i + k for i in range(len(parts) - 2) if often[tuple(parts[i : i + 3])] > 1 for k in range(3)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for n in range(60):
        text = words(rng, n, 3)
        assert measure(text)[4] == repeated(text.split())
    assert measure("a #b\n\n a\x85c \na #b\n") == (5, 9, 2, 1, 0)


def test_a_host_of_failures_loses_the_rest(spark):
    rng = random.Random(7)
    good = [(i, words(rng, 100), "good") for i in range(200)]
    bad = [(1000 + i, words(rng, 100 if i == 0 else 5), "bad") for i in range(200)]
    few = [(2000, words(rng, 5), "few"), (2001, words(rng, 100), "few")]
    kept = {r.doc_id for r in judge_documents(documents(spark, good + bad + few)).collect() if r.kept}
    assert kept == {*range(200), 2001}


def test_odd_rows(spark):
    out = judge_documents(documents(spark, odd_rows())).collect()
    assert len(out) == len(odd_rows()) and all(r[m] is not None for r in out for m in [*MEASURES, "kept"])
    assert {r.doc_id: r.n_words for r in out}[1] == 0
    assert judge_documents(documents(spark, [])).collect() == []
