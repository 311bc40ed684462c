import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm.toxicity import Positions, count_grams, fit, without_toxic
from tests.llm.rows import documents, odd_rows, words

#: Made-up insults of an invented language.
RUDE = ["grobnak", "zwurfel", "snarkoth", "blurgash"]


def labelled(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(300):
        text, toxic = words(rng, 40, 200).split(), int(i % 4 == 0)
        if toxic:
            for _ in range(6):
                text[rng.randrange(40)] = rng.choice(RUDE)
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return rows, spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_accuracy_on_documents_held_out(spark):
    rows, labels = labelled(spark)
    docs = documents(spark, rows).drop("score")
    scores = fit(docs, labels, F.col("doc_id") % 3 != 1).score(docs).collect()
    held_out = [(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scores if r.doc_id % 3 == 1]
    assert len(scores) == 300 and sum(held_out) / len(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in scores)


def test_every_different_n_gram_is_counted_by_itself(spark):
    rng = random.Random(9)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 5000)]
    texts = [" ".join("".join(rng.choices(letters, k=6)) for _ in range(1500)) for _ in range(40)]
    expected = Counter(w[max(i - 5, 0) : i + 1] for t in texts for w in (x + " " for x in t.split()) for i in range(7))
    rows = spark.createDataFrame([(t, i % 2, 0) for i, t in enumerate(texts)], "text string, toxic int, half int")
    got = count_grams(rows).selectExpr("ordinary_0 + toxic_0 as n").collect()
    assert len(expected) > 300_000 and Counter(r.n for r in got) == Counter(expected.values())


def test_positions_of_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 3000, dtype=np.uint64)) << np.uint64(3)
    wanted = np.arange(1 << 15, dtype=np.uint64)
    expected = {int(k): i for i, k in enumerate(keys)}
    assert Positions(keys).of(wanted).tolist() == [expected.get(int(w), -1) for w in wanted]
    assert Positions(keys[:0]).of(wanted[:2]).tolist() == [-1, -1]


def test_odd_rows_and_missing_labels(spark):
    rows, labels = labelled(spark)
    docs = documents(spark, rows + [(1000 + (r[0] or 0), *r[1:]) for r in odd_rows()])
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1001, 1002, 1003} <= set(ids) and ids.count(1004) == 2
    assert without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert without_toxic(documents(spark, []), labels).collect() == []
