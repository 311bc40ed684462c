"""The chunked ordered scan against a plain sort, with one key holding most rows."""

import random

from strata.operators.scan import previous_value


def test_previous_value_matches_a_sort(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        t = rng.randint(0, 200)
        rows.append((key, t, i, rng.choice([None, 1.0, 2.0, float("nan"), rng.random()]), t // 17))
    df = spark.createDataFrame(rows, "k string, t int, i int, v double, chunk int")
    got = {(r["k"], r["i"]): r["prev"] for r in previous_value(df, ["k"], ["t", "i"], "v", "chunk", "prev").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = None
        for j, r in enumerate(ordered):
            expected[(key, r[2])] = prev if j else None
            prev = r[3]
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert (g is None and v is None) or (g != g and v != v) or g == v, k
