import random

from strata.llm.decontamination import find_leaks, without_leaks
from tests.llm.rows import documents, odd_rows, words


def test_finds_passages_with_few_edits(spark):
    rng = random.Random(6)
    items = [words(rng, 40) for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id bigint, text string")
    rows, planted = [], set()
    for i in range(90):
        text = words(rng, 100)
        if i % 3 == 0:
            passage = items[i // 3]
            if i % 2:
                passage = passage[:60].upper() + "x" + passage[61:120] + passage[121:]
            text = f"{text} {passage}, {words(rng, 50)}"
            planted.add((i, i // 3))
        rows.append((i, text))
    docs = documents(spark, rows)
    found = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    for r in found:
        assert items[r.item_id][20:50].lower() in rows[r.doc_id][1].encode()[r.start : r.end].decode().lower()
    kept = without_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(90) if i % 3]
    assert kept.columns == docs.columns


def test_short_passages_must_occur_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "who  wrote faust"), (3, "Why?"), (4, " ?! ")], "item_id bigint, text string")
    rows = [(1, "é: WHO wrote\nFaust"), (2, "who wrote fausts"), (3, "awho wrote faust"), (4, "who wrote"), (5, "faust"), (6, "why, who wrote faust. Who wrote Faust?")]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): rows[r.doc_id - 1][1].encode()[r.start : r.end].decode() for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): "WHO wrote\nFaust", (1, 2): "WHO wrote\nFaust", (6, 1): "who wrote faust", (6, 2): "who wrote faust", (6, 3): "why"}
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, odd_rows()[0][1])], "item_id bigint, text string")
    docs = documents(spark, odd_rows())
    assert sorted(r.doc_id or 0 for r in find_leaks(docs, benchmark).collect()) == [0, 4, 4]
    assert without_leaks(docs, benchmark).count() == len(odd_rows()) - 3
    assert without_leaks(docs, benchmark.limit(0)).count() == len(odd_rows())
    assert find_leaks(documents(spark, []), benchmark).collect() == []
