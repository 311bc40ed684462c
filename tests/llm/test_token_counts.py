import os

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from strata.llm.token_counts import CACHE_SCHEMA, count_tokens, token_report
from strata.session import checkpoint_root
from tests.llm.rows import documents, odd_rows


def small_tokenizer(path):
    """A byte-level tokenizer with two written-down merges."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {x: i for i, x in enumerate([*letters, "Ġw", "w1"])}
    own = Tokenizer(models.BPE(vocabulary, [("Ġ", "w"), ("w", "1")]))
    own.pre_tokenizer, own.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    own.add_special_tokens(["<end>"])
    own.save(path)
    return own


def test_counts_equal_the_library_and_are_cached(spark, tmp_path):
    file, cache = str(tmp_path / "small.json"), str(tmp_path / "cache")
    own = small_tokenizer(file)
    rows = odd_rows()[:-1] + [(10, "w1  w1 \n w1<end>  "), (11, "a <end> b"), (12, "don't w1")]
    for _ in range(2):
        out = count_tokens(documents(spark, rows), file, cache).collect()
        expected = [(r[0] or 0, len((r[1] or "").encode()), len(own.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in out) == sorted(expected)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    assert stored.count() == len({r[1] or "" for r in rows})
    assert os.path.isdir(cache)


def test_later_runs_encode_new_texts_only(spark, tmp_path):
    file, tables = str(tmp_path / "small.json"), str(tmp_path / "tables")
    own, rows, added = small_tokenizer(file), [(1, "w1 w1"), (2, "w1 w1"), (3, None)], []
    cache = f"{checkpoint_root(spark)}/token-counts"
    stored = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).count() if os.path.isdir(cache) else 0
    for new in ([], [(4, "another w1")], []):
        rows, before = rows + new, stored()
        documents(spark, rows).write.mode("overwrite").parquet(f"{tables}/documents.parquet")
        found = {r.doc_id: r.n_tokens for r in token_report(spark, tables, file).collect()}
        assert found == {i: len(own.encode(text or "").ids) for i, text in rows}
        added.append(stored() - before)
    assert added == [2, 1, 0]


def test_no_documents(spark, tmp_path):
    small_tokenizer(str(tmp_path / "small.json"))
    assert count_tokens(documents(spark, []), str(tmp_path / "small.json"), str(tmp_path / "cache")).collect() == []
