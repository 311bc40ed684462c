"""Token counts with a cache keyed by content and tokenizer.

A text's count depends only on its bytes and on the tokenizer file, so both
digests together are the key. Texts that the cache has, and copies within the
input, are never encoded again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.session import checkpoint_root, new_run_id
from strata.sinks.folders import exists
from strata.sources.tables import read_source

LIMIT = 512
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"
_BATCH_CHARS = 1 << 20
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
#: A task forgets the counts of single words beyond this many, to bound its memory.
_MOST_KNOWN = 500_000


def spaces_start_tokens(definition: dict) -> bool:
    """Whether no token can reach over a single space between two visible characters.

    True for byte-level pair encoding with its usual split pattern; texts may then
    be counted word by word, each word with the space before it.
    """
    split = definition.get("pre_tokenizer") or {}
    plain = all(not (x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"]) for x in definition["added_tokens"])
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return plain and usual and not definition.get("normalizer")


def token_counter(file: str, content: bytes):
    """A function from a list of texts to their token counts, without added or cut tokens."""
    if file.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(content.decode())
    own.no_truncation()
    own.no_padding()
    whole = lambda texts: [len(x) for x in own.encode_batch_fast(texts, add_special_tokens=False)]
    if not spaces_start_tokens(json.loads(content)):
        return whole
    known: dict[str, int] = {}

    def by_word(texts: list[str]) -> list[int]:
        split = [_WORD_STARTS.split(x) for x in texts]
        if len(known) > _MOST_KNOWN:
            known.clear()
        new = list({w for words in split for w in words}.difference(known))
        known.update(zip(new, whole(new)))
        return [sum(map(known.__getitem__, words)) for words in split]

    return by_word


def _encode(file: str, content: bytes, tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(file, content)
        for batch in batches:
            counts, texts, chars = [], [], 0
            for text in batch.column(1):
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars > _BATCH_CHARS:
                    counts += count(texts)
                    texts, chars = [], 0
            counts += count(texts) if texts else []
            names = ["digest", "tokenizer", "n_tokens"]
            columns = [batch.column(0), pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """One row per input row: doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Normalising must not change a count, so it only turns NULL into the empty
    text. ``cache`` is a folder of Parquet files on shared storage; it may be
    missing or hold counts of other tokenizers. Missing counts are appended to it,
    in a folder for each run, so runs at the same time don't disturb each other.
    Copies of one text are reduced to one row on each side of the shuffle, so a
    text that fills a third of the table is encoded once.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    tokenizer = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    def stored() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache) if exists(spark, cache) else spark.createDataFrame([], CACHE_SCHEMA)
        return found.where(F.col("tokenizer") == tokenizer).select("digest", "n_tokens").dropDuplicates(["digest"])

    texts = rows.select("digest", "text")
    if exists(spark, cache):
        texts = texts.join(stored().select("digest"), "digest", "left_anti")
    misses = texts.dropDuplicates(["digest"])
    misses.mapInArrow(_encode(os.path.basename(tokenizer_file), content, tokenizer), CACHE_SCHEMA).write.parquet(f"{cache}/run={new_run_id()}")
    sized = rows.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sized.join(stored(), "digest", "left").select("doc_id", "n_bytes", "n_tokens")


def token_report(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens.

    The tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    Without a cache folder, runs share one beside the session's checkpoints.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = cache or f"{checkpoint_root(spark)}/token-counts"
    counted = count_tokens(read_source(spark, base_dir, "documents"), tokenizer_file, cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)


ship_by_value(__name__)
