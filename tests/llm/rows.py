"""Small made-up documents for the tests of the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

#: The columns after the first three have names that operators use for themselves.
DOCUMENTS = "doc_id bigint, text string, source string, label string, node string, start bigint, score double, host string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    return spark.createDataFrame([(*r, *[None] * (8 - len(r))) for r in rows], DOCUMENTS)


def words(rng: random.Random, n: int, stock: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULL ids, texts and sources, empty and blank texts, a repeated row and a very long text."""
    rng = random.Random(0)
    some = words(rng, 80)
    return [(None, some, "a"), (1, None, "a"), (2, "", None), (3, " \n\t ", "b"), (4, some, "b"), (4, some, "b"), (5, "é😀 " * 70, None), (6, words(rng, 60_000), "c"), (7, "x" * 200_000, "c")]
