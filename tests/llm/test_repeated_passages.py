import hashlib
import random
import re

from strata.llm.repeated_passages import LENGTH, remove_repeats
from tests.llm.rows import documents, odd_rows, words


def by_brute_force(rows):
    """Every 100-byte string is looked up among the earlier ones; rows that repeat an id and text are one place."""
    first, out = {}, []
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if first.setdefault(data[at : at + LENGTH], (doc, at)) != (doc, at):
                gone[at : at + LENGTH] = b"\1" * LENGTH
        kept = bytes(x for x, g in zip(data, gone) if not g)
        out.append((doc or 0, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def removed(spark, rows):
    return sorted((r[0] or 0, *r[1:]) for r in remove_repeats(documents(spark, rows)).collect())


def test_equals_brute_force(spark):
    rng = random.Random(4)
    shared = [words(rng, n) for n in (15, 20, 40, 90)]
    rows = [(i, " ".join(rng.choice([words(rng, 12), *shared]) for _ in range(rng.randrange(6)))) for i in range(150)]
    rows += [(200, "ab" * 300), (201, "ab" * 60), (202, "é" * 170), (203, shared[3][:100]), (204, shared[3][1:100])]
    assert removed(spark, rows) == by_brute_force(rows)


def test_odd_rows(spark):
    rows = odd_rows()[:-2] + [(7, "x" * 3000)]
    assert removed(spark, rows) == by_brute_force(rows)
    assert removed(spark, []) == []
