import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, kept boolean, digest string, size int, record string, "
          "shard int, fp long, n int, row long, source_size int, blocks int, toxic string, length int, _text string")


def rows_to_docs(spark, rows):
    """Documents of (doc_id, text, source), with columns whose names the operators use themselves."""
    extra = (True, "d", 1, "r", 2, 3, 4, 5, 6, 7, "t", 8, "x")
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), *extra) for i, t, s in rows], SCHEMA)


def prose(seed, n):
    """Made-up sentences of ``n`` words over a small vocabulary, five words or more each."""
    rng, words = random.Random(seed), [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "se") for b in ("ran", "vel", "dor", "nim")]
    out = [rng.choice(words) for _ in range(n)]
    return "".join(w + (".\n" if i % 13 == 12 else ". " if i == n - 1 else " ") for i, w in enumerate(out)).strip()


ODD = [
    (1, None, "a"), (2, "", None), (3, " \t\n", "b"), (None, "no id here", "a"), (None, "no id here", None), (5, prose(5, 60), "a"),
    (6, prose(5, 60), "a"), (7, prose(7, 40_000), "b"), (8, "é ß 漢字 😀 done.", "b"), (8, "é ß 漢字 😀 done.", "b"), (9, "x" * 100_000, None),
    (10, prose(10, 200), "c"), (11, prose(11, 200), "c"), (12, prose(12, 200), "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls in every column that is read, empty and very long texts, repeated rows, and clashing column names."""
    return rows_to_docs(spark, ODD).cache()


@pytest.fixture(scope="session")
def none(spark):
    return rows_to_docs(spark, [])
