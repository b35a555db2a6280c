"""Small tables for the corpus tests.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (doc_id, text) as a documents table."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, copies, ties, and columns with clashing names."""
    rng = random.Random(5)
    base = words(rng, 80)
    rows = [
        (1, base, "en", "a", 1),
        (2, base, None, None, None),
        (3, None, "en", "a", 0),
        (4, "", "fr", "a", 0),
        (5, " \t\n ", "en", "a", 4),
        (6, "one", "en", "a", 3),
        (7, words(rng, 60000), "en", "a", 1),
        (8, "ÉÑ ß 你好 ▁ \U0001d11e " + base, "de", "a", 1),
        (9, base + " end", "en", "a", 1),
        (9, base + " end", "en", "a", 1),
        (None, base, "en", "a", 1),
    ]
    more = ", score double, shard int, held long, word string, bucket int, pieces string, key string, _text string, place int"
    return spark.createDataFrame([(*r, 0.5, 1, 2, "x", 3, "y", "k", "t", 4) for r in rows], SCHEMA + more)
