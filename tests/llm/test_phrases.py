"""Phrase mining against a count of all phrases in plain Python.  All texts are made up."""

import random
import re
from collections import Counter

from reelrank.llm import phrases
from tests.llm.rows import SCHEMA, documents, odd_documents

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def expected(rows, threshold, best):
    """Result rows for (text, lang) rows, by counting every phrase of up to four words."""
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= threshold}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * often[p[i : i + k]]}
        rows = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((2_000_000 * a // (often[p[:k]] + often[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def mined(docs, threshold, best, **more):
    found = phrases.collocations(*phrases.frequent_phrases(docs, threshold, **more), best=best)
    return sorted(tuple(r) for r in found.collect())


def test_same_as_counting_all_phrases(spark):
    rng = random.Random(8)
    chunks = [" ".join(rng.choice(["a", "B", "cÉ", "d.d", "e", "f,", "g\t", "h", "i\n", "\x0b", "jj", "你好", "!"]) for _ in range(rng.randint(1, 6))) for _ in range(30)]
    texts = [" ".join(rng.choices(chunks, k=rng.randint(0, 12))) for _ in range(400)] + [None, "", "...", "a" * 50]
    langs = [rng.choice(["en", "en", "en", "fr", None, "und"]) for _ in texts]
    docs = spark.createDataFrame([(i, t, g, "web", 0) for i, (t, g) in enumerate(zip(texts, langs))], SCHEMA)
    for shards in (1, 4):
        got = mined(docs, 12, 25, shards=shards)
        assert got == expected(zip(texts, langs), 12, 25)
    assert len(got) > 60


def test_phrases_that_become_frequent_late(spark):
    """Whatever shard holds them, and whenever their parts reach the threshold, counts are whole."""
    texts = ["a b c d"] * 9 + ["a b"] * 5 + ["x y z"] * 7 + ["z x"] * 3
    assert mined(documents(spark, list(enumerate(texts))), 7, 10, shards=5) == expected([(t, "en") for t in texts], 7, 10)


def test_scores_beyond_64_bits(spark):
    big = 9_000_000_000_000_001
    rows = [("en", "a b", 2, big), ("en", "a", 1, big + 2), ("en", "b", 1, big + 4)]
    table = spark.createDataFrame(rows, "lang string, phrase string, size int, f long")
    (row,) = phrases.collocations(table, spark.createDataFrame([("en", 5)], "lang string, n long")).collect()
    assert row.score == 2_000_000 * big // (2 * big + 6)


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    assert mined(docs, 3, 500) == expected([(r.text, r.lang) for r in docs.collect()], 3, 500)
    assert mined(spark.createDataFrame([], SCHEMA), 1, 10) == []
