"""Corpus operators against plain Python versions, exact round trips or held-out rows.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, fingerprints, language_id, language_model, near_duplicates, pieces, private_data, quality, repeats, token_counts
from tests.llm.rows import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=5):
    own = WORD.findall((text or "").lower())
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def changed(rng, text, n):
    own = text.split()
    for at in rng.sample(range(len(own)), n):
        own[at] = f"new{rng.random()}"
    return " ".join(own)


def linked_groups(sets):
    """Smallest index reachable from each set over pairs that are similar enough."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    common = words(rng, 30)
    texts = [words(rng, rng.choice([3, 4, 8, 25, 60, 200, 400])) for _ in range(40)]
    texts += [f"{common} {words(rng, rng.choice([4, 7, 20]))}" for _ in range(40)]  # much in common, seldom enough
    texts += [changed(rng, t, min(len(t.split()), rng.randint(0, 4))) for t in rng.choices(texts, k=120)]
    texts += [texts[0].upper()] * 5 + [None, "", " "]
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    group = linked_groups(sets)
    found = near_duplicates.near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert 20 < len(set(group)) < len(texts) - 40


def test_many_edited_copies_of_one_text(spark, monkeypatch):
    """Copies whose edits recur in other copies, some linked and most just too different, in blocks of few sets."""
    monkeypatch.setattr(near_duplicates, "ROOM", 3000)
    rng = random.Random(11)
    texts = []
    for size in (22, 28, 150):  # both sides of the boundary between small and large sets
        base = words(rng, size).split()
        edits = [(rng.randrange(size), f"edit{i}") for i in range(60)]
        for _ in range(90):
            own = list(base)
            for at, word in rng.sample(edits, rng.randint(1, 6) if size > 100 else rng.randint(0, 2)):
                own[at] = word
            texts.append(" ".join(own[: size - rng.choice([0, 0, 0, 3])]))
    sets = [shingles(t) for t in texts]
    group = linked_groups(sets)
    found = near_duplicates.near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()
    assert [r.component_id for r in sorted(found, key=lambda r: r.doc_id)] == group
    assert 20 < len(set(group)) < len(texts) - 20


def test_removal_of_repeats(spark):
    rng = random.Random(4)
    passages = [words(rng, n) for n in (12, 13, 14, 60)]
    texts = [" ".join(rng.choice([words(rng, rng.randint(1, 30)), rng.choice(passages)]) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    first, expected = {}, {}
    runs = [[tuple(own[i : i + 13]) for i in range(len(own) - 12)] for own in (t.split() for t in texts)]
    for i, own in enumerate(runs):
        for run in own:
            first.setdefault(run, i)
    for i, (text, own) in enumerate(zip(texts, runs)):
        gone = {at + k for at, run in enumerate(own) if first[run] < i for k in range(13)}
        expected[i] = (len(text.split()), len(gone), " ".join(w for at, w in enumerate(text.split()) if at not in gone))
    found = repeats.remove_repeats(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_language_model(spark):
    rng = random.Random(5)
    after = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}

    def chained(n):
        own = ["w0"]
        while len(own) < n:
            own.append(rng.choice(after[own[-1]]))
        return " ".join(own)

    texts = [chained(rng.randint(1, 80)) for _ in range(300)] + [None, "unseen Words w1"]
    docs = documents(spark, list(enumerate(texts))).withColumn("held_out", F.col("doc_id") % 10 == 1)
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 10 != 1 for w in own)
    total = sum(counts.values())
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)  # one of three followers, not one of sixty words


def test_rare_words_have_their_own_probability(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{int(400 * rng.random() ** 3)}" for _ in range(40)) for _ in range(200)]
    docs = documents(spark, list(enumerate(texts))).withColumn("held_out", F.col("doc_id") % 10 == 1)
    counts = language_model.count_words(docs.where("not held_out"), 8).checkpoint()
    scores = []
    for size in (1000, 20, 0):
        vocabulary = language_model.choose_vocabulary(counts, size)
        assert len(vocabulary.words) <= size + 1
        scores.append({r.doc_id: r.score for r in language_model.pair_scores(docs, vocabulary, 8).collect()})
    assert len(scores[0]) == 200
    for other in scores[1:]:
        assert other == pytest.approx(scores[0], rel=1e-9)


def test_pieces_round_trip(spark):
    texts = ["Plain words, and more.", " two  spaces ", "tabs\tand\nlines", "ÉÑ ß 你好 \U0001f600", "", None, "x" * 50_000]
    encoded = pieces.encode(documents(spark, list(enumerate(texts)))).cache()
    assert {r.doc_id: r.text for r in pieces.decode(encoded).collect()} == dict(enumerate(texts))
    assert all(r.exact in (True, None) for r in encoded.collect())


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    spoken = {
        "en": "the house and a little dog with which they would thank you for nothing".split(),
        "de": "das haus und ein kleiner hund mit dem sie dir für nichts danken würden".split(),
        "es": "la casa y un perro pequeño con el que te darían las gracias por nada".split(),
    }
    rows = [(i, " ".join(rng.choices(spoken[lang], k=12)), lang) for i, lang in enumerate(rng.choices(list(spoken), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 3 <> 1"))
    found = language_id.predict(docs.where("doc_id % 3 = 1").drop("lang"), model).collect()
    assert len(found) == 200 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 195


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)

    def text(good):
        if good:
            return " ".join(f"{' '.join(rng.choices('rivers carry fine sand down to wide quiet bays'.split(), k=9)).capitalize()}." for _ in range(6))
        return " ".join(rng.choice(["$$$", "CLICK", "!!!", "1234", "buy", "@@"]) for _ in range(rng.randint(5, 60)))

    docs = documents(spark, [(i, text(i % 2)) for i in range(600)])
    statistics = quality.text_statistics(docs).checkpoint()
    model = quality.fit(statistics.where("doc_id % 3 <> 1").withColumn("quality", F.col("doc_id") % 2))
    found = quality.score(statistics.where("doc_id % 3 = 1"), model).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in found) >= 190


def test_fingerprints():
    rng = random.Random(8)
    for n in (20, 3000):
        text = words(rng, n, 10**6)
        other = changed(rng, text, n // 20)
        a, b = fingerprints.sketch_texts(pa.array([text, other]))
        real, theirs = shingles(text), shingles(other)
        assert abs(fingerprints.resemblance(a, b) - len(real & theirs) / len(real | theirs)) < 0.15
        assert abs(fingerprints.containment(a, b) - len(real & theirs) / len(real)) < 0.2
        assert abs(fingerprints.distinct_shingles(a) / len(real) - 1) < 0.3
        assert np.array_equal(fingerprints.merge(a, a), a) and np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)


def test_edited_texts(spark):
    texts = [words(random.Random(i), i * 7) for i in range(40)]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, list(enumerate(texts))), 4).collect()}
    for i, text in enumerate(texts):
        following, cut = texts[i - 1], len(text) // 3
        expected = text[: len(text) - cut] + following[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(expected.encode()).hexdigest()


def test_surrogates(spark):
    # Made-up people, addresses and numbers.
    texts = [f"Mrs Anna Berg{'abcdefgh'[i % 8]}er wrote from anna{i % 20}@mail.example, call 555-201-{1000 + i % 30}." for i in range(60)]
    texts.append("Nothing private is said here.")
    found = {r.doc_id: r.text for r in private_data.replace_private_data(documents(spark, list(enumerate(texts))), b"made-up key").collect()}
    assert found[60] == texts[60]
    form = re.compile(r"Mrs (\w+ \w+) wrote from (\S+@\S+), call (\d{3}-\d{3}-\d{4})\.")
    for group in (1, 2, 3):
        pairs = {(form.fullmatch(texts[i])[group], form.fullmatch(found[i])[group]) for i in range(60)}
        real, replaced = {a for a, _ in pairs}, {b for _, b in pairs}
        assert len(pairs) == len(real) == len(replaced) and not real & replaced


def test_names_beside_punctuation(spark):
    # Made-up people.
    texts = ['"John Smithson" called', "(Mr. Smithson)", "name:John Smithson", "Jean-Pierre Smithson", "«Анна Smithson»"]
    docs = documents(spark, list(enumerate(texts)))
    assert [r.name for r in private_data.family_names(docs.where("doc_id = 1")).collect()] == ["smithson"]
    for r in private_data.replace_private_data(docs, b"made-up key").collect():
        assert r.private_data == ["name"] and "Smithson" not in r.text


def test_whole_names_and_later_mentions():
    # Made-up people.
    makes = private_data.Surrogates(b"made-up key")

    def names(text):
        return [text[a:b] for a, b, _ in private_data.find(text)]

    assert names("Dr. Maria Lopez came. Lopez said LOPEZ, and Maria's friend left.") == ["Maria Lopez", "Lopez", "LOPEZ", "Maria"]
    assert names("Carlos Garcia Marquez <carlos.marquez@mail.example>") == ["Carlos Garcia Marquez", "carlos.marquez@mail.example"]
    assert names("John A. Smith, Mr. J.R. Smith and Prof. Dr. Smith") == ["John A. Smith", "J.R. Smith", "Smith"]
    assert names("Jean-Pierre Dupont; Maria de la Cruz; Mary O'Brien") == ["Jean-Pierre Dupont", "Maria de la Cruz", "Mary O'Brien"]
    assert names("Mary Smith The end. The house") == ["Mary Smith"]
    assert names("Mary Smith Mr. Jones John Doe") == ["Mary Smith", "Jones", "John Doe"]
    assert names("Lopez and Maria were not introduced.") == []
    new = makes.name("Carlos A. Garcia Marquez").split()
    assert [makes.name(w) for w in ("Carlos", "Garcia", "Marquez")] == [new[0], *new[2:]]
    assert makes.name("MARQUEZ") == new[3].upper() and new[1] != "A." and len(new[1]) == 2


def test_planted_benchmark_items(spark):
    rng = random.Random(9)
    items = [(i, f"{words(rng, 25, 5000)}? {words(rng, 6, 5000)}.") for i in range(30)]
    texts, planted = [words(rng, 150, 5000) for _ in range(90)], set()
    for i in range(0, 90, 3):
        texts[i] = f"{texts[i]} {items[i // 3][1]} {texts[i + 1]}"
        planted.add((i, i // 3))
    found = decontaminate.find_benchmark_items(documents(spark, list(enumerate(texts))), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_counts_after_edits_equal_those_of_the_new_text(spark):
    rng = random.Random(10)
    rows = []
    for i in range(60):
        text = words(rng, rng.choice([0, 3, 400])) + rng.choice(["", "  \n\n ", "'ll 12345"])
        edits = [(a := rng.randint(0, len(text)), a + rng.randint(0, 30), rng.choice(["", " ", "new words", "\n", "é9"])) for _ in range(4)]
        rows.append((i, text, edits))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, end: long, text: string>>")
    after = token_counts.apply_edits(token_counts.count_tokens(docs)).cache()
    again = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(after.select("doc_id", "text")).collect()}
    assert {r.doc_id: r.n_tokens for r in after.collect()} == again
    expected = {}
    for i, text, edits in rows:
        for start, end, new in edits:
            start = min(start, len(text))
            text = text[:start] + new + text[min(max(end, start), len(text)) :]
        expected[i] = text
    assert {r.doc_id: r.text for r in after.collect()} == expected
