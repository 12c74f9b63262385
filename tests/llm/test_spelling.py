"""Spelling variants against a comparison of all word pairs."""

import random
import re
from collections import Counter

import numpy as np

from sensorlake.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def near(one, two):
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two, strict=True)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_force(texts, min_chars=6, min_count=5, times=5):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_chars and n >= min_count}
    found = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        found[word] = form, n, len(others), counts[form] if form else None
    rows = set()
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, *rest))
    return rows


def made_up_texts(seed):
    """Words with misspellings of misspellings, repeated letters, accents and capitals."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("aabéÉz") for _ in range(rng.randint(5, 9))): 400 for _ in range(12)}
    for count in (60, 10, 5, 2):
        for word in rng.sample(sorted(words), min(len(words), 12)):
            k = rng.randrange(len(word))
            words.setdefault(word[:k] + rng.choice(["", "b", word[k] + "a", "ÿ"]) + word[k + 1:], count)
    runs = [rng.choice([word, word.upper() if word.isascii() else word]) for word, count in words.items() for _ in range(count)]
    rng.shuffle(runs)
    return ["-".join(runs[k: k + 50]) for k in range(0, len(runs), 50)]


def test_equals_brute_force(spark):
    for seed in range(3):
        texts = [*made_up_texts(seed), None, "", "123 ŵŵŵŵŵŵ", "same words here again " * 9]
        found = spelling.group_spellings(spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA)).collect()
        assert len(found) == len({row.word for row in found})
        assert {tuple(row) for row in found} == brute_force(texts)


def test_dense_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 2)
    texts = made_up_texts(7)
    found = spelling.group_spellings(spark.createDataFrame([(1, text, "x") for text in texts], SCHEMA)).collect()
    assert {tuple(row) for row in found} == brute_force(texts)


def test_long_words_and_no_words(spark):
    long = "ab" * 30_000
    docs = spark.createDataFrame([(None, f"{long} {long}c", None)] * 5, SCHEMA)
    assert {(len(row.word), row.n_near, row.form) for row in spelling.group_spellings(docs).collect()} == {(60_000, 1, None), (60_001, 1, None)}
    assert spelling.group_spellings(docs.limit(0)).collect() == []


def test_hashes_of_neighbours_are_those_of_the_words():
    words = spelling.WordBytes(["banana", "été"])
    want = spelling.WordBytes(["bnana", "ét", "bananz"]).hashes()
    assert [words.without(np.array([k]))[0] for k in (1, 8)] == want[:2].tolist()
    assert want[2] in words.replaced(np.array([5]))
