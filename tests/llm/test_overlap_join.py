"""The n-gram join against a comparison of all pairs of sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import overlap_join, similar_sets

SCHEMA = "doc_id long, text string, component string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()


def brute_force(rows, percent):
    sets = [shingles(text) for _, text in rows]
    root = {k: k for k, _ in rows if k is not None}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (one, _) in enumerate(rows):
        for j, (two, _) in enumerate(rows[:i]):
            both = len(sets[i] & sets[j])
            if None not in (one, two) and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((find(one), find(two)))
                root[high] = low
    return sorted(((k, len(s), None if k is None else find(k)) for (k, _), s in zip(rows, sets, strict=True)), key=str)


def near_copies(seed):
    """Made-up families of texts whose similarities lie around the threshold."""
    rng = random.Random(seed)
    texts = []
    for length in (1, 2, 3, 12, 13, 25, 60, 150, 400):
        source = [f"w{rng.randrange(500)}" for _ in range(length)]
        texts.append(source)
        for _ in range(12):
            copy = list(rng.choice(texts[-8:]))
            for _ in range(rng.randint(0, len(copy) // 45 + 1)):
                place = rng.randrange(len(copy) + 1)
                copy[place: place + rng.randint(0, 1)] = [rng.choice(["new", "the", f"v{rng.randrange(99)}"])] * rng.randint(0, 1)
            texts.append(copy or ["x"])
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, percent", [(1, 90), (2, 90), (3, 75), (4, 100)])
def test_equals_brute_force(spark, seed, percent):
    rows = near_copies(seed) + [(900, None), (901, ""), (902, " \n"), (903, "One TWO"), (904, "one two"), (None, "one two")]
    found = overlap_join.join_by_overlap(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), percent)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, percent)


def test_blocks_of_a_bucket_meet_fully(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_DOCS", 3)
    monkeypatch.setattr(overlap_join, "NODE_SIZE", 4)
    rows = near_copies(5)
    found = overlap_join.join_by_overlap(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 90)


def test_repeated_ids_are_one_document(spark):
    texts = ["one text that is long enough to have some shingles", "another text under the same id as the first one"]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (3, texts[0]), (7, texts[1]), (9, "alone")]
    found = overlap_join.join_by_overlap(spark.createDataFrame([(*row, None) for row in rows], SCHEMA)).collect()
    assert {(row.doc_id, row.component_id) for row in found} == {(3, 3), (5, 3), (7, 3), (9, 9)} and len(found) == len(rows)
    assert overlap_join.join_by_overlap(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_finds_all_points_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (3, 1, overlap_join.GROUPS)) + (rng.random((3, 90, overlap_join.GROUPS)) < 0.2)
    points = points.reshape(-1, overlap_join.GROUPS).astype(np.uint32)
    tree = overlap_join.CountTree(points, 90)
    for point in points[::9]:
        shared = np.minimum(points, point).sum(axis=1)
        want = np.flatnonzero(190 * shared >= 90 * (points.sum(axis=1) + point.sum()))
        assert sorted(tree.search(point).tolist()) == want.tolist()


def test_linked_sets_share_a_key():
    """Two texts with as many different shingles as the similarity allows, in sizes around the class limits."""
    for size in [*range(8, 60), 200, 1000]:
        for drop in range(size // 10 + 1):
            words = [f"{size}-{k}" for k in range(size + 2)]
            texts = pa.array([" ".join(words), " ".join(words[drop:])])
            sets, offsets = similar_sets.distinct_shingles(texts, overlap_join.SHINGLE_WORDS)
            keys, begins = overlap_join.region_keys(sets, offsets, 90)
            linked = similar_sets.similar(sets[: offsets[1]], sets[offsets[1]:], 90)
            assert not linked or not drop or set(keys[: begins[1]]) & set(keys[begins[1]:])
