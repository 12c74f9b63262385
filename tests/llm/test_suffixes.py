"""Removal of repeated strings against brute force, on small texts made up for the tests."""

import random

import pyarrow as pa
import pytest

from sensorlake.llm import suffixes
from sensorlake.llm.texts import TextBatch


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(500):
        codes = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffixes.suffix_array(codes) == sorted(range(len(codes)), key=lambda k: codes[k:])


def brute_force(rows):
    """Removed runs and kept bytes of each (id, text), with all earlier strings in a dictionary."""
    first = {}
    for key, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49 if key is not None else 0):
            first[raw[k: k + 50]] = min(key, first.get(raw[k: k + 50], key))
    for key, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49 if key is not None else 0):
            if first[raw[k: k + 50]] < key:
                gone[k: k + 50] = b"\1" * 50
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        yield key, len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)


@pytest.mark.parametrize("common", [suffixes.COMMON_NAME, 3])
def test_repeated_strings_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(suffixes, "COMMON_NAME", common)
    rng = random.Random(common)
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(40, 200))) for _ in range(8)]
    rows = [(1, None), (2, ""), (3, "short"), (None, shared[0] * 2), (4, "a" * 300), (5, "a" * 49), (5, "a" * 60), (5, "a" * 60), (6, "b" + "a" * 80)]
    for key in range(10, 70):
        parts = [rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.6 else str(rng.random()) * 3 for _ in range(rng.randint(1, 6))]
        rows.append((key, "".join(parts)))
    rows += [(80, rows[-1][1]), (81, rows[-1][1]), (81, rows[-1][1])]
    rng.shuffle(rows)
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r[0], r[1], r[2], r[3], bytes(r.kept)) for r in found))) == sorted(map(str, brute_force(rows)))


def test_long_runs_are_cut_into_equal_stretches(spark):
    # Made-up rulers: each is one long run under one name.
    rows = [(k, mark * 20_000 + str(k)) for k, mark in enumerate(["=", "-=", "="])]
    batch = TextBatch(pa.array([text for _, text in rows]))
    assert suffixes.stretches(batch)[3].max() <= suffixes.STRETCH_STRINGS
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == {0: (0, rows[0][1].encode()), 1: (0, rows[1][1].encode()), 2: (20_000, b"2")}


def test_common_line_gives_one_row_per_stretch(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "COMMON_NAME", 3)
    line = "".join(random.Random(4).choices("abcdefgh ", k=120))  # made up, and in every text
    texts = spark.createDataFrame([(k, f"{k:03} {line} {k:03}", k) for k in range(40)], "id long, text string, digest long")
    cut = suffixes.stretches(TextBatch(pa.array([r.text for r in texts.collect()])))
    assert 39 <= suffixes.repeated_spans(texts).count() <= len(cut[0])


def test_no_documents(spark):
    assert suffixes.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
