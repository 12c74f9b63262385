"""Document quality rules as a short-circuit cascade.

Each rule looks at whole texts and says which fail. A rule only sees the
documents every earlier rule passed, so the order decides the cost, never the
verdict. The order is estimated: every rule runs on a bounded sample, and the
rules that reject most documents per second of work come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import SPACE, TextBatch, mix, ngrams, slices

#: Characters of markup, tables and code that prose hardly uses.
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[ord("A"): ord("Z") + 1] = True
LOWER_CASE = np.zeros(256, bool)
LOWER_CASE[ord("a"): ord("z") + 1] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?")] = True
#: Bytes that continue a code point begun by an earlier byte.
CONTINUATION = np.zeros(256, bool)
CONTINUATION[0x80:0xC0] = True
DIGITS_AND_PUNCTUATION = np.zeros(256, bool)
DIGITS_AND_PUNCTUATION[0x21:0x80] = True
DIGITS_AND_PUNCTUATION &= ~(UPPER | LOWER_CASE)


class Rule(NamedTuple):
    name: str
    fails: Callable[[TextBatch], np.ndarray]


def word_counts(batch: TextBatch) -> np.ndarray:
    return np.diff(batch.word_offsets())


def repeated_line_counts(batch: TextBatch) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    starts, ends = batch.lines()
    word_starts = batch.words()[0]
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    owner = np.searchsorted(batch.offsets, starts, "right") - 1
    keys = mix(batch.hash_spans(starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(owner[again], minlength=len(batch))


def repeated_word_counts(batch: TextBatch, window: int = 3) -> np.ndarray:
    """Words lying in a ``window``-word run found twice or more in their document."""
    offsets = batch.word_offsets()
    runs, first = ngrams(batch.word_hashes(), offsets, window)
    owner = np.searchsorted(offsets, first, "right") - 1
    keys = mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(int(offsets[-1]), bool)
    for k in range(window):
        covered[first[twice] + k] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), offsets))


def text_counts(batch: TextBatch) -> dict[str, np.ndarray]:
    """Size and repetition counts of every document."""
    return {
        "n_words": word_counts(batch),
        "word_chars": batch.count(~(SPACE | CONTINUATION)[batch.data]),
        "n_symbols": batch.count(SYMBOLS[batch.data]),
        "n_dup_lines": repeated_line_counts(batch),
        "n_repeat_words": repeated_word_counts(batch),
    }


def mostly_symbols(batch: TextBatch) -> np.ndarray:
    """More than one markup symbol in ten words."""
    return 10 * batch.count(SYMBOLS[batch.data]) > word_counts(batch)


def mostly_upper_case(batch: TextBatch) -> np.ndarray:
    """More capital than small letters (ASCII) in a text of ten words or more."""
    upper, lower = batch.count(UPPER[batch.data]), batch.count(LOWER_CASE[batch.data])
    return (upper > lower) & (word_counts(batch) >= 10)


def mostly_exclaimed(batch: TextBatch) -> np.ndarray:
    """More than one exclamation or question mark in four words."""
    return 4 * batch.count(MARKS[batch.data]) > word_counts(batch)


def few_letters(batch: TextBatch) -> np.ndarray:
    """Digits and punctuation outnumber all other visible characters."""
    other = batch.count(DIGITS_AND_PUNCTUATION[batch.data])
    return 2 * other > batch.count(~(SPACE | CONTINUATION)[batch.data])


def repeated_lines(batch: TextBatch) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    lines = batch.count(batch.data == 0x0A) + 1
    return 2 * repeated_line_counts(batch) > lines


def repeated_words(batch: TextBatch) -> np.ndarray:
    """More than 30 % of the words lie in repeated three-word runs, in a text of 50 words or more."""
    words = word_counts(batch)
    return (100 * repeated_word_counts(batch) > 30 * words) & (words >= 50)


RULES = (
    Rule("mostly_symbols", mostly_symbols),
    Rule("mostly_upper_case", mostly_upper_case),
    Rule("mostly_exclaimed", mostly_exclaimed),
    Rule("few_letters", few_letters),
    Rule("repeated_lines", repeated_lines),
    Rule("repeated_words", repeated_words),
)


def cascade(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Index of the first rule each text fails, or -1; failed texts skip later rules."""
    failed = np.full(len(texts), -1)
    alive = np.arange(len(texts))
    batch = TextBatch(texts)
    for k, rule in enumerate(rules):
        if not len(alive):
            break
        bad = rule.fails(batch)
        if bad.any():
            failed[alive[bad]] = k
            alive = alive[~bad]
            batch = TextBatch(texts.take(pa.array(alive)))
    return failed


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", sample_rows: int = 500) -> list[Rule]:
    """Rules by rejections per second of work, most first, measured on ``sample_rows`` documents at most."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            seconds, rejected = [], []
            for rule in rules:
                began = perf_counter()
                rejected.append(int(rule.fails(TextBatch(batch.column(text_column))).sum()))
                seconds.append(perf_counter() - began)
            yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    sample = docs.select(text_column).limit(sample_rows)
    rows = sample.mapInArrow(measure, "rule long, seconds double, rejected long")
    found = {r.rule: r for r in rows.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    if not found:
        return list(rules)
    # One rejection more than counted: among rules that reject nothing here, cheap ones go first.
    gain = [(found[k].rejected + 1) / max(found[k].seconds, 1e-9) for k in range(len(rules))]
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain[k])]


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Counts and a verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of the words in repeated three-word runs. The
    other documents run through the cascade; ``kept`` holds for those that no
    rule rejects. Null and empty texts have zero counts and fail. Every input
    row gives one output row; other columns are not used.
    """
    ordered = order_rules(docs, rules, text_column)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = batch.column(text_column)
            counts = text_counts(TextBatch(texts))
            base = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeated_percent * counts["n_words"])
            kept = ~base
            kept[kept] = cascade(texts.filter(pa.array(~base)), ordered) < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), *(pa.array(x, pa.int64()) for x in counts.values()), pa.array(base), pa.array(kept)],
                [id_column, *counts, "base_failed", "kept"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        judge,
        f"{id_column} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean",
    )
