"""Grouping of words with their spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Comparing all words is out of the question, so every word generates
its own neighbourhood: all words with one letter less and all with another
letter in one place. Blocked Bloom filters, one for each word length, tell
which of these may exist. They fit on every worker; only what passes them is
shuffled, to an exact join with the vocabulary that removes false positives.

A filter block is one 64-bit number in which each word sets four bits, so a
look-up touches a single number. The filters' total size is limited. A
vocabulary beyond that gets denser filters, which let more false positives
through to the join but never lose a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored
from sensorlake.llm.texts import mix, slices

#: Letters of the words, all of them single bytes in Latin-1: a to z after lower-casing, and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
WORD = re.compile("[a-zÀ-ÿ]+")
#: Words for each 64-bit filter block, while the filters are below their largest size.
BLOCK_WORDS = 2.5
#: Largest number of blocks of all filters together (32 MB).
MAX_BLOCKS = 1 << 22
#: Places in words whose neighbours are generated at a time.
PLACES = 20_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame, min_chars: int = 6, text_column: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words of ``min_chars`` letters or more.

    Words are the longest runs of letters, with A to Z in lower case. Null
    texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = Counter()
            for text in batch.column(text_column).to_pylist():
                # In bytes, lower() changes A to Z only.
                found.update(WORD.findall((text or "").encode().lower().decode()))
            words = [word for word in found if len(word) >= min_chars]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordBytes:
    """Words as one run of Latin-1 bytes, with the sums that give the hash of each word and of its neighbours."""

    def __init__(self, words: list[str]):
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.uint64)
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        starts = self.ends - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.data)) - starts[self.word]
        steps = np.full(self.lengths.max(initial=0) + 1, _BASE, np.uint64)
        steps[0] = 1
        self.power = np.cumprod(steps, dtype=np.uint64)[self.place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.data * self.power, dtype=np.uint64)])
        self.totals = sums[self.ends] - sums[starts]
        self.before = sums[:-1] - sums[starts][self.word]

    def hashes(self) -> np.ndarray:
        return mix(self.totals)

    def without(self, at: np.ndarray) -> np.ndarray:
        """Hash of each word without the letter at ``at``, an index into ``data``."""
        before = self.before[at]
        after = self.totals[self.word[at]] - before - self.data[at] * self.power[at]
        return mix(before + after * _INVERSE)

    def replaced(self, at: np.ndarray) -> np.ndarray:
        """Hashes of each word with the letter at ``at`` replaced by each of ``LETTERS``, one row for each place."""
        return mix(self.totals[self.word[at]][:, None] + (LETTERS - self.data[at][:, None]) * self.power[at][:, None])


class LengthFilters:
    """Blocked Bloom filters of the words of each length, in one array of blocks."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        """Empty filters for ``words`` words of each of the rising ``lengths``."""
        share = max(BLOCK_WORDS, words.sum() / MAX_BLOCKS)
        self.lengths = lengths
        self.sizes = np.ceil(words / share).astype(np.uint64)
        self.begins = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes
        self.blocks = np.zeros(int(self.sizes.sum()), np.uint64)

    def locate(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of given hashes; no bits for lengths that no word has."""
        shard = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        block = self.begins[shard] + ((hashes >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32))
        bits = np.zeros(np.broadcast_shapes(hashes.shape, lengths.shape), np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return block, np.where(self.lengths[shard] == lengths, bits, np.uint64(0))

    def may_hold(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, bits = self.locate(hashes, lengths)
        return (bits != 0) & (self.blocks[block] & bits == bits)


def build_filters(vocabulary: DataFrame) -> LengthFilters:
    """Filters of all words of ``vocabulary``; tasks set the bits, the driver only receives the finished blocks."""
    counts = vocabulary.groupBy(F.length("word").alias("chars")).agg(F.count("*").alias("words")).orderBy("chars").toArrow()
    filters = LengthFilters(*(counts.column(name).to_numpy().astype(np.int64) for name in ("chars", "words")))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBytes(batch.column("word").to_pylist())
            block, bits = filters.locate(words.hashes(), words.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(set_bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All near words of a stored ``vocabulary``: ``word``, ``other`` and ``other_n``, in both directions.

    Of two words that differ in length the longer one finds the shorter; of
    equally long ones, the one with the smaller letter in the place where they
    differ finds the other.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            texts, counts = batch.column("word").to_pylist(), batch.column("n")
            words = WordBytes(texts)
            for start in range(0, len(words.data), PLACES):
                at = np.arange(start, min(start + PLACES, len(words.data)))
                length = words.lengths[words.word[at]]
                # Of equal letters in a row, one deletion is enough.
                single = (words.place[at] == 0) | (words.data[at] != words.data[at - 1])
                shorter = at[single & filters.may_hold(words.without(at), length - 1)]
                row, letter = np.nonzero((LETTERS > words.data[at][:, None]) & filters.may_hold(words.replaced(at), length[:, None]))
                owner = np.concatenate([words.word[shorter], words.word[at[row]]])
                others = []
                for k, place, new in zip(owner.tolist(), np.concatenate([words.place[shorter], words.place[at[row]]]).tolist(),
                                         [""] * len(shorter) + [chr(c) for c in LETTERS[letter].tolist()], strict=True):
                    others.append(texts[k][:place] + new + texts[k][place + 1:])
                yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(owner)), counts.take(pa.array(owner)), pa.array(others, pa.string())], ["word", "n", "other"])

    likely = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, other string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    one = F.struct("word", "other", "other_n")
    two = F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(one, two)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it, for all rows (``word``, ``form``) of a table without cycles.

    Every round doubles the steps taken.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times_as_common: int = 5, text_column: str = "text") -> DataFrame:
    """The words of all texts with the more common spelling that each is a variant of.

    One row for each word (see ``count_words``) with ``min_count`` occurrences
    or more: ``form`` is its most common near word if that occurs at least
    ``times_as_common`` times as often (of equally common ones the first in
    code-point order), else null, and ``form_n`` its occurrences. ``root`` is
    reached from the word by following forms to the last one. ``n_near`` counts
    the near words. Null and empty texts have no words; repeated rows count
    each time; an empty table gives an empty result.
    """
    vocabulary = stored(count_words(docs, min_chars, text_column).where(F.col("n") >= min_count), "vocabulary")
    first = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    words = vocabulary.join(near, "word", "left")
    common = -F.col("first.rank") >= times_as_common * F.col("n")
    words = words.select("word", F.when(common, F.col("first.form")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("first.rank")).alias("form_n"))
    words = stored(words, "word_forms")
    roots = follow_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
