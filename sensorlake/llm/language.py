"""Language identification by prediction by partial matching.

For each language a variable-order context tree counts which byte follows
which context of up to ``ORDER`` bytes. A byte not seen after a context costs
an escape and is coded in the next shorter one, down to a uniform byte. With
frozen counts the exact code length of a text under each language is a sum of
table look-ups; the language that codes it shortest wins.

Learned from a bounded sample of labelled documents: about ``docs_per_language``
whole texts of each language, picked by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import TextBatch, slices

ORDER = 3
UNKNOWN = "und"
LETTER = r"\p{L}"


def coded_bytes(batch: TextBatch) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, packed with the oldest first; spaces precede a text."""
    data = batch.data.astype(np.uint32)
    packed = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 0x20, np.uint32)
        before[back:] = data[:-back] if back < len(data) else data[:0]
        for k in range(back):
            at = batch.offsets[:-1] + k
            before[at[at < batch.offsets[1:]]] = 0x20
        packed |= before << np.uint32(8 * back)
    return packed


class LanguageModel(NamedTuple):
    """Code lengths in bits, per order: sorted keys and one column per language.

    ``lengths[k]`` has the strings of k+1 bytes seen in any language, each
    with its last byte's full code length. ``escapes[k]`` has the cost of
    leaving a context of k bytes, for contexts seen in any language.
    """

    languages: list[str]
    keys: list[np.ndarray]
    lengths: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def bits(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length of each packed byte (rows) under each language (columns)."""
        if order < 0:
            return np.full((len(packed), len(self.languages)), 8.0, np.float32)
        part = packed if order == 3 else packed & np.uint32((1 << 8 * (order + 1)) - 1)
        at, hit = _find(self.keys[order], part)
        out = self.lengths[order][at]
        miss = np.flatnonzero(~hit)
        if len(miss):
            out[miss] = self.bits(part[miss], order - 1) + self._escape(part[miss] >> np.uint32(8), order)
        return out

    def _escape(self, context: np.ndarray, order: int) -> np.ndarray:
        at, hit = _find(self.contexts[order], context)
        return np.where(hit[:, None], self.escapes[order][at], np.float32(0))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_model(languages: list[str], strings: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Freeze the trees from counts of packed (ORDER+1)-byte strings per language index."""
    model = LanguageModel(languages, [], [], [], [])
    size = len(languages)
    for order in range(ORDER + 1):
        part = strings if order == 3 else strings & np.uint32((1 << 8 * (order + 1)) - 1)
        keys, row = np.unique(part, return_inverse=True)
        seen = np.zeros((len(keys), size))
        np.add.at(seen, (row, language), counts)
        contexts, owner = np.unique(keys >> np.uint32(8), return_inverse=True)
        total = np.zeros((len(contexts), size))
        kinds = np.zeros((len(contexts), size))
        np.add.at(total, owner, seen)
        np.add.at(kinds, owner, seen > 0)
        # Escapes weigh as much as the kinds of bytes seen; an unseen context costs nothing to leave.
        space = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, np.log2(space / np.maximum(kinds, 1)), 0.0)
        shorter = model.bits(keys, order - 1)
        found = np.log2(space[owner] / np.maximum(seen, 1))
        model.keys.append(keys)
        model.contexts.append(contexts)
        model.escapes.append(escape.astype(np.float32))
        model.lengths.append(np.where(seen > 0, found, escape[owner] + shorter).astype(np.float32))
    return model


def learn_languages(
    labelled: DataFrame, docs_per_language: int = 1500, id_column: str = "doc_id",
    text_column: str = "text", language_column: str = "lang",
) -> LanguageModel | None:
    """Model of the languages named in ``labelled``; None without a labelled text."""
    labelled = labelled.select(id_column, text_column, language_column).where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    sizes = {r[0]: r[1] for r in labelled.groupBy(language_column).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000.0
    sample = labelled.where(draw < share[F.col(language_column)])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            names = np.array(batch.column(language_column).to_pylist(), dtype=object)
            for name in set(names):
                texts = batch.column(text_column).filter(pa.array(names == name))
                strings, counts = np.unique(coded_bytes(TextBatch(texts, lower=True)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages.index(name)] * len(strings), pa.int32()), pa.array(strings.astype(np.int64)), pa.array(counts)],
                    ["language", "string", "seen"],
                )

    rows = sample.mapInArrow(tally, "language int, string long, seen long").groupBy("language", "string").agg(F.sum("seen").alias("seen")).toArrow()
    if not rows.num_rows:
        return None
    return build_model(
        languages, rows["string"].to_numpy().astype(np.uint32), rows["language"].to_numpy(), rows["seen"].to_numpy(),
    )


def code_texts(texts: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its probability for each text; ``und`` and 0 without a letter."""
    letters = pc.match_substring_regex(texts, LETTER).fill_null(False).to_numpy(zero_copy_only=False)
    best, chance = np.full(len(letters), UNKNOWN, dtype=object), np.zeros(len(letters))
    if model is not None and letters.any():
        batch = TextBatch(texts.filter(pa.array(letters)), lower=True)
        bits = np.add.reduceat(model.bits(coded_bytes(batch)), batch.offsets[:-1], axis=0, dtype=np.float64)
        odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        best[letters] = np.array(model.languages, dtype=object)[bits.argmin(axis=1)]
        chance[letters] = 1 / odds.sum(axis=1)
    return best, chance


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``lang_pred`` and its ``score`` for the whole text of every document.

    ``score`` is the probability of the language among the learned ones, all
    equally likely beforehand. A null text or one without a letter is
    ``und`` with score 0, as is every text without a model. Every input row
    gives one output row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 250_000):
            best, chance = code_texts(batch.column(text_column), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(best, pa.string()), pa.array(chance)], [id_column, "lang_pred", "score"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(identify, f"{id_column} {kind}, lang_pred string, score double")


def label_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The documents that have a letter, with all their columns and the identified language in ``language_column``.

    Only texts without a letter are in no language and go. A low score does not
    count against a text: a few words can belong to several languages, and the
    text's own may not be among the learned ones. Without a model the column
    stays as it is.
    """
    written = docs.where(F.col(text_column).rlike(LETTER))
    if model is None:
        return written
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(language_column)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 250_000):
            best, _ = code_texts(batch.column(text_column), shared.value)
            yield batch.set_column(at, language_column, pa.array(best, pa.string()))

    return written.mapInArrow(label, docs.schema)
