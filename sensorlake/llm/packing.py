"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized whole and cut at multiples of the sequence length.
The pieces are dealt at random into groups, and each group packs its own by
first-fit decreasing: the longest piece first, each into the first sequence
with room. A tournament tree over the free room of the sequences finds that
sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import TextBatch, slices

SEQUENCE_LENGTH = 4096
#: Text that one group packs, about; bounds the memory of a task.
GROUP_BYTES = 25_000_000
#: Distinct words whose tokens a worker remembers.
CACHED_WORDS = 750_000
#: Words that are encoded at a time.
ENCODED_WORDS = 2_000

#: Punctuation that a lower-casing word tokenizer always splits from a letter or digit before it.
_TRAILING = np.zeros(256, bool)
_TRAILING[list(b".,;:!?|%$&*#)")] = True
_ALPHANUMERIC = np.zeros(256, bool)
_ALPHANUMERIC[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = True


class WordTokenizer:
    """Token ids of whole texts by way of their distinct words.

    For tokenizers that drop white space, ignore case and encode each word by
    itself: every distinct word is encoded once and remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the words, sorted
        self.begins = np.zeros(0, np.int64)  # where each one's ids begin
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode and remember ``words``, whose ``hashes`` ascend."""
        # An encoding takes far more room than its ids, so only some exist at a time.
        ids, lengths = [self.ids], np.zeros(len(words), np.int64)
        for k in range(0, len(words), ENCODED_WORDS):
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(words[k: k + ENCODED_WORDS], add_special_tokens=False)]
            lengths[k: k + len(coded)] = [len(x) for x in coded]
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.lengths = np.insert(self.lengths, at, lengths)

    def _spans(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Words, with punctuation at their end apart."""
        starts, ends = batch.words()
        cut = ends.copy()
        live = np.flatnonzero(_TRAILING[batch.data[ends - 1]]) if len(ends) else np.zeros(0, np.int64)
        while len(live):
            cut[live] -= 1
            live = live[cut[live] > starts[live]]
            live = live[_TRAILING[batch.data[cut[live] - 1]]]
        # Other characters (quotes, marks) may join the punctuation, so such words stay whole.
        plain = (cut > starts) & (cut < ends)
        plain[plain] = _ALPHANUMERIC[batch.data[cut[plain] - 1]]
        at = np.flatnonzero(plain)
        starts = np.insert(starts, at + 1, cut[at])
        heads = ends.copy()
        heads[at] = cut[at]
        return starts, np.insert(heads, at + 1, ends[at])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of the texts."""
        batch = TextBatch(texts, lower=True)
        starts, ends = self._spans(batch)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(batch) + 1, np.int64)
        distinct, first, which = np.unique(batch.hash_spans(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            raw = batch.data.tobytes()
            self._learn(distinct[new], [raw[starts[k]: ends[k]].decode() for k in first[new]])
        row = np.searchsorted(self.known, distinct)[which]
        begin, length = self.begins[row], self.lengths[row]
        after = np.cumsum(length)
        ids = self.ids[np.repeat(begin - after + length, length) + np.arange(after[-1])]
        offsets = np.concatenate([[0], after])[np.searchsorted(starts, batch.offsets)]
        return ids, offsets


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One per worker, so that its words stay known from task to task."""
    return WordTokenizer(definition)


def cut_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token pieces of at most ``length`` of every document, each ending with ``end_id``.

    ``start`` counts the document's tokens before the piece, ``doc_tokens``
    all of them, ``ids`` holds the piece's own as little-endian unsigned
    32-bit integers. A null or empty text is the end token alone. The
    tokenizer must drop white space, ignore case and encode words one by one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _word_tokenizer(definition.value)
        for batch in slices(batches, text_column, 250_000):
            texts = batch.column(text_column).fill_null("")
            ids, offsets = coder.encode(texts)
            # The names of special tokens are no ordinary words.
            special = {int(k) for k in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False))}
            rows, starts, totals, pieces = [], [], [], []
            for k in range(batch.num_rows):
                own = coder.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids if k in special else ids[offsets[k]: offsets[k + 1]]
                own = np.append(np.asarray(own, "<u4"), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), length):
                    rows.append(k)
                    starts.append(start)
                    totals.append(len(own))
                    pieces.append(own[start: start + length].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in pieces], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                [id_column, "start", "length", "doc_tokens", "ids"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(cut, f"{id_column} {kind}, start long, length long, doc_tokens long, ids binary")


def first_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item when they go, longest first, into the first bin with room."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.zeros(len(lengths), np.int64)
    # At most one bin stays half empty, which bounds their number.
    leaves = 1 << int(2 * lengths.sum() // capacity + 1).bit_length()
    room = [capacity] * (2 * leaves)  # each node holds the most room below it
    for item, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    Pieces have a ``length`` of at most ``capacity`` and keep all their
    columns; existing columns of the two new names are replaced. Offsets of a
    sequence run from 0 without gaps. An empty table gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins = first_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        table, bins, lengths = table.take(pa.array(order)), bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        begins = np.searchsorted(bins, bins)
        out = table.drop_columns(["_group"]).append_column("sequence_id", pa.array(bins + (group << 32)))
        return out.append_column("offset", pa.array(before - before[begins]))

    drawn = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return drawn.groupBy("_group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def group_count(docs: DataFrame, text_column: str = "text") -> int:
    """Groups for packing ``docs`` so that each has about ``GROUP_BYTES`` of text."""
    return int((docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // GROUP_BYTES + 1)
