"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes into tokens. Where both end a token, the
text can be cut without splitting a token of either; the tokens between two
such places form a group. Most groups hold one token of each side, so the
alignment skips along the diagonal: while the two lists of token ends agree at
the current distance between their indices, it takes stretches of doubling
length, halving them at the first difference. A group that is not one to one
is resolved token by token, which gives the distance for the next stretch.

The last tokens of a group end together and are linked. As both cover the bytes
before that place, one of them is a suffix of the other. That bounds the number of
different linked pairs by the two vocabularies, however large the corpus is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import slices

#: How byte-level tokenizers of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that a worker aligns at a time.
BATCH_BYTES = 1_000_000
#: Tokens compared at first after each irregular group.
FIRST_PROBE = 16


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class ByteTokenizer:
    """Ids and token bytes of a byte-level BPE vocabulary. Special tokens in a text are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        loaded = json.loads(definition)
        special = {token["content"] for token in loaded["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): number for token, number in loaded["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """Ids and token bytes of a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.tokens = [bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode() for piece in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """One pair per worker, kept from task to task."""
    return ByteTokenizer(definition), PieceTokenizer(model)


def common_ends(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices, in both lists of token ends, of the ends that they share.

    The lists rise strictly and have the same last value.
    """
    ends_a, ends_b = one.tolist(), two.tolist()
    a, b = one.astype("<u4").tobytes(), two.astype("<u4").tobytes()
    size = len(ends_a)
    stretches = [(0, 0)]
    lengths = []
    i = j = first = 0
    while True:
        width = FIRST_PROBE
        part, other = a[4 * i: 4 * (i + width)], b[4 * j: 4 * (j + width)]
        while part == other and i < size:
            i, j, width = i + width, j + width, 2 * width
            part, other = a[4 * i: 4 * (i + width)], b[4 * j: 4 * (j + width)]
        if i >= size:
            lengths.append(size - first)
            break
        # The lowest bit that differs is in the first token that does.
        differ = int.from_bytes(part, "little") ^ int.from_bytes(other, "little")
        same = ((differ & -differ).bit_length() - 1) // 32
        i, j = i + same, j + same
        lengths.append(i - first)
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        stretches.append((i, j))
        first, i, j = i, i + 1, j + 1
    # Each stretch keeps one distance between the indices.
    lengths = np.array(lengths)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.repeat(np.array(stretches), lengths, axis=0)
    return at[:, 0] + steps, at[:, 1] + steps


def _label(tokens_a: int, tokens_b: int) -> list[str]:
    """Each id as text with what follows it: within a group, between its sides or after it."""
    return [f"{k}{mark}" for count, marks in ((tokens_a, ",|"), (tokens_b, ",;")) for mark in marks for k in range(count)]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts, groups and linked pairs of every document.

    ``byte_tokenizer`` (side A) is the path of a byte-level BPE definition and
    ``piece_model`` (side B) that of a SentencePiece model; both read the text
    after a space. ``groups`` lists the ids of all groups in order, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` has the distinct linked pairs with the
    times each occurs. Null and empty texts, and those that a tokenizer does
    not give back byte for byte, have no tokens. Every row gives one row.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = _tokenizers(*shared.value)
        sizes_a, sizes_b = (np.array([len(token) for token in side.tokens]) for side in (side_a, side_b))
        many_a, many_b = len(sizes_a), len(sizes_b)
        labels = _label(many_a, many_b)
        for batch in slices(batches, text_column, BATCH_BYTES):
            texts = [text or "" for text in batch.column(text_column).to_pylist()]
            counts, groups, links = np.zeros((3, len(texts)), np.int64), [""] * len(texts), []
            for k, (text, ids_a, ids_b) in enumerate(zip(texts, side_a.encode(texts), side_b.encode(texts), strict=True)):
                whole = b" " + text.encode()
                if not text or any(b"".join(map(side.tokens.__getitem__, ids)) != whole for side, ids in ((side_a, ids_a), (side_b, ids_b))):
                    links.append(np.zeros((2, 0), np.int64))
                    continue
                ids_a, ids_b = np.array(ids_a), np.array(ids_b)
                last_a, last_b = common_ends(np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b]))
                counts[:, k] = len(ids_a), len(ids_b), len(last_a)
                links.append(np.unique(ids_a[last_a] * many_b + ids_b[last_b], return_counts=True))
                # Put both sides in one list, group by group.
                marked_a, marked_b = ids_a.copy(), ids_b + 2 * many_a
                marked_a[last_a] += many_a
                marked_b[last_b] += many_b
                before_b = np.searchsorted(last_a, np.arange(len(ids_a)))
                at_a = np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[before_b]
                both = np.empty(len(ids_a) + len(ids_b), np.int64)
                rest = np.ones(len(both), bool)
                both[at_a], rest[at_a] = marked_a, False
                both[rest] = marked_b
                groups[k] = "".join(map(labels.__getitem__, both.tolist()))[:-1]
            pairs, times = (np.concatenate([link[side] for link in links]) for side in (0, 1))
            offsets = np.concatenate([[0], np.cumsum([len(link[0]) for link in links])])
            ids = [pa.array(side, pa.int32()) for side in (pairs // many_b, pairs % many_b, times)]
            linked = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(ids, ["a", "b", "times"]))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *map(pa.array, counts), pa.array(groups, pa.string()), linked], [id_column, "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        align, f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair (``a``, ``b``) is linked in all documents."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("links"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with a comparison of each document's links with those of all documents, in place of ``links``.

    ``aligned`` is a stored result of ``align_tokens``, with or without its
    other columns. ``n_links`` counts the document's links, ``n_best`` those to
    the partner that their B token has most often (ties included), and
    ``count_sum`` adds up how often each link's pair is linked in all documents.
    """
    counted = count_links(aligned).toArrow()  # bounded by the vocabularies
    a, b, times = (counted.column(name).to_numpy() for name in ("a", "b", "links"))
    order = np.lexsort((b, a))
    pairs, times = (a[order].astype(np.int64) << 32) + b[order], times[order]
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b[order], times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times, times == highest[b[order]]))
    kept = [name for name in aligned.columns if name != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = shared.value
        for batch in batches:
            links = batch.column("links")
            one, two, times = (side.to_numpy() for side in links.flatten().flatten())
            row = np.searchsorted(pairs, (one.astype(np.int64) << 32) + two)
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(value)])[ends]) for value in (times.astype(np.int64), times * best[row], times * totals[row])]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *map(pa.array, sums)], [*kept, "n_links", "n_best", "count_sum"])

    columns = [f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept]
    return aligned.mapInArrow(rate, ", ".join([*columns, "n_links long, n_best long, count_sum long"]))
