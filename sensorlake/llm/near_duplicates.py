"""Near-duplicate documents by circulant MinHash.

A document is its set of five-word shingles. One permutation scatters the
shingles; a second one, shifted circularly by one more step for each
coordinate, gives the whole signature, so no further hash functions are
needed. Documents that agree on a band of coordinates become candidates and
are linked only if the exact Jaccard similarity of their full sets reaches
the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.similar_sets import Index, distinct_shingles, find_components
from sensorlake.llm.tables import stored, unused_name
from sensorlake.llm.texts import TextBatch, mix, shingle_sets, slices

SHINGLE_WORDS = 5
#: Bands and coordinates in each: a pair of similarity 0.75 shares no band once in four million.
BANDS, ROWS = 40, 4


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of non-empty shingle sets; 16 bits of each coordinate's minimum."""
    scattered = _permute((shingles >> np.uint64(17)).astype(np.uint32))
    out = np.empty((len(offsets) - 1, size), "<u2")
    work = np.empty_like(scattered)
    for k in range(size):
        np.add(scattered, np.uint32(k), out=work)
        out[:, k] = np.minimum.reduceat(_permute(work), offsets[:-1])
    return out


def describe_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size, a 128-bit digest and the signature of each document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 1_000_000):
            shingles, offsets = shingle_sets(TextBatch(batch.column(text_column), lower=True), SHINGLE_WORDS)
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(offsets))
            _, first = np.unique(mix(shingles + owner * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            first.sort()
            shingles, offsets = shingles[first], np.searchsorted(first, offsets)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            digests = np.zeros((2, batch.num_rows), np.int64)
            coded = np.full(batch.num_rows, None, object)
            if len(full):
                begins = np.append(offsets[:-1][full], offsets[-1])
                for k in range(2):
                    digests[k, full] = np.add.reduceat(mix(shingles + np.uint64(k)), begins[:-1]).view(np.int64)
                coded[full] = [row.tobytes() for row in signatures(shingles, begins)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(sizes, pa.int64()), pa.array(digests[0]), pa.array(digests[1]), pa.array(coded, pa.binary())],
                ["id", "n_shingles", "digest_1", "digest_2", "signature"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        describe, f"id {kind}, n_shingles long, digest_1 long, digest_2 long, signature binary")


def _place_shingles(texts: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of each row (``id``, ``text``)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = distinct_shingles(batch.column("text"), SHINGLE_WORDS)
            coded = [shingles[offsets[k]: offsets[k + 1]].tobytes() for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(coded, pa.binary())], ["id", "shingles"])

    return texts.mapInArrow(place, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary")


def signature_index(percent: int) -> Index:
    """Finds signatures that agree on two thirds of what the similarity lets expect.

    A pair at the threshold is below that by chance at seven standard deviations only.
    """

    def build(points: list[bytes]) -> Callable[[bytes], np.ndarray]:
        coded = np.frombuffer(b"".join(points), "<u2").reshape(-1, BANDS * ROWS)
        return lambda point: np.flatnonzero((coded == np.frombuffer(point, "<u2")).mean(axis=1) >= percent / 150)

    return build


def find_near_duplicates(docs: DataFrame, threshold_percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``threshold_percent`` or more; a component's id is its smallest document
    id, and that document is kept. Texts with one to four words have one
    shingle, the whole text; null, empty and blank ones have none, are linked
    with nothing and kept. Rows that share an id are one document. A row
    without an id has no component and is kept.
    """
    described = stored(describe_sets(docs, id_column, text_column), "sets")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = described.select("id", F.col("signature").alias("point")).where("point is not null")
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("signature", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)))
    placed = find_components(texts, described, bands, lambda some: _place_shingles(some).join(signed, "id"), signature_index(threshold_percent), threshold_percent)
    result = described.select("id", "n_shingles").join(placed, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold_percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, of which one stays for each near-duplicate component.

    Of rows that share an id one stays; rows without an id all stay.
    """
    found = find_near_duplicates(docs, threshold_percent, id_column, text_column)
    kept = docs.join(found.where("not kept").select(id_column).distinct(), id_column, "left_anti")
    row = unused_name(docs)
    return kept.withColumn(row, F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())).dropDuplicates([id_column, row]).select(docs.columns)
