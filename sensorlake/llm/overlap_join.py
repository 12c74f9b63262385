"""Documents with nearly the same word n-grams, found with count vectors in R-trees.

A document is its set of three-word shingles. The shingles are hashed into
groups, and the number in each group makes the document a point. The sum of two
points' smaller coordinates is never below the documents' common shingles, so
an R-tree over the points rules out most partners, whole boxes at a time, and
what remains is compared by full sets. The result is exact.

A tree over all documents would not fit in one task. Therefore documents
first meet in regions. Two linked documents differ in at most a known number of
shingles, D. If the shingles are also hashed into more than D regions, the two agree on
all shingles of at least one. Documents that do so in the same region share a
bucket, and each bucket has its own trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.similar_sets import Index, distinct_shingles, find_components
from sensorlake.llm.tables import stored
from sensorlake.llm.texts import mix, slices

SHINGLE_WORDS = 3
#: Groups whose counts are a document's coordinates.
GROUPS = 64
#: Points or boxes in one node of a tree.
NODE_SIZE = 32


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size, spare regions and regions of each class of set sizes, up to that of ``largest`` and the next.

    Linked sets are in the same class or in neighbouring ones, as each class is at
    least half as wide as its first size. The regions outnumber the shingles in which
    two sets of the class may differ by one more than the spare ones. Classes in
    which linked sets are equal have no regions.
    """
    if not 75 <= percent <= 100:
        raise ValueError(f"the similarity must be from 75 to 100 percent, not {percent}")
    firsts = [1]
    while firsts[-1] <= largest or len(firsts) < 3:
        firsts.append(max(firsts[-1] + 1, firsts[-1] * 3 // 2))
    firsts.append(max(firsts[-1] + 1, firsts[-1] * 3 // 2))
    firsts = np.array(firsts, np.int64)
    differ = (100 - percent) * 2 * (firsts[1:] - 1) // (100 + percent)
    spare = 1 + differ // 8
    return firsts[:-1], spare, np.where(differ > 0, differ + 1 + spare, 0)


def region_keys(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the regions of distinct shingle sets, with the offsets of each set's keys.

    A set has the regions of its class and, if a linked set may be in the next class,
    of that one. Regions with one shingle or none would bring many strangers
    together. They are left out of sets that have no more of them than there are
    spare regions: linked sets then still agree on another one.
    """
    sizes = np.diff(offsets)
    firsts, spare, regions = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(firsts, sizes, "right") - 1
    keys, owners = [], []
    for step in (0, 1):
        group = np.maximum(own, 0) + step
        here = (sizes > 0) & (regions[group] > 0) & (True if step == 0 else 100 * sizes >= percent * firsts[group])
        count = np.where(here, regions[group], 0)
        begin = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = here[owner]
        owner, chosen = owner[inside], shingles[inside]
        drawn = mix(chosen + np.uint64(1))
        region = begin[owner] + ((drawn >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(region, minlength=count.sum())
        sums = np.zeros(count.sum(), np.uint64)
        np.add.at(sums, region, drawn)
        owner = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(len(owner)) - begin[owner]
        light = held < 2
        kept = ~light | (np.bincount(owner[light], minlength=len(sizes)) > spare[group])[owner]
        code = mix(sums + mix((group[owner] * 0x100000000 + number + 1).astype(np.uint64)))
        keys.append(code[kept])
        owners.append(owner[kept])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def describe_sets(docs: DataFrame, percent: int) -> DataFrame:
    """``id``, set size, a 128-bit digest of the set and the keys of its regions, for each row (``id``, ``text``)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            shingles, offsets = distinct_shingles(batch.column("text"), SHINGLE_WORDS)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(k)), dtype=np.uint64)]) for k in (2, 3)]
            digests = [pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)) for total in sums]
            keys, begins = region_keys(shingles, offsets, percent)
            keys = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), *digests, keys], ["id", "n_shingles", "digest_1", "digest_2", "keys"])

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, digest_1 long, digest_2 long, keys array<long>")


def place_sets(docs: DataFrame) -> DataFrame:
    """``id``, ``point`` (the counts of all groups) and ``shingles`` of each row (``id``, ``text``)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            shingles, offsets = distinct_shingles(batch.column("text"), SHINGLE_WORDS)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            group = (mix(shingles) >> np.uint64(32)).astype(np.int64) % GROUPS
            points = np.bincount(owner * GROUPS + group, minlength=batch.num_rows * GROUPS).astype("<u4").reshape(-1, GROUPS)
            sets = [shingles[offsets[k]: offsets[k + 1]].tobytes() for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([p.tobytes() for p in points], pa.binary()), pa.array(sets, pa.binary())], ["id", "point", "shingles"])

    return docs.mapInArrow(place, f"id {docs.schema['id'].dataType.simpleString()}, point binary, shingles binary")


class CountTree:
    """An R-tree over points of counts, packed level by level."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent = points, percent
        self.sizes = points.sum(axis=1, dtype=np.int64)
        self.order = self._pack(np.arange(len(points)))
        # From the points up: largest coordinates and smallest size of each node.
        self.levels = [(points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > NODE_SIZE:
            corners, sizes = self.levels[-1]
            begins = np.arange(0, len(corners), NODE_SIZE)
            self.levels.append((np.maximum.reduceat(corners, begins), np.minimum.reduceat(sizes, begins)))

    def _pack(self, rows: np.ndarray) -> np.ndarray:
        """Order in which neighbours share nodes: halves split at the coordinate that varies most."""
        if len(rows) <= NODE_SIZE:
            return rows
        points = self.points[rows]
        rows = rows[np.argsort(points[:, np.argmax(points.var(axis=0))], kind="stable")]
        half = (len(rows) // NODE_SIZE + 1) // 2 * NODE_SIZE
        return np.concatenate([self._pack(rows[:half]), self._pack(rows[half:])])

    def search(self, point: np.ndarray) -> np.ndarray:
        """Rows whose summed coordinate minima with ``point`` allow the similarity."""
        size = int(point.sum(dtype=np.int64))
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, sizes = self.levels[depth]
            shared = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[(100 + self.percent) * shared >= self.percent * (size + sizes[nodes])]
            if depth:
                nodes = (nodes[:, None] * NODE_SIZE + np.arange(NODE_SIZE)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def count_index(percent: int) -> Index:
    """Trees over the points that ``place_sets`` gives."""

    def build(points: list[bytes]) -> Callable[[bytes], np.ndarray]:
        tree = CountTree(np.frombuffer(b"".join(points), "<u4").reshape(-1, GROUPS), percent)
        return lambda point: tree.search(np.frombuffer(point, "<u4"))

    return build


def join_by_overlap(docs: DataFrame, percent: int = 90, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their shingle sets, without regard to the case of A
    to Z, have a Jaccard similarity of ``percent`` or more; a component's id is the
    smallest document id in it. Texts with one or two words have one shingle, the
    whole text; null, empty and blank ones have none and are linked with
    nothing. Rows that share an id are one document with all their texts, and each
    gets a row; rows without an id have no component.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = stored(describe_sets(texts, percent), "sets")
    placed = find_components(texts, described, F.col("keys"), place_sets, count_index(percent), percent)
    result = described.select("id", "n_shingles").join(placed, "id", "left")
    return result.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
