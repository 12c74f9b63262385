"""Benchmark passages in documents, by greedy string tiling.

Five-word Karp-Rabin hashes of the benchmark items seed the search: a
document that shares one is compared with that item. Matching seeds in a row
form matches; the longest one is marked first, then the longest among the
words still unmarked, and so on. The marked share of an item tells how
much of it the document holds, in whatever order.

Documents never move: blocks of items of bounded size go to them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import TextBatch, ngrams, slices

#: Shortest match in words.
TILE_WORDS = 5
#: Share of an item's words that gives a document away.
MIN_COVERAGE = 0.5
#: Benchmark text sent to every task at a time.
BLOCK_BYTES = 16_000_000

Seeds = tuple[np.ndarray, np.ndarray, np.ndarray, list, np.ndarray]


def tile(places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches: (start in item, start in document, words).

    ``places`` pairs the positions of equal seeds in item and document. Of
    equally long matches the one earliest in the item, then in the document, wins.
    """
    heap, runs = [], defaultdict(list)
    for item, doc in places:
        runs[doc - item].append(item)
    for shift, starts in runs.items():
        starts.sort()
        begin = before = starts[0]
        for at in [*starts[1:], None]:
            if at != before + 1:
                heap.append((-(before - begin + TILE_WORDS), begin, begin + shift))
                begin = at
            before = at
    heapq.heapify(heap)
    in_item, in_doc, tiles = set(), set(), []
    while heap:
        length, item, doc = heapq.heappop(heap)
        free, parts = 0, []
        for k in range(-length + 1):
            if k < -length and item + k not in in_item and doc + k not in in_doc:
                free += 1
            else:
                if free >= TILE_WORDS:
                    parts.append((-free, item + k - free, doc + k - free))
                free = 0
        if parts == [(length, item, doc)]:
            tiles.append((item, doc, -length))
            in_item.update(range(item, item - length))
            in_doc.update(range(doc, doc - length))
        else:
            for part in parts:
                heapq.heappush(heap, part)
    return tiles


def seed_index(items: pa.Array, texts: pa.Array) -> Seeds:
    """Sorted seeds of the items with item number and position; item ids and lengths."""
    batch = TextBatch(texts, lower=True)
    offsets = batch.word_offsets()
    seeds, first = ngrams(batch.word_hashes(), offsets, TILE_WORDS)
    order = np.argsort(seeds, kind="stable")
    owner = np.searchsorted(offsets, first, "right") - 1
    return seeds[order], owner[order], (first - offsets[owner])[order], items.to_pylist(), np.diff(offsets)


def matches(texts: pa.Array, index: Seeds, min_coverage: float) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """(document, item, tiles) wherever a document covers enough of an item."""
    seeds, owners, positions, _, lengths = index
    batch = TextBatch(texts, lower=True)
    offsets = batch.word_offsets()
    runs, first = ngrams(batch.word_hashes(), offsets, TILE_WORDS)
    if not len(seeds) or not len(runs):
        return
    at = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
    hits = np.flatnonzero(seeds[at] == runs)
    docs = np.searchsorted(offsets, first[hits], "right") - 1
    shared = defaultdict(list)
    for doc, place, k, seed in zip(docs.tolist(), (first[hits] - offsets[docs]).tolist(), at[hits].tolist(), runs[hits], strict=True):
        while k < len(seeds) and seeds[k] == seed:
            shared[doc, int(owners[k])].append((int(positions[k]), place))
            k += 1
    for (doc, item), places in shared.items():
        # Distinct seeds bound what tiles can cover.
        if len({p for p, _ in places}) * TILE_WORDS >= min_coverage * lengths[item]:
            tiles = tile(places)
            if sum(t[2] for t in tiles) >= min_coverage * lengths[item]:
                yield doc, item, tiles


def benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> list[Broadcast]:
    """Seed indexes of all items, about ``BLOCK_BYTES`` of text in each."""
    items = benchmark.select(item_column, text_column).where(F.col(text_column).isNotNull())
    size = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    blocks = []
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64(item_column, text_column), F.lit(count)) == k).toArrow().combine_chunks()
        columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in block.columns]
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(seed_index(*columns)))
    return blocks


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
) -> DataFrame:
    """One row for each document and item of which it holds ``min_coverage`` or more.

    ``tiles`` lists the matches in words: start in the item, start in the
    document, length. Case is ignored. Items under five words and null or
    empty texts match nothing. Repeated rows of either table each count.
    """
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = (f"{id_column} {kinds[0]}, {item_column} {kinds[1]}, coverage double, "
              "tiles array<struct<item_start: int, doc_start: int, words: int>>")

    def search(block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())]))
            for batch in slices(batches, text_column):
                found = list(matches(batch.column(text_column), block.value, min_coverage))
                if found:
                    items, lengths = block.value[3:]
                    rows, which, tiles = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(id_column).take(pa.array(rows)), pa.array([items[k] for k in which]),
                         pa.array([sum(t[2] for t in ts) / int(lengths[k]) for k, ts in zip(which, tiles, strict=True)]),
                         pa.array([[dict(zip(("item_start", "doc_start", "words"), t, strict=True)) for t in ts] for ts in tiles], kind)],
                        [id_column, item_column, "coverage", "tiles"],
                    )

        return docs.select(id_column, text_column).mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, benchmark_blocks(benchmark, item_column, text_column)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, text_column: str = "text", item_column: str = "item_id",
) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    def search(docs: DataFrame, block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column):
                clean = np.ones(batch.num_rows, bool)
                clean[[doc for doc, _, _ in matches(batch.column(text_column), block.value, min_coverage)]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    return reduce(search, benchmark_blocks(benchmark, item_column, text_column), docs)
