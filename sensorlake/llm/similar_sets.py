"""Components of documents with similar sets, from buckets in which linked ones meet.

Every method of finding candidates gives each document some keys, such that
linked documents share one. Those with a common key form a bucket. A bucket may
hold a large group of near copies, so its members are never compared all with all:

1. Copies with equal sets are folded into one document.
2. Each document meets the smallest id of all its buckets, which joins most
   groups of near copies into one component.
3. Buckets that still hold several components bring their members together
   block by block. Small descriptions of the sets (points) decide who may be similar;
   documents that they connect form a family.
4. The full sets of each family's documents of different components are
   compared, once for each family and not for each bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.tables import broadcast_if_small, sized, stored
from sensorlake.llm.texts import TextBatch, shingle_sets

#: Tasks over which a group of equal copies is spread.
COPY_TASKS = 16
#: Documents of a bucket on either side of a block.
BLOCK_DOCS = 2_000
#: Ids that are sent to every task; more are joined by a shuffle of the texts.
SMALL_ROWS = 4_000_000
#: Bytes of points or shingles in one task's share of the blocks, about.
SHARE_BYTES = 64_000_000

#: Made from the points of some documents, it finds those that may be similar to the document of a given point.
Index = Callable[[list[bytes]], Callable[[bytes], np.ndarray]]


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of ``words`` words, in rising order, with the offsets of the texts."""
    shingles, offsets = shingle_sets(TextBatch(texts, lower=True), words)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two rising lists of distinct shingles reach the similarity."""
    small, large = sorted((one, two), key=len)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = np.count_nonzero(large[at] == small)
    return 100 * both >= percent * (len(one) + len(two) - both)


def _partners(table: pa.Table, index: Index) -> Iterator[tuple[int, np.ndarray]]:
    """Each seeker's row with the rows of its block's hosts, in other components, that their points allow."""
    blocks, seeks, meets = (table.column(name).to_numpy() for name in ("block", "seeks", "meets"))
    component, ids = (np.unique(table.column(name).to_numpy(), return_inverse=True)[1] for name in ("component", "id"))
    points = table.column("point").to_pylist()
    order = np.lexsort((seeks, blocks))
    for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        cut = int(np.searchsorted(seeks[rows], True))
        hosts = rows[:cut]
        if not 0 < cut < len(rows):
            continue
        search = index([points[k] for k in hosts])
        for row in rows[cut:].tolist():
            found = hosts[search(points[row])]
            # Of two documents that both seek, the smaller one finds the other.
            yield row, found[(component[found] != component[row]) & (~meets[found] | (ids[found] > ids[row]))]


def _by_share(blocks: DataFrame, size: int, function, schema: str) -> DataFrame:
    """``function`` over groups of whole blocks, which have ``size`` bytes in all."""
    names = blocks.columns
    share = F.pmod(F.xxhash64("block"), F.lit(size // SHARE_BYTES + 1))
    return blocks.groupBy(share).applyInArrow(lambda table: function(table.select(names)), schema)


def find_families(blocks: DataFrame, sets: DataFrame, index: Index) -> DataFrame:
    """``key`` and ``id`` of documents that may be similar to one of another component, judged by their points.

    Documents that the bound connects share a key, so each is compared by its full
    set in one place, however many buckets it has. ``blocks`` is as for ``find_links``.
    """
    kind = blocks.schema["id"].dataType.simpleString()

    def connected(table: pa.Table) -> pa.Table:
        root = list(range(table.num_rows))

        def find(row: int) -> int:
            while root[row] != row:
                root[row] = row = root[root[row]]
            return row

        for row, found in _partners(table, index):
            for other in found.tolist():
                root[find(other)] = find(row)
        ends = [find(row) for row in range(table.num_rows)]
        linked = pa.table({"id": table.column("id"), "other": table.column("id").take(pa.array(ends, pa.int64()))})
        return linked.filter(pa.array([end != row for row, end in enumerate(ends)], pa.bool_()))

    blocks = stored(blocks, "blocks")
    points = sets.select("id", "point")
    size = blocks.join(sets.select("id", F.length("point").alias("bytes")), "id").agg(F.sum("bytes")).first()[0] or 0
    placed = blocks.join(points, "id").select(*blocks.columns, "point")
    links = stored(_by_share(placed, size, connected, f"id {kind}, other {kind}").distinct(), "allowed")
    return connected_components(links).select(F.col("component").alias("key"), "id")


def find_links(blocks: DataFrame, sets: DataFrame, index: Index, percent: int) -> DataFrame:
    """Links (``component``, ``other``) between components with similar members in a block.

    ``blocks`` has ``block``, ``id``, ``component``, ``seeks`` (each seeker
    meets all hosts, which have false there) and ``meets`` (the document of a
    host also seeks in the bucket).
    """
    kind = blocks.schema["id"].dataType.simpleString()

    def linked(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        name = table.column("component")
        component = np.unique(name.to_numpy(), return_inverse=True)[1]
        one, two, known = [], [], set()
        for row, found in _partners(table, index):
            for other in found.tolist():
                # One link between two components is enough.
                pair = min(component[row], component[other]), max(component[row], component[other])
                if pair not in known and similar(sets[row], sets[other], percent):
                    known.add(pair)
                    one.append(row)
                    two.append(other)
        return pa.table({"component": name.take(pa.array(one, pa.int64())), "other": name.take(pa.array(two, pa.int64()))})

    blocks = stored(blocks, "blocks")
    size = blocks.join(sets.select("id", F.length("shingles").alias("bytes")), "id").agg(F.sum("bytes")).first()[0] or 0
    placed = blocks.join(sets, "id").select(*blocks.columns, "point", "shingles")
    return stored(_by_share(placed, size, linked, f"component {kind}, other {kind}").distinct(), "links")


def _hubs(members: DataFrame) -> DataFrame:
    """Blocks in which each document meets the smallest id of all its buckets."""
    firsts = members.groupBy("key").agg(F.min("id").alias("first"))
    met = stored(members.join(firsts, "key").groupBy("id").agg(F.min("first").alias("hub")).where("id > hub"), "hubs")
    parts = met.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    hosts = parts.select(F.col("hub").alias("id"), "hub", F.lit(False).alias("seeks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    seekers = met.join(parts, "hub").select("id", "hub", F.lit(True).alias("seeks"), F.pmod(F.xxhash64("id"), "parts").alias("part"))
    both = hosts.unionByName(seekers)
    return both.select(F.xxhash64("hub", "part").alias("block"), "id", F.col("id").alias("component"), "seeks", F.lit(False).alias("meets"))


def _mixed(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks that bring the members of different components of a bucket together.

    Members of a bucket's largest component are hosts only; the others are
    hosts and also seek. A block has a part of either.
    """
    placed = members.join(found.select("id", "component", F.struct("members", "component").alias("rank")), "id")
    mixed = placed.groupBy("key").agg(F.min("rank").alias("least"), F.max("rank").alias("top"), F.count("*").alias("n")).where("least < top")
    placed = stored(placed.join(mixed.select("key", "top", "n"), "key").select("key", "id", "component", F.expr("rank < top").alias("meets"), "n"), "mixed")
    seeking = placed.where("meets").groupBy("key").agg(F.count("*").alias("n_seek"))
    placed = placed.join(seeking, "key").select(
        "key", "id", "component", "meets", F.ceil(F.col("n") / BLOCK_DOCS).alias("host_parts"), F.ceil(F.col("n_seek") / BLOCK_DOCS).alias("seek_parts"))
    draw = F.xxhash64("id", "key")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    hosts = placed.select("key", "id", "component", "meets", F.lit(False).alias("seeks"), F.pmod(draw, "host_parts").alias("host"), every("seek_parts").alias("seek"))
    seekers = placed.where("meets").select("key", "id", "component", "meets", F.lit(True).alias("seeks"), every("host_parts").alias("host"), F.pmod(draw, "seek_parts").alias("seek"))
    both = hosts.unionByName(seekers)
    return both.select(F.xxhash64("key", "host", "seek").alias("block"), "id", "component", "seeks", "meets")


def _merge(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` with the components joined that ``links`` connect, and each one's number of members."""
    merged = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    found = found.join(merged, "component", "left").select("id", F.coalesce("merged", "component").alias("component"))
    return sized(stored(found.join(found.groupBy("component").agg(F.count("*").alias("members")), "component"), "components_found"), 100_000)


def find_components(texts: DataFrame, described: DataFrame, keys: Column, place: Callable[[DataFrame], DataFrame], index: Index, percent: int) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable by links, of all documents with an id and a set.

    ``texts`` has ``id`` and ``text``. ``described`` is stored and has, for each
    of its rows, ``id``, ``n_shingles``, ``digest_1`` and ``digest_2`` (equal for equal sets only)
    and what ``keys`` needs, a list of keys. ``place`` gives rows of ``texts``
    their ``point`` and ``shingles``. Sets are linked if their Jaccard similarity
    is ``percent`` or more. Rows that share an id are one document with all their texts.
    """
    digest = ["n_shingles", "digest_1", "digest_2"]
    named = described.where("n_shingles > 0 and id is not null")
    # Each group's row goes to several tasks, so that a huge group of equal copies does not meet in one.
    groups = named.groupBy(*digest).agg(F.min("id").alias("copy_of"), F.count("*").alias("copies")).where("copies > 1")
    groups = groups.select(*digest, "copy_of", F.explode(F.sequence(F.lit(0), F.lit(COPY_TASKS - 1))).alias("share"))
    shares = named.select("id", *digest, F.pmod(F.xxhash64("id"), F.lit(COPY_TASKS)).cast("int").alias("share"))
    copies = shares.join(groups, [*digest, "share"], "left").select("id", F.coalesce("copy_of", "id").alias("copy_of"))
    copies = stored(copies, "copies")

    single = copies.where("id = copy_of").select("id").distinct()
    keyed = named.join(single, "id", "left_semi").select("id", F.explode(keys).alias("key"))
    repeated = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated_keys")
    members = stored(keyed.join(repeated, "key").distinct(), "members")
    # Near copies share many keys; of buckets with the same members one is enough.
    drawn = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members_{k}") for k in (0, 1)]
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), *drawn).where("n > 1")
    buckets = buckets.groupBy("n", "members_0", "members_1").agg(F.min("key").alias("key"))
    members = sized(stored(members.join(buckets.select("key"), "key"), "buckets"), 500_000)

    # Texts under one id may belong to several groups of copies.
    several = copies.groupBy("id").agg(F.min("copy_of").alias("other"), F.max("copy_of").alias("last")).where("other < last")
    same = stored(copies.join(several, "id").select(F.col("copy_of").alias("component"), "other"), "same_ids")

    candidates = stored(members.select("id").distinct(), "candidates")
    sets = stored(place(texts.join(broadcast_if_small(candidates, SMALL_ROWS), "id", "left_semi").distinct()), "points")
    nodes = candidates.union(same.select(F.explode(F.array("component", "other")))).distinct()
    found = _merge(nodes.withColumn("component", F.col("id")), find_links(_hubs(members), sets, index, percent).union(same))
    families = find_families(_mixed(members, found), sets, index)
    found = _merge(found, find_links(_mixed(families, found), sets, index, percent))

    placed = copies.join(found.select(F.col("id").alias("copy_of"), "component"), "copy_of", "left")
    return placed.groupBy("id").agg(F.min(F.coalesce("component", "copy_of")).alias("component_id"))
