"""Removal of byte strings that an earlier document has, too, by suffix arrays.

A string of ``MIN_BYTES`` bytes goes wherever a document with a smaller id
has it as well. To bring equal strings together, every string is named by the
smallest hash among its ``GRAM_BYTES``-byte substrings; neighbouring strings
mostly share that name and form one stretch. Names are counted first, so that
only stretches whose name occurs in several texts are cut out. The distinct
ones are dealt to tasks by name. Each task puts aside those that share no
string with another, going by hashes, and sorts the rest with a suffix array,
where equal strings lie side by side.

The suffix array is built by doubling: suffixes are grouped by their first
codes, and each sort of two neighbouring groups' ranks doubles the length that
is told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import broadcast_if_small, stored
from sensorlake.llm.texts import TextBatch, slices

#: Shortest string that is removed.
MIN_BYTES = 50
GRAM_BYTES = 16
#: Most strings in one stretch; a longer run with one name, such as a ruler of dashes, is cut into several.
STRETCH_STRINGS = 64
#: Slots of the filter for shared names: so many for each, which takes two, and at most so many in all (64 MB).
NAME_SLOTS, MAX_SLOTS = 16, 1 << 29
#: Slots in one row of Spark's bitmap functions.
BITMAP_SLOTS = 1 << 15
#: Rows of a table that is sent to every task; a larger one is joined by a shuffle.
SMALL_ROWS = 1_000_000
#: Bytes of stretches in one suffix array, about.
ARRAY_BYTES = 3_000_000
#: Places of one name from which on they may overfill a suffix array; their strings are grouped by hash, over all tasks.
COMMON_NAME = 50_000


def sort_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in ascending order of their first ``depth`` codes, and every start's rank.

    Suffixes that agree so far have one rank. Behind the end follow zeros.
    """
    rank = codes.astype(np.uint64)
    width, bits = 1, max(int(rank.max()).bit_length(), 1)
    while True:
        if width >= depth or 2 * bits > 64:
            order = np.argsort(rank)
            ordered = rank[order]
            steps = np.cumsum(ordered[1:] != ordered[:-1], dtype=np.uint64)
            rank[order[0]] = 0
            rank[order[1:]] = steps
            groups = int(steps[-1]) + 1 if len(steps) else 1
            if width >= depth or groups == len(rank):
                return order, rank
            bits = groups.bit_length()
        step = min(width, depth - width)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = rank << np.uint64(bits) | after
        width, bits = width + step, 2 * bits


def suffix_array(codes: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last code must be the only smallest one."""
    return sort_suffixes(np.array(codes), len(codes))[0].tolist()


def stretches(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``MIN_BYTES``-byte strings with one name: name, document, first start, number of starts."""
    total = len(batch.data) - MIN_BYTES + 1
    if total <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    at = np.arange(len(batch.data) - GRAM_BYTES + 1)
    least = batch.hash_spans(at, at + GRAM_BYTES)
    width, wanted = 1, MIN_BYTES - GRAM_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(total, bool)
    for k in range(1, MIN_BYTES):
        ends = batch.offsets[1:] - k
        inside[ends[(ends >= 0) & (ends < total)]] = False
    starts = np.flatnonzero(inside)
    names = (least[starts] >> np.uint64(16)).view(np.int64)  # 48 bits tell names apart and take less room
    docs = np.searchsorted(batch.offsets, starts, "right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    long = np.diff(np.append(first, len(starts))) > STRETCH_STRINGS
    if long.any():
        new |= (np.arange(len(starts)) - first[np.cumsum(new) - 1]) % STRETCH_STRINGS == 0
        first = np.flatnonzero(new)
    return names[first], docs[first], starts[first] - batch.offsets[docs[first]], np.diff(np.append(first, len(starts)))


def _shared_names(texts: DataFrame) -> DataFrame:
    """Names that occur in more than one text."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            names, docs, _, _ = stretches(TextBatch(batch.column("text")))
            order = np.lexsort((docs, names))
            names, docs = names[order], docs[order]
            first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
            last = np.append(first[1:], len(names))[: len(first)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(names[first]), pa.array(1 + (docs[first] < docs[last]), pa.int32())], ["name", "texts"])

    return texts.mapInArrow(name, "name long, texts int").groupBy("name").agg(F.sum("texts").alias("texts")).where("texts > 1").select("name")


def _name_filter(names: DataFrame) -> np.ndarray:
    """A bitmap with both slots of every name set; its size is bounded, and a few other names pass, too."""
    rows = min(names.count() * NAME_SLOTS, MAX_SLOTS) // BITMAP_SLOTS + 1
    slots = F.array(*(F.pmod(value, F.lit(rows * BITMAP_SLOTS)) + 1 for value in (F.col("name"), F.shiftright("name", 17))))
    names = names.select(F.explode(slots).alias("slot"))
    maps = names.groupBy(F.bitmap_bucket_number("slot").alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((rows, BITMAP_SLOTS // 8), np.uint8)
    for row, bits in maps.collect():
        bitmap[row - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _pass_filter(names: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Indexes of the names with both slots set."""
    passed = np.arange(len(names))
    for shift in (0, 17):
        slots = (names[passed] >> shift) % (8 * len(bitmap))
        passed = passed[(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)]
    return passed


def _cut_stretches(texts: DataFrame, shared: np.ndarray) -> DataFrame:
    """All stretches whose names pass the filter, with their places, bytes and a hash of the bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            part = TextBatch(batch.column("text"))
            names, docs, starts, counts = stretches(part)
            passed = _pass_filter(names, shared)
            if not len(passed):
                continue
            names, docs, starts, counts = names[passed], docs[passed], starts[passed], counts[passed]
            begins = part.offsets[docs] + starts
            ends = begins + counts + MIN_BYTES - 1
            raw = part.data.tobytes()
            rows = pa.array(docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(part.hash_spans(begins, ends).view(np.int64)), batch.column("id").take(rows), batch.column("digest").take(rows),
                 pa.array(starts, pa.int32()), pa.array([raw[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.binary())],
                ["name", "stretch", "id", "digest", "start", "bytes"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"name long, stretch long, id {kind}, digest long, start int, bytes binary")


def share_strings(parts: pa.Table) -> np.ndarray:
    """Whether each stretch has a string whose hash occurs again."""
    batch = TextBatch(parts.column("bytes").combine_chunks(), binary=True)
    starts = np.arange(max(len(batch.data) - MIN_BYTES + 1, 0))
    owner = np.repeat(np.arange(len(batch)), np.diff(batch.offsets))[: len(starts)]
    inside = batch.offsets[1:][owner] - starts >= MIN_BYTES
    starts, owner = starts[inside], owner[inside]
    hashes = batch.hash_spans(starts, starts + MIN_BYTES)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(batch), bool)
    found[owner[order[same]]] = True
    found[owner[order[same + 1]]] = True
    return found


def first_owners(parts: pa.Table) -> pa.Table:
    """For runs of strings in each stretch, the smallest id that has them, by a suffix array.

    A stretch of its own belongs to its first ``id`` as a whole. Runs that no
    id up to the stretch's ``last`` repeats are left out.
    """
    shared = share_strings(parts)
    own = parts.filter(pa.array(~shared))
    own = own.filter(pc.less(own.column("id"), own.column("last")))
    strings = pc.subtract(pc.binary_length(own.column("bytes")), MIN_BYTES - 1).cast(pa.int32())
    whole = pa.table({"stretch": own.column("stretch"), "begin": pa.array(np.zeros(len(own), np.int32)), "strings": strings, "owner": own.column("id")})
    parts = parts.filter(pa.array(shared))
    return pa.concat_tables([whole, _sorted_owners(parts)]) if len(parts) else whole


def _sorted_owners(parts: pa.Table) -> pa.Table:
    raw = parts.column("bytes").to_pylist()
    # No byte of UTF-8 is 255, so the codes fit a byte with 0 between stretches.
    codes = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8) + np.uint8(1)
    sizes = np.array([len(x) for x in raw])
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(raw)), sizes + 1)
    order, rank = sort_suffixes(codes, MIN_BYTES)
    order = order[(begins + sizes)[owner[order]] - order >= MIN_BYTES]
    heads = np.flatnonzero(np.append(True, rank[order[1:]] != rank[order[:-1]]))
    firsts, lasts = (parts.column(c).to_numpy() for c in ("id", "last"))
    ids, place = np.unique(np.concatenate([firsts, lasts]), return_inverse=True)
    least = np.empty(len(codes), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(place[owner[order]], heads), np.diff(np.append(heads, len(order))))
    starts = np.sort(order)
    new = np.ones(len(starts), bool)
    new[1:] = (owner[starts[1:]] != owner[starts[:-1]]) | (least[starts[1:]] != least[starts[:-1]])
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(starts)))
    at = starts[first]
    repeated = least[at] < place[len(raw):][owner[at]]
    at, lengths = at[repeated], lengths[repeated]
    return pa.table({
        "stretch": parts.column("stretch").take(pa.array(owner[at])), "begin": pa.array(at - begins[owner[at]], pa.int32()),
        "strings": pa.array(lengths, pa.int32()), "owner": pa.array(ids[least[at]], parts.schema.field("id").type),
    })


def _owners_by_hash(parts: DataFrame) -> DataFrame:
    """As ``first_owners``, for names too common for one task: each string is grouped by its hash."""
    strings = parts.select("stretch", "id", "bytes", F.explode(F.sequence(F.lit(1), F.length("bytes") - MIN_BYTES + 1)).alias("at"))
    cut = F.substring(F.col("bytes"), F.col("at"), F.lit(MIN_BYTES))
    strings = strings.select("stretch", "id", (F.col("at") - 1).alias("begin"), F.xxhash64(cut).alias("one"), F.hash(cut).alias("two"))
    owners = strings.groupBy("one", "two").agg(F.min("id").alias("owner"))
    return strings.join(owners, ["one", "two"]).select("stretch", "begin", F.lit(1).alias("strings"), "owner")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """For each stretch of ``texts``, the byte ``spans`` (start, end; they may overlap) that a text with a smaller id has, too."""
    places = stored(_cut_stretches(texts, _name_filter(stored(_shared_names(texts), "shared_names"))), "stretches", compression="zstd")
    common = places.groupBy("name").count().where(F.col("count") > COMMON_NAME).select("name")
    common = broadcast_if_small(stored(common, "common_names"), SMALL_ROWS)
    holders = F.min("id").alias("id"), F.max("id").alias("last"), F.first("bytes").alias("bytes")

    size = places.agg(F.sum(F.length("bytes"))).first()[0] or 0
    share = F.pmod(F.xxhash64("name"), F.lit(size // ARRAY_BYTES + 1)).alias("share")
    # Dealt by share at once, equal stretches meet without a shuffle of their own.
    dealt = places.join(common, "name", "left_anti").select(share, "stretch", "id", "bytes").repartition("share")
    kind = texts.schema["id"].dataType.simpleString()
    owners = dealt.groupBy("share", "stretch").agg(*holders).groupBy("share").applyInArrow(
        first_owners, f"stretch long, begin int, strings int, owner {kind}")
    by_hash = _owners_by_hash(places.join(common, "name", "left_semi").groupBy("stretch").agg(*holders))
    owners = stored(owners.union(by_hash), "string_owners")
    # A common stretch has many places and may have many runs, so its runs stay together.
    owners = owners.groupBy("stretch").agg(F.collect_list(F.struct("begin", "strings", "owner")).alias("runs"))
    found = places.select("stretch", "id", "digest", "start").join(owners, "stretch")
    earlier = F.filter("runs", lambda run: run["owner"] < F.col("id"))
    begin = F.col("start")
    spans = F.transform(earlier, lambda run: F.struct((begin + run["begin"]).alias("start"), (begin + run["begin"] + run["strings"] + MIN_BYTES - 1).alias("end")))
    return found.select("id", "digest", spans.alias("spans")).where(F.size("spans") > 0)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every document without the strings that an earlier one has.

    One row for each input row: the id, ``n_bytes`` of the UTF-8 text,
    ``n_removed`` bytes in ``n_spans`` maximal runs, and ``kept``, the other
    bytes in order (a cut may split a character). Strings are judged on the
    input, never across documents. Null texts count as empty; texts under
    ``MIN_BYTES`` bytes and rows without an id lose nothing. Rows that share
    an id do not affect each other.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    long = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= MIN_BYTES))
    # A copy of an earlier text goes as a whole and has no string of its own.
    sizes = long.select("id", "digest", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("sha"))
    firsts = sizes.groupBy("sha", "size").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    copied = stored(sizes.join(firsts, ["sha", "size"]).where("owner < id").select("id", "digest", "size").distinct(), "copied_texts")
    spans = repeated_spans(long.join(broadcast_if_small(copied, SMALL_ROWS), ["id", "digest"], "left_anti"))
    spans = spans.union(copied.select("id", "digest", F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))))
    # Rows that share id and text find the same spans.
    spans = stored(spans.groupBy("id", "digest").agg(F.flatten(F.collect_set("spans")).alias("spans")), "repeated_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, numbers = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = text.as_py().encode()
                change = np.zeros(len(raw) + 1, np.int64)
                if spans.is_valid:
                    starts, ends = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(change, starts, 1)
                    np.add.at(change, ends, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                numbers.append((len(raw), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in zip(*numbers, strict=True)), pa.array(kept, pa.binary())],
                [id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    joined = texts.join(broadcast_if_small(spans, SMALL_ROWS // 50), ["id", "digest"], "left")
    return joined.select("id", "text", "spans").mapInArrow(remove, f"{id_column} {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
