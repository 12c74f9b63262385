"""Removal of lines repeated across a corpus, exactly or up to a few edits or words.

Equal lines are found by hash. Longer lines also match with up to
``max_edits`` edits: a line is split into ``max_edits`` + 1 segments, of which
at least one survives that many edits. Each line is indexed by its own
segments and looks up, in the index of lines of its length and slightly
shorter ones, every substring that such a segment could have become. In
the same way lines match with a changed word, or a few in long lines: there the
segments and shifts count words. Lines that meet are confirmed with a banded
edit distance over their characters or words.

Everything runs as DataFrame expressions. Hashes and positions are shuffled,
texts only where the documents with marked lines are too many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import broadcast_if_small, stored, unused_name

#: Shorter lines repeat by chance and are left alone.
MIN_CHARS = 20
#: Shorter lines must match exactly: their segments would meet by chance.
MIN_CHARS_EDITED = 60
#: Lines of fewer words must keep them all.
MIN_WORDS_CHANGED = 4
#: One word may differ, and one more for each so many words, up to a limit.
WORDS_PER_CHANGE, MAX_CHANGED = 40, 3
#: What a line of text has at least once.
WORD = r"[\p{L}\p{N}]"
#: Documents with marked lines that are sent to every task; more are joined by a shuffle.
SMALL_ROWS = 200_000
#: Keys (eight bytes each) that are sent to every task; more are joined by a shuffle.
SMALL_KEYS = 4_000_000


def changed_words(count: Column) -> Column:
    """How many words of a line with ``count`` words may be replaced, inserted or dropped."""
    return F.when(count < MIN_WORDS_CHANGED, 0).otherwise(F.least(F.floor(count / WORDS_PER_CHANGE) + 1, F.lit(MAX_CHANGED)).cast("int"))


def length_class(length: Column) -> Column:
    """The length rounded down to its three leading binary digits; changed_words is the same for a whole class."""
    digits = F.length(F.bin(length))
    return length - length % F.pow(F.lit(2), F.greatest(digits - 3, F.lit(0))).cast("int")


def segment_keys(line: Column, edits: int, words: bool = False) -> tuple[Column, Column, Column]:
    """Length classes of a line, hashes under which it is indexed, and those it looks up besides.

    Lines of a length class are cut into k + 1 segments of equal size, the first
    half of them placed from the start of the line, the others from its end. A
    script of k edits spares some segment i with i edits before it and at most
    k - i after it, so the former have moved by at most i places and the latter
    by at most k - i; other shifts need no look-up. A line also looks into the
    class below if edits could have led from there. With ``words``, ``line`` is
    an array of words, each edit changes one, and k is what ``changed_words``
    allows in the class, up to ``edits``; else k is ``edits``. The keys refer to
    the classes as a column ``word_classes`` or ``char_classes``.
    """
    length, cut = (F.size(line), F.slice) if words else (F.length(line), F.substr)

    def layout(base: Column) -> Column:
        k = changed_words(base) if words else F.lit(edits)
        return F.struct(length.alias("length"), base.alias("base"), k.alias("k"), F.floor(base / (k + 1)).cast("int").alias("size"))

    def places(k: int, shifted: tuple[bool, ...]) -> Column:
        """Segment and shift of each key for ``k`` edits."""
        found = [(i, shift) for i in range(k + 1) for shift in range(-min(i, k - i), min(i, k - i) + 1) if (shift != 0) in shifted]
        pairs = (F.struct(F.lit(i).alias("i"), F.lit(shift).alias("shift")) for i, shift in found)
        return F.array(*pairs).cast("array<struct<i:int,shift:int>>")

    def keys(of: Column, shifted: tuple[bool, ...]) -> Column:
        some = F.array().cast("array<struct<i:int,shift:int>>")
        for k in range(1, edits + 1) if words else (edits,):
            some = F.when(of["k"] == k, places(k, shifted)).otherwise(some)

        def key(place: Column) -> Column:
            i, size = place["i"], of["size"]
            begin = F.when(2 * i <= of["k"], size * i).otherwise(of["length"] - size * (of["k"] + 1 - i))
            return F.xxhash64(of["base"], i, F.lit(words), cut(line, begin + place["shift"] + 1, size))

        return F.transform(some, key)

    own = length_class(length)
    below = length_class(F.greatest(length - (changed_words(length) if words else edits), F.lit(0)))
    classes = F.struct(layout(own).alias("own"), F.when(below < own, layout(below)).alias("below"))
    at = F.col("word_classes" if words else "char_classes")
    none = F.array().cast("array<bigint>")
    lower = F.when(at["below"].isNotNull(), keys(at["below"], (False, True))).otherwise(none)
    return classes, keys(at["own"], (False,)), F.concat(keys(at["own"], (True,)), lower)


def few_words_differ(one: Column, two: Column) -> Column:
    """Whether two lines differ in no more words than the shorter one may."""
    one, two = F.split(one, " "), F.split(two, " ")

    def coded(words: Column, seed: int) -> Column:
        """Each word as one of a million characters, so that an edit changes a word."""
        code = F.transform(words, lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(0x100000)) + 0x10000), 8, "0"))
        return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")

    # Two words seldom share a character, and hardly ever under both seeds.
    allowed = changed_words(F.least(F.size(one), F.size(two)))
    same = [F.levenshtein(coded(one, seed), coded(two, seed), MAX_CHANGED).between(0, allowed) for seed in (0, 1)]
    return same[0] & same[1]


def edited_lines(lines: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """First places of lines within ``max_edits`` edits, or a few changed words, of a line that appears earlier."""
    char_classes, char_own, char_probes = segment_keys(F.col("line"), max_edits)
    word_classes, word_own, word_probes = segment_keys(F.col("words"), MAX_CHANGED, words=True)
    lines = lines.withColumn("words", F.split("line", " ")).withColumns({"char_classes": char_classes, "word_classes": word_classes})

    def side(own: bool, of_chars: Column, of_words: Column) -> Column:
        keys = F.when(F.length("line") >= MIN_CHARS_EDITED, F.concat(of_chars, of_words)).otherwise(of_words)
        return F.struct(F.lit(own).alias("own"), keys.alias("keys"))

    keys = lines.select("hash", "place", F.length("line").alias("chars"), F.size("words").alias("n_words"),
                        F.inline(F.array(side(True, char_own, word_own), side(False, char_probes, word_probes))))
    keys = keys.select("hash", "place", "chars", "n_words", "own", F.explode("keys").alias("key"))
    # Most keys belong to one line only. Those are found first, without the places, and left out.
    shared = keys.groupBy("key").agg(F.max("own").alias("own"), F.min("hash").alias("least"), F.max("hash").alias("most"))
    shared = stored(shared.where("own and least < most").select("key"), "shared_keys")
    keys = keys.join(broadcast_if_small(shared, SMALL_KEYS), "key")
    keys = stored(keys.groupBy("key", "own", "hash", "chars", "n_words").agg(F.min("place").alias("place")), "line_keys")
    index = keys.where("own").select("key", *(F.col(c).alias(f"other_{c}") for c in ("hash", "chars", "n_words")), F.col("place").alias("other"))
    near = (F.abs(F.col("chars") - F.col("other_chars")) <= max_edits) | (F.abs(F.col("n_words") - F.col("other_n_words")) <= MAX_CHANGED)
    # Two lines of equal length would meet from both sides.
    met = keys.join(index, "key").where(near & (F.col("hash") != F.col("other_hash")) & (~F.col("own") | (F.col("other") < F.col("place"))))
    met = met.select(F.greatest("place", "other").alias("later"), F.least("place", "other").alias("earlier")).distinct()
    met = stored(met, "line_pairs")

    places = met.select(F.inline(F.array("later", "earlier"))).groupBy("id").agg(F.collect_set("at").alias("places"))
    places = broadcast_if_small(stored(places, "line_places"), SMALL_ROWS)
    at = F.inline(F.transform("places", lambda k: F.struct(k.alias("at"), F.get(F.split("text", "\n"), k).alias("line"))))
    found = texts.join(places, "id").select("id", at).select(F.struct("id", "at").alias("place"), "line")
    found = stored(found.dropDuplicates(["place"]), "met_lines")
    pairs = met.join(found.select(F.col("place").alias("later"), F.col("line").alias("one")), "later")
    pairs = pairs.join(found.select(F.col("place").alias("earlier"), F.col("line").alias("two")), "earlier")
    edited = (F.least(F.length("one"), F.length("two")) >= MIN_CHARS_EDITED) & (F.levenshtein("one", "two", max_edits) >= 0)
    return pairs.where(edited | few_words_differ(F.col("one"), F.col("two"))).select("later.*")


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that already appeared, and how many each lost.

    The first place of a line, by document id and position, stays; it goes,
    too, if an earlier line differs by at most ``max_edits`` edits or the number
    of words that ``changed_words`` allows. Only lines
    of ``MIN_CHARS`` characters or more (``MIN_CHARS_EDITED`` for edited ones)
    are removed. All columns are kept; ``removed_lines`` is added or replaced.
    Null texts stay null. Rows that share an id are one document; rows without
    an id stay as they are.
    """
    docs = docs.drop("removed_lines")
    gone = unused_name(docs)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = texts.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.length("line") >= MIN_CHARS).select(F.struct("id", "at").alias("place"), "line", F.xxhash64("line", F.length("line"), F.hash("line")).alias("hash"))
    first = lines.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("places")).where("places > 1")
    again = lines.select("hash", "place").join(first, "hash").where("place <> first").select("place.*")
    edited = edited_lines(lines, texts, max_edits)
    removed = again.union(edited).groupBy("id").agg(F.collect_set("at").alias(gone))
    removed = broadcast_if_small(stored(removed.withColumnRenamed("id", id_column), "removed_lines"), SMALL_ROWS)

    split = F.split(text_column, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(gone))
    cleaned = F.array_join(F.transform(left, lambda k: F.get(split, k)), "\n")
    joined = docs.join(removed, id_column, "left")
    return joined.select(
        *(F.when(F.col(gone).isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == text_column else c for c in docs.columns),
        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"),
    )


def drop_leftovers(cleaned: DataFrame, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``cleaned`` without the documents that lost lines and have nothing of their own left.

    ``cleaned`` is the result of ``remove_repeated_lines`` for ``docs``. A
    document stays if it lost nothing, has a line of ``MIN_CHARS`` characters
    left, or a shorter one with a letter or digit that no earlier document has.
    """
    split = F.split(text_column, "\n")
    doubtful = (F.col("removed_lines") > 0) & ~F.exists(split, lambda line: (F.length(line) >= MIN_CHARS) & line.rlike(WORD))
    left = cleaned.where(doubtful).select(F.col(id_column).alias("id"), F.explode(split).alias("line")).where(F.col("line").rlike(WORD))
    left = broadcast_if_small(stored(left.distinct(), "short_lines"), SMALL_ROWS)
    short = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("first"), F.explode(split).alias("line")).where(F.length("line") < MIN_CHARS)
    first = short.join(left.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.min("first").alias("first"))
    own = left.join(first, "line").where("id = first").select("id").distinct()
    gone = cleaned.where(doubtful).select(F.col(id_column).alias("id")).distinct().join(own, "id", "left_anti")
    gone = broadcast_if_small(stored(gone.withColumnRenamed("id", id_column), "leftovers"), SMALL_ROWS)
    return cleaned.join(gone, id_column, "left_anti")
