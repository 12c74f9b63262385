"""URL filtering with a bit-parallel wildcard automaton.

All rules are packed into one row of 64-bit words, one bit per pattern
position. Reading a character moves every pattern of every URL one step with
a shift, an AND against that character's mask and an OR for wildcards, so the
cost per character does not depend on how many rules share a machine word.

A URL is judged in canonical form: host (A-Z lower-cased) followed by path.
Pattern syntax: ``*`` matches any run of characters other than ``/``, ``**``
any run of characters; everything else stands for itself. A pattern must match
the whole canonical URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import TextBatch, slices


class SiteRule(NamedTuple):
    """A verdict for a host, its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Host words of link farms, betting, pharmacy and tracking sites.
BLOCKED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "click", "free-bets", "gambling",
    "loan", "loans", "payday", "pharma", "pills", "poker", "porn", "sex", "slots", "spam",
    "tracker", "tracking", "viagra", "warez", "xxx",
)


def host_word_globs(words: Sequence[str]) -> list[str]:
    """Globs for hosts with a label that is, starts with or ends with a word (set off by ``-``)."""
    globs = []
    for word in words:
        for label in (word, f"{word}-*", f"*-{word}"):
            globs += [f"{label}.**", f"*.{label}.**"]
    return globs


class GlobAutomaton:
    """All patterns as one multiword Shift-And automaton.

    Every pattern takes one bit for its start and one per literal character.
    A wildcard is a loop on the bit before it. Bits of one pattern never leak
    into the next because no character enters a start bit.
    """

    def __init__(self, patterns: Sequence[str]):
        enter: list[int] = [0] * 256
        loop: list[int] = [0] * 256
        start = accept = 0
        self.accepts = []
        bit = 0
        for pattern in patterns:
            raw = pattern.encode()
            start |= 1 << bit
            k = 0
            while k < len(raw):
                if raw[k: k + 1] == b"*":
                    anything = raw[k: k + 2] == b"**"
                    for c in range(256):
                        if anything or c != 0x2F:
                            loop[c] |= 1 << bit
                    k += 1 + anything
                else:
                    bit += 1
                    enter[raw[k]] |= 1 << bit
                    k += 1
            accept |= 1 << bit
            self.accepts.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.enter = np.stack([self._row(x) for x in enter])
        self.loop = np.stack([self._row(x) for x in loop])
        self.start = self._row(start)

    def _row(self, bits: int) -> np.ndarray:
        return np.frombuffer(bits.to_bytes(8 * self.words, "little"), np.uint64)

    def match(self, batch: TextBatch) -> np.ndarray:
        """Boolean matrix: does text i match pattern j as a whole?"""
        lengths = np.diff(batch.offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = batch.offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        active = len(order)
        for k in range(int(lengths[0]) if len(order) else 0):
            while lengths[active - 1] <= k:
                active -= 1
            char = batch.data[begins[:active] + k]
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.enter[char]) | (now & self.loop[char])
        found = np.empty((len(order), len(self.accepts)), bool)
        for j, bit in enumerate(self.accepts):
            found[order, j] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    urls: DataFrame,
    rules: Sequence[SiteRule],
    blocked: Sequence[str] = tuple(host_word_globs(BLOCKED_WORDS)),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Host, path, the deciding site rule and the verdict of every URL.

    The longest site rule that fits decides (the first listed among equally
    long ones). Without one, a URL that matches a ``blocked`` glob is blocked
    and any other is allowed, so null and malformed URLs, whose host and path
    are empty, are allowed. Every input row gives one output row.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    patterns = [p for r in ranked for p in (f"{r.name}**", f"*.{r.name}**")]
    automaton = GlobAutomaton([*patterns, *blocked])
    names = np.array([r.name for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [None], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "canonical", 1_000_000):
            found = automaton.match(TextBatch(batch.column("canonical")))
            fits = found[:, : len(patterns)].reshape(batch.num_rows, len(ranked), 2).any(axis=2)
            which = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(ranked) else 0, len(ranked))
            other = np.where(found[:, len(patterns):].any(axis=1), "block", "allow")
            verdict = np.where(which < len(ranked), verdicts[which], other)
            columns = [batch.column(c) for c in (id_column, "host", "path")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[which], pa.string()), pa.array(verdict, pa.string())],
                [id_column, "host", "path", "rule", "verdict"],
            )

    url = F.col(url_column)
    parts = urls.select(id_column, url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("canonical", F.concat("host", "path"))
    kind = parts.schema[id_column].dataType.simpleString()
    return parts.mapInArrow(judge, f"{id_column} {kind}, host string, path string, rule string, verdict string")
