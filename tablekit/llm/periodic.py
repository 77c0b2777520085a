"""Stretches of a text in which a sequence of words repeats at once (periodic runs).

A run of period q reads the same q words further on.  Two equal stretches that lie no
further apart than they are long, and that neither their left nor their right
neighbours extend, are a maximal pair, and together they cover exactly one run.  So
all runs come from the maximal pairs of a text: equal stretches are the intervals of
its LCP table (common prefixes of neighbouring suffixes in sorted order), and joining
an interval's parts from the bottom up, with positions listed by the word to their
left, yields the pairs without extending any of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.hashing import split_words

#: Words of the shortest run.
LEAST = 12

#: Words of short texts that are sorted together.
_TOGETHER = 1 << 17


def sorted_repeats(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stretch of ``least`` symbols may occur again, in the order of what follows them, and the
    number of symbols that each has in common with the next.

    Suffixes are ordered by prefix doubling.  A position leaves as soon as its prefix
    occurs once, so ordinary text takes a few short rounds.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    rank = np.append((np.cumsum(counts) - counts)[symbols], -1)
    open_ = np.flatnonzero(counts[symbols] > 1)
    length, levels, kept = 1, [rank.copy()], open_
    while len(open_):
        ahead = rank[np.minimum(open_ + length, n)]
        key = (rank[open_] << 32) + ahead + 1
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old = rank[open_]
        at = np.arange(len(open_))
        new_old = np.append(True, old[1:] != old[:-1])
        new_key = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new_key, at, 0))
        rank[open_] = old + first - np.maximum.accumulate(np.where(new_old, at, 0))
        single = new_key & np.append(new_key[1:], True)
        open_ = open_[~single]
        length *= 2
        if length <= least:
            kept = open_
        if len(open_):
            levels.append(rank.copy())
    kept = kept[np.argsort(rank[kept])]
    a, b = kept[:-1].copy(), kept[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a, n)] == levels[level][np.minimum(b, n)]
        a[same] += 1 << level
        b[same] += 1 << level
    return kept, np.append(a - kept[:-1], 0) if len(kept) else a


class _Places:
    """Positions of one stretch: all of them, and by the symbol to their left."""

    def __init__(self, place: int, left: int):
        self.all, self.by_left = [place], {left: [place]}

    def pairs(self, other: _Places, length: int) -> Iterator[tuple[int, int]]:
        """Pairs from both sides with different left symbols, at most ``length`` apart."""
        for left, places in other.by_left.items():
            for i in places:
                near = bisect_left(self.all, i - length)
                if near < len(self.all) and self.all[near] <= i + length:
                    for own_left, own in self.by_left.items():
                        if own_left != left:
                            for j in own[bisect_left(own, i - length) : bisect_right(own, i + length)]:
                                yield (i, j) if i < j else (j, i)

    def add(self, other: _Places) -> None:
        for left, places in other.by_left.items():
            own = self.by_left.setdefault(left, [])
            for i in places:
                insort(self.all, i)
                insort(own, i)


def maximal_pairs(symbols: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All ``(i, j, length)``: equal stretches from ``i`` and ``j > i``, not extendable to either side, at least
    ``least`` long and at most their length apart."""
    places, common = sorted_repeats(symbols, least)
    lefts = np.where(places > 0, symbols[places - 1], -1).tolist()
    intervals = []
    for place, left, shared in zip(places.tolist(), lefts, common.tolist()):
        part = _Places(place, left)
        while intervals and intervals[-1][0] >= shared:
            length, whole = intervals[-1]
            if len(part.all) > len(whole.all):
                part, whole = whole, part
                intervals[-1] = (length, whole)
            for i, j in whole.pairs(part, length):
                yield i, j, length
            whole.add(part)
            if length == shared:
                break
            part = intervals.pop()[1]
        else:
            if shared >= least:
                intervals.append((shared, part))


def runs(symbols: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``least`` symbols and two periods, by start, then period."""
    periods = {}
    for i, j, length in maximal_pairs(symbols, -(-least // 2)):
        stretch = i, length + j - i
        if stretch[1] >= least:
            periods[stretch] = min(j - i, periods.get(stretch, j - i))
    return sorted(((*stretch, period) for stretch, period in periods.items()), key=lambda run: (run[0], run[2]))


def _together(texts: list[list[bytes]], least: int) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text.  All are searched as one sequence in which no two texts share a symbol."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes) - sizes
    words = np.empty(sizes.sum(), object)
    words[:] = [word for text in texts for word in text]
    codes = pd.factorize(words)[0] * len(texts) + np.repeat(np.arange(len(texts)), sizes)
    found = runs(pd.factorize(codes)[0], least)
    ends = np.searchsorted([start for start, _, _ in found], starts + sizes)
    at = 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        yield [(i - start, length, period) for i, length, period in found[at:end]]
        at = end


def _collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by single spaces."""
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """The runs of every text and the text without their repetitions.

    Returns ``id_col``, ``runs`` (array of ``start``, ``length``, ``period`` in words,
    by start, then period) and ``collapsed``, the words that remain if each run keeps
    its first period only, joined by single spaces.  Words are separated by ASCII white
    space.  Null and empty texts have no runs and an empty ``collapsed``.  Each row is
    treated alone, so repeated ids and rows do no harm; an empty table gives an empty
    result.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        spans, rest, waiting, size = [], [], [], 0
        for k, text in enumerate(texts):
            waiting.append(split_words(text.as_py()))
            size += len(waiting[-1])
            if size >= _TOGETHER or k == len(texts) - 1:
                for words, found in zip(waiting, _together(waiting, least)):
                    spans.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    rest.append(_collapsed(words, found))
                waiting, size = [], 0
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(run)), pa.array(rest, pa.string())], ["runs", "collapsed"])

    return docs.select(F.col(id_col), search(F.col(text_col)).alias("found")).select(id_col, "found.runs", "found.collapsed")


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for rows of :func:`periodic_runs`.

    The longest run is the first of equals by start, then period; a text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        id_col, "n_runs", (-F.col("top.back")).alias("start"), "top.length", (-F.col("top.short")).alias("period"),
        F.expr("1000 * top.length div -top.short").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
