"""Removal of passages that an earlier document already holds.

A word is removed if it lies in a window of ``length`` consecutive words whose
sequence also starts in a document with a smaller id.  Windows are compared by
64-bit hashes of word hashes.  Shuffling all of them would cost several times the
corpus, so the work narrows in steps, none of which loses a repeated window:

1. Each window is represented by the smallest hash among the half-length runs
   inside it; equal windows have equal representatives.  Only representatives
   found in two documents matter.  A bitmap of fixed size tells them apart from
   most others; the more it fills up, the more windows take part below.
2. Neighbouring windows with the same representative form a stretch.  Equal
   stretches are reduced to one, that of the smallest document, before windows
   meet.  This happens in partial aggregations, so a passage that a large share
   of all documents holds is never gathered in one task.
3. The windows of the remaining stretches get the smallest document they occur in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.hashing import mixed, shingle_hashes, split_words, word_hashes
from tablekit.session import materialize

#: Words in a window, bits in the bitmap of shared representatives.
LENGTH, BITMAP_BITS = 50, 1 << 26


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _long_enough(text: str | None, length: int) -> np.ndarray:
    """Hashes of a text's words; empty for texts of less than ``length`` words."""
    words = split_words(text)
    return word_hashes(words if len(words) >= length else [])


def _least_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    half = length // 2
    return _sliding_min(shingle_hashes(hashes, half), length - half + 1)


def windows_of(text: str | None, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Hash and representative of every window of ``length`` words; empty for shorter texts."""
    hashes = _long_enough(text, length)
    return shingle_hashes(hashes, length), _least_runs(hashes, length)


def _representatives(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_least_runs(_long_enough(t, length), length)) for t in batch["text"]]
            yield pd.DataFrame({"h": np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64), "id": np.repeat(batch["id"].to_numpy(), [len(x) for x in found])})

    return run


def _bitmap(shared: DataFrame) -> np.ndarray:
    """Bits at the hashes ``h``; at most ``BITMAP_BITS / 64`` rows reach the driver."""
    slot = F.col("h").bitwiseAND(F.lit(BITMAP_BITS - 1))
    cells = shared.select(F.shiftright(slot, 6).alias("cell"), F.expr("shiftleft(1L, cast(h & 63 as int))").alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def stretches_of(text: str | None, bitmap: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each stretch whose representative is in the bitmap, and all their windows' hashes."""
    most = length + 1  # windows in a stretch; the first and the last then cover all its words, so they tell stretches apart
    windows, least = windows_of(text, length)
    edges = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    within = np.arange(len(least)) - np.repeat(edges, np.diff(edges, append=len(least)))
    starts = np.flatnonzero(within % most == 0)
    sizes = np.diff(starts, append=len(least))
    slot = least[starts] & np.uint64(BITMAP_BITS - 1)
    known = (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return starts[known], sizes[known], windows[np.repeat(known, sizes)]


def _stretches(shared, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches_of(text, shared.value, length) for text in batch["text"].to_pylist()]
            if not any(len(starts) for starts, _, _ in found):
                continue
            starts, sizes, windows = map(np.concatenate, zip(*found))
            ends = np.cumsum(sizes)
            keys = mixed(windows[ends - sizes] * np.uint64(3) + windows[ends - 1] * np.uint64(5) + sizes.astype(np.uint64))
            ids = np.repeat(batch["id"].to_numpy(), [len(x) for x, _, _ in found])
            lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), windows.view(np.int64))
            yield pa.RecordBatch.from_arrays([keys.view(np.int64), ids, starts.astype(np.int32), sizes.astype(np.int32), lists], ["stretch", "id", "start", "n", "windows"])

    return run


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Where windows of earlier documents recur: ``id`` and ``covered``, a list of (start, number of windows).

    Only documents with such windows are listed.  Rows without an id are left out.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spread = texts.mapInPandas(_representatives(length), "h long, id long").groupBy("h").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    shared = spark.sparkContext.broadcast(_bitmap(spread.where("a < b")))
    rows = materialize(texts.mapInArrow(_stretches(shared, length), "stretch long, id long, start int, n int, windows array<long>"), "stretches")

    kinds = rows.groupBy("stretch").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("windows", "id").alias("windows"))
    kinds = materialize(kinds, "stretches")
    each = kinds.select("stretch", "first", F.posexplode("windows").alias("at", "w"))
    owners = each.groupBy("w").agg(F.min("first").alias("owner"), F.max("first").alias("newest")).where("owner < newest")
    inner = each.join(owners, "w").where("owner < first").groupBy("stretch").agg(F.array_sort(F.collect_set("at")).alias("inner"))
    verdicts = kinds.select("stretch", "first", "last").join(inner, "stretch", "left").where("first < last or inner is not null").select("stretch", "first", "inner")
    spans = F.when(F.col("id") > F.col("first"), F.array(F.struct(F.col("start").alias("start"), F.col("n")))).otherwise(
        F.transform("inner", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("n")))
    )
    return rows.drop("windows").join(verdicts, "stretch").select("id", spans.alias("spans")).where("spans is not null").groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("covered"))


def kept_words(text: str | None, covered, length: int = LENGTH) -> tuple[int, list[bytes]]:
    """Number of words in a text, and the words outside the windows that ``covered`` lists."""
    words = split_words(text)
    if covered is None or not len(covered):
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.array([s["start"] for s in covered])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + np.array([s["n"] for s in covered]) + length - 1, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs``, and in ``covered_spans`` the windows to remove (null if none)."""
    found = repeated_windows(docs, id_col, text_col, length).select(F.col("id").alias("covered_id"), F.col("covered").alias("covered_spans"))
    return docs.join(found, docs[id_col] == F.col("covered_id"), "left").drop("covered_id")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; texts without any stay as they are.

    In a text that loses words, the kept words are joined by single spaces.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(kept_words(t, s, length)[1]).decode("utf-8", "surrogatepass") for t, s in zip(texts, spans)], dtype=object)

    marked = with_spans(docs, id_col, text_col, length)
    text = F.when(F.col("covered_spans").isNull(), F.col(text_col)).otherwise(cut(text_col, "covered_spans"))
    return marked.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words that stay."""

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def summary(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()) for n, kept in map(kept_words, texts, spans)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_spans(docs).select("doc_id", summary("text", "covered_spans").alias("found")).select("doc_id", "found.*")
