"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A text's 64-bit fingerprint holds the majority of each bit over the hashes of
its word shingles.  Two fingerprints are linked if they differ in at most
``radius`` bits.  Candidates come from tables keyed by masked fingerprints; the
masks are built so that any ``radius`` bit positions are left out by at least
one mask, hence every linked pair shares a key in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import component_roots
from tablekit.session import materialize

_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text; ASCII letters are lower-cased, a text without words has 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in runs), np.dtype("<u8"), len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over bit ``positions`` of which at least one leaves out any given ``radius`` of them.

    Position k gets a non-zero vector of ``radius + 1`` bits; mask v holds the
    positions whose vector has an odd product with v.  The vectors of ``radius``
    positions cannot span the whole space, so some v is orthogonal to them all.
    """
    n = 2 ** (radius + 1)
    return [sum(1 << p for k, p in enumerate(positions) if ((k % (n - 1) + 1) & v).bit_count() % 2) for v in range(1, n)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def links_within(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the distinct fingerprints of one bucket into its components.

    Each component is one star around its first member, so a dense bucket yields
    fewer links than members.  Members leave the search once reached.
    """
    links, rest = [], prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ends = [root]
        while open_ends and len(rest):
            near = np.bitwise_count(rest ^ open_ends.pop()) <= radius
            if near.any():
                found = rest[near]
                links += [(root, x) for x in found]
                open_ends.extend(found)
                rest = rest[~near]
    return links


def _bucket_links(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = batch[["bucket", "key"]].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else np.array([0])
            prints = batch["print"].to_numpy().view(np.uint64)
            links = [x for a, b in zip(starts, starts[1:]) for x in links_within(prints[a:b], radius)]
            held = batch.iloc[starts[-1] :]
            yield _as_links(links)
        if held is not None:
            yield _as_links(links_within(held["print"].to_numpy().view(np.uint64), radius))

    return run


def _as_links(links: list[tuple[int, int]]) -> pd.DataFrame:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})


def _keyed(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and mask: the mask's number, the masked value, the fingerprint."""
    keys = F.array(*[F.struct(F.lit(i).alias("bucket"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in masks])
    return prints.select(F.explode(keys).alias("k"), "print").select("k.bucket", "k.key", "print")


def linked_fingerprints(prints: DataFrame, radius: int = 3, crowded: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct 64-bit ``print`` values within ``radius`` bits.

    Buckets with over ``crowded`` fingerprints are divided by a second covering
    of the bits that their mask leaves free.  No pair is lost, and what remains
    free bounds such a part to some ten thousand fingerprints.
    """
    masks = list(enumerate(covering_masks(list(range(64)), radius)))
    rows = _keyed(prints, masks)
    sizes = rows.groupBy("bucket", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(sizes, ["bucket", "key"])
    parts = [shared.where(F.col("n") <= crowded).select("bucket", "key", "print")]
    crowd = shared.where(F.col("n") > crowded)
    finer = []
    for i, mask in masks:
        free = [p for p in range(64) if not mask >> p & 1]
        finer.append(F.array(*[F.struct(F.lit(len(masks) * (i + 1) + j).alias("bucket"), F.col("print").bitwiseAND(F.lit(_signed(mask | m))).alias("key")) for j, m in enumerate(covering_masks(free, radius))]))
    parts.append(crowd.select(F.explode(F.element_at(F.array(*finer), F.col("bucket") + 1)).alias("k"), "print").select("k.bucket", "k.key", "print"))
    grouped = parts[0].union(parts[1]).repartition("bucket", "key").sortWithinPartitions("bucket", "key")
    return grouped.mapInPandas(_bucket_links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, ``print`` (long), ``component_id``.

    Documents with equal fingerprints count once in the search.  ``component_id``
    is the smallest id reachable over links (null if no member has an id).  Null
    and empty texts have fingerprint 0 and are linked like any other.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    prints = materialize(docs.select(F.col(id_col), prints_of(F.col(text_col)).alias("print")), "simhash")
    firsts = prints.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = component_roots(linked_fingerprints(firsts.select("print"), radius))
    joined = firsts.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = joined.join(groups, "root").select("print", "component_id")
    return prints.join(classes, "print").select(id_col, "print", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id of its near-duplicate group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
