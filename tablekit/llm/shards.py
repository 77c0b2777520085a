"""Dividing a corpus into shards of nearly equal size without separating equal texts.

Documents are ordered by a hash of their text, so equal texts are neighbours and form
one group.  Shards are stretches of that order.  The smallest capacity for which the
groups fit into the shards is found by binary search, each capacity being checked
greedily.  The search needs the total size before a few points of the order only.
They come from sizes summed by hash prefix; where a point falls among several groups
with the same prefix, that prefix alone is summed again by a longer one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from heapq import nlargest
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.session import materialize

#: Bits of a text's hash, of the first prefix, and by which a prefix grows.
HASH_BITS, FIRST_BITS, MORE_BITS = 63, 12, 8

#: Prefixes that are summed again in one go, the largest first.
AT_ONCE = 256

#: Documents numbered in one task, on average.
NUMBERED_TOGETHER = 100_000


class Scale:
    """Total size before each known border between groups, in hash order.

    ``unsplit`` collects the prefixes in which a lookup fell among several groups, so
    that its answer may not be the closest border yet.
    """

    def __init__(self, sums: list[tuple[int, int, int, bool]]):
        """``sums`` holds the first hash, the prefix length, the size and whether it is one group, for each prefix."""
        self.sums = sorted(sums)
        self.at = [0, *accumulate(size for _, _, size, _ in self.sums)]
        self.unsplit = set()

    def _border(self, found: int, between: int, size: int) -> int:
        if self.at[found] != size and 0 <= between < len(self.sums) and not self.sums[between][3]:
            self.unsplit.add(between)
        return self.at[found]

    def below(self, size: int) -> int:
        """Last border with at most ``size`` before it."""
        found = bisect_right(self.at, size) - 1
        return self._border(found, found, size)

    def above(self, size: int) -> int:
        """First border with at least ``size`` before it."""
        found = bisect_left(self.at, size)
        return self._border(found, found - 1, size)

    def hash_at(self, border: int) -> int:
        """Smallest hash behind a border."""
        found = bisect_left(self.at, border)
        return self.sums[found][0] if found < len(self.sums) else 2**HASH_BITS - 1


def smallest_capacity(scale: Scale, shards: int) -> int:
    """The least size that lets ``shards`` stretches of whole groups hold everything."""
    total = scale.at[-1]
    low, high = -(-total // shards), total
    while low < high:
        middle, end = (low + high) // 2, 0
        for _ in range(shards):
            end = scale.below(end + middle)
        low, high = (low, middle) if end == total else (middle + 1, high)
    return low


def cuts(scale: Scale, shards: int) -> list[int]:
    """Borders between the shards: none exceeds the smallest capacity, and within it they are as even as can be.

    Each cut is the border closest to an equal share of what is left, as long as the
    rest still fits into the remaining shards.  So a group that is larger than a fair
    share sets the capacity without leaving other shards empty.
    """
    total, capacity = scale.at[-1], smallest_capacity(scale, shards)
    earliest = [total]
    for _ in range(shards - 1):
        earliest.append(scale.above(max(0, earliest[-1] - capacity)))
    start, found = 0, []
    for left in range(shards - 1, 0, -1):
        share = start + (total - start) // (left + 1)
        closest = min(scale.below(share), scale.above(share), key=lambda border: abs(border - share))
        if closest <= start:
            closest = scale.above(min(start + 1, total))
        start = min(max(closest, earliest[left], start), scale.below(start + capacity))
        found.append(start)
    return found


def _sums(groups: DataFrame, bits: int) -> list[tuple[int, int, int, bool]]:
    rest = HASH_BITS - bits
    sums = groups.groupBy(F.shiftright("hash", rest).alias("prefix")).agg(F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("single"))
    return [(row["prefix"] << rest, bits, row["size"], row["single"]) for row in sums.collect()]


def cut_hashes(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard but the first, for rows with ``hash`` and ``size``.

    At most ``AT_ONCE * 2**MORE_BITS`` sums reach the driver at a time.
    """
    scale = Scale(_sums(groups, FIRST_BITS))
    while True:
        borders = cuts(scale, shards)
        if not scale.unsplit:
            return [scale.hash_at(border) for border in borders]
        again = nlargest(AT_ONCE, scale.unsplit, key=lambda i: scale.sums[i][2])
        sums = [known for i, known in enumerate(scale.sums) if i not in set(again)]
        for bits in {scale.sums[i][1] for i in again}:
            rest = HASH_BITS - bits
            wanted = [scale.sums[i][0] >> rest for i in again if scale.sums[i][1] == bits]
            sums += _sums(groups.where(F.shiftright("hash", rest).isin(wanted)), min(bits + MORE_BITS, HASH_BITS))
        scale = Scale(sums)


def sharded(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its place there: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A document's size is the number of its UTF-8 bytes plus 1; null texts count as
    empty.  Equal texts share a shard, and the largest shard is as small as whole
    groups in hash order allow.  ``slot`` numbers a shard's documents from 0 without
    gaps.  Rows that share an id, or have none, are separate documents.  An empty
    table gives an empty result; with fewer groups than shards some stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).alias("hash"),
        ),
        "shards",
    )
    shard = sum((F.col("hash") >= cut).cast("int") for cut in cut_hashes(rows, shards)) if shards > 1 else F.lit(0)
    parts = rows.count() // NUMBERED_TOGETHER + 1
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("id", "hash"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    firsts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "hash"))
    return placed.withColumn("within", within).join(firsts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal size in bytes.

    ``grown_shard`` is null: with one more shard, documents may move between any two.
    """
    found = sharded(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
