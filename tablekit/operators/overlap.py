"""Sets with the most similar members, for many sets of very different sizes.

Counting shared members pair by pair costs the square of the number of sets that a
member belongs to.  These pairs are never written or moved.  The sets are dealt over
blocks, every block gets the list of sets of each member that occurs in it, once, and
its task counts the pairs a few sets at a time and keeps only the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.windows import with_sorted_position
from tablekit.session import materialize

#: Members of sets in a block on average; small tables are dealt over up to ``BLOCKS`` smaller ones.
BLOCK_ROWS, BLOCKS = 250_000, 32
#: Pairs that a task counts at once.
PAIRS = 2_000_000
#: Members beyond which a set is dealt over all blocks, which then return all its counts.
LARGE = 10_000


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])


def _within(groups: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each row the number of chosen rows of its group before it; groups are in order."""
    before, starts = np.cumsum(chosen) - chosen, _starts(groups)
    return before - np.repeat(before[starts], np.diff(np.r_[starts, len(groups)]))


def _best_partners(batches: Iterator[pa.RecordBatch], k: int, large: int, together: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` most similar partners of each set in a block, or all partners of a large set.

    A row holds the sets of the block with a certain member (``items``, ``sizes``) and
    sets anywhere with that member (``others``, ``other_sizes``).  About ``together``
    pairs are counted at once.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    items, sizes, others, other_sizes = (table[c].combine_chunks() for c in ("items", "sizes", "others", "other_sizes"))
    lengths = others.value_lengths().to_numpy()
    begins = np.cumsum(lengths, dtype="int64") - lengths
    # partners are numbered by size, then name: of those that share one member with a set, the first are the best
    names, first, at = np.unique(others.flatten().to_numpy(), return_index=True, return_inverse=True)
    size_of = other_sizes.flatten().to_numpy()[first]
    order = np.lexsort((names, size_of))
    place = np.empty(len(order), "int64")
    place[order] = np.arange(len(order))
    at, names, size_of = place[at], names[order], size_of[order].astype("int64")

    item, row = items.flatten().to_numpy(), np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
    by_item = np.argsort(item, kind="stable")
    item, row, size = item[by_item], row[by_item], sizes.flatten().to_numpy()[by_item].astype("int64")
    heads = _starts(item)
    ends = np.r_[heads[1:], len(item)]
    pairs = np.cumsum(np.add.reduceat(lengths[row], heads, dtype="int64"))
    cuts = _starts(pairs // together)
    for start, end in zip(cuts, np.r_[cuts[1:], len(heads)]):
        part = slice(heads[start], ends[end - 1])
        width = lengths[row[part]]
        number = np.repeat(np.arange(end - start), ends[start:end] - heads[start:end])
        listed = np.arange(width.sum()) + np.repeat(begins[row[part]] - np.cumsum(width, dtype="int64") + width, width)
        code, n = np.unique(np.repeat(number, width) * len(names) + at[listed], return_counts=True)
        own, other = np.divmod(code, len(names))
        its_name, its_size = item[heads[start:end]][own], size[heads[start:end]][own]
        whole = its_size > large
        keep = (names[other] != its_name) & (whole | (n > 1) | (_within(own, (n == 1) & (names[other] != its_name)) < k))
        own, other, n, its_name, its_size, whole = (x[keep] for x in (own, other, n, its_name, its_size, whole))
        if not len(own):
            continue
        best = np.lexsort((names[other], -n / (its_size + size_of[other] - n), own))
        best = best[whole[best] | (_within(own[best], np.ones(len(best), "int64")) < k)]
        columns = its_name[best], names[other[best]], its_size[best], size_of[other[best]], n[best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "size", "other_size", "n"])


def most_similar_sets(rows: DataFrame, item: str, member: str, k: int = 10, crowded: int = 1000) -> DataFrame:
    """For every ``item`` the ``k`` others whose ``member`` values overlap most with its own.

    Similarity is the number of shared members over the number in either set; equals
    are ordered by name.  Returns ``item``, ``rank``, ``other``, ``n_shared`` and
    ``similarity``; an item without a shared member has no row.  Repeated rows change
    nothing and rows with a null are ignored.

    The items of a member of more than ``crowded`` are listed in several rows.
    """
    owned = rows.select(F.col(item).alias("item"), F.col(member).alias("member")).where("item is not null and member is not null").distinct()
    owned = materialize(owned, "sets")
    n_rows = owned.count()
    blocks = max(1, min(BLOCKS, n_rows // 5000), -(-n_rows // BLOCK_ROWS))
    named = with_sorted_position(owned.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("size")), ["item"], name="no")
    nth = F.row_number().over(Window.partitionBy("member").orderBy("no"))
    held = owned.join(named, "item").select("member", F.col("no").cast("int").alias("no"), "size").withColumn("part", F.floor((nth - 1) / crowded))
    lists = held.groupBy("member", "part").agg(F.collect_list("no").alias("others"), F.collect_list("size").alias("other_sizes"))
    block = F.pmod(F.xxhash64("no", F.when(F.col("size") > LARGE, F.col("member"))), F.lit(blocks)).cast("int")
    here = held.groupBy("member", block.alias("block")).agg(F.collect_list("no").alias("items"), F.collect_list("size").alias("sizes"))
    met = here.join(lists, "member").where("size(others) > 1 or items <> others").select("block", "items", "sizes", "others", "other_sizes")
    best_partners = partial(_best_partners, k=k, large=LARGE, together=PAIRS)
    found = met.repartitionById(blocks, "block").drop("block").mapInArrow(best_partners, "a long, b long, size long, other_size long, n long")
    counted = found.groupBy("a", "b", "size", "other_size").agg(F.sum("n").alias("n_shared"))
    similarity = F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))
    best = Window.partitionBy("a").orderBy(F.col("similarity").desc(), "b")
    ranked = counted.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    of_a, of_b = named.select(F.col("no").alias("a"), F.col("item").alias(item)), named.select(F.col("no").alias("b"), F.col("item").alias("other"))
    return ranked.join(of_a, "a").join(of_b, "b").select(item, F.col("rank").cast("int").alias("rank"), "other", "n_shared", "similarity")
