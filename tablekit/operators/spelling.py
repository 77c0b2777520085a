"""Texts that differ in a few characters, found without comparing all pairs.

Two texts within two edits become equal once at most two characters are deleted from
each.  So short texts meet through hashes of what is left after such deletions.  Their
number grows with the square of the length; long texts are therefore cut into three
parts instead, one of which two edits must leave whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits between two texts of a pair.
EDITS = 2
#: Characters from which texts are compared by their parts.
LONG = 40


def tidy(col: str) -> Column:
    """Lower-cased text without spaces at its ends, and with single spaces within."""
    return F.regexp_replace(F.trim(F.lower(col)), " +", " ")


def _shortened(text: str) -> str:
    """Hashes of a text and of all that is left of it after one or two deletions."""
    once = f"concat(substring({text}, 1, i), substring({text}, i + 2))"
    twice = f"concat(substring({once}, 1, j), substring({once}, j + 2))"
    n = f"length({text})"
    return f"flatten(transform(sequence(0, {n}), i -> transform(sequence(i, greatest(i, {n} - 1)), j -> xxhash64({twice}))))"


def _parts(text: str, length: str, shift: str) -> str:
    """Hashes of the three parts of a text, cut as one of the given length is, each moved by ``shift``."""
    start = f"(k * {length}) div 3"
    size = f"((k + 1) * {length}) div 3 - {start}"
    return f"transform(sequence(0, 2), k -> xxhash64({length}, k, substring({text}, cast({start} + {shift} + 1 as int), cast({size} as int))))"


def near_equal_pairs(df: DataFrame, id_col: str, text_col: str, by: Sequence[str]) -> DataFrame:
    """Pairs of rows with equal ``by`` whose texts are at most two edits apart: ``a``, ``b`` (a < b) and ``edits``.

    An edit inserts, deletes or replaces one character.  Rows with a null text, id or key
    are in no pair.  If an id repeats, its pairs have the fewest edits of all its texts.

    Different texts are compared, not rows, so a name that very many rows share costs
    no more than another until its pairs are written out.
    """
    keys = [f"__{i}" for i in range(len(by))]
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(k) for c, k in zip(by, keys))).na.drop().distinct()
    texts = rows.select(*keys, "text").distinct()
    n = "length(text)"
    own = f"concat(if({n} <= {LONG + EDITS}, {_shortened('text')}, array()), if({n} > {LONG}, {_parts('text', n, '0')}, array()))"
    moved = f"flatten(transform(sequence({n} - {EDITS}, {n} + {EDITS}), l -> flatten(transform(sequence(-{EDITS}, {EDITS}), s -> {_parts('text', 'l', 's')}))))"
    sought = f"concat(if({n} <= {LONG + EDITS}, {_shortened('text')}, array()), if({n} > {LONG}, {moved}, array()))"
    left = texts.select(*keys, F.col("text").alias("one"), F.explode(F.array_distinct(F.expr(own))).alias("hash"))
    right = texts.select(*keys, F.col("text").alias("other"), F.explode(F.array_distinct(F.expr(sought))).alias("hash"))
    # a few bytes of text have hundreds of hashes, which the planner doesn't foresee: it must not send them to every task
    met = left.hint("merge").join(right, [*keys, "hash"]).where("one < other").select(*keys, "one", "other").distinct()
    near = met.withColumn("edits", F.levenshtein("one", "other", EDITS)).where("edits >= 0")
    first, second = (rows.withColumnsRenamed({"id": i, "text": t}).hint("merge") for i, t in (("x", "one"), ("y", "other")))
    unlike = near.join(first, [*keys, "one"]).join(second, [*keys, "other"]).where("x <> y").select("x", "y", "edits")
    alike = first.join(second.withColumnRenamed("other", "one"), [*keys, "one"]).where("x < y").select("x", "y", F.lit(0).alias("edits"))
    pairs = unlike.union(alike)
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.min("edits").alias("edits"))
