"""Joins.  Strategy (broadcast, shuffle-hash, sort-merge) is left to Catalyst
and adaptive execution, which broadcast a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and split skewed partitions of
sort-merge joins at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.windows import with_position


def _suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if not clash:
        return left, right
    lsuf, rsuf = suffixes
    return (
        left.withColumnsRenamed({c: c + lsuf for c in clash}),
        right.withColumnsRenamed({c: c + rsuf for c in clash}),
    )


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on one or more keys; duplicate keys multiply; clashing names get suffixes."""
    keys = [on] if isinstance(on, str) else list(on)
    left, right = _suffixed(left, right, keys, suffixes)
    return left.join(right, on=keys, how="inner")


def left_join(left: DataFrame, *lookups: tuple[DataFrame, str | Sequence[str]], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left outer equi-joins chained over several lookup tables ``(table, on)``."""
    out = left
    for right, on in lookups:
        keys = [on] if isinstance(on, str) else list(on)
        out, right = _suffixed(out, right, keys, suffixes)
        out = out.join(right, on=keys, how="left")
    return out


def ordered_pairs(df: DataFrame, group: str, member: str, value: str | None = None) -> DataFrame:
    """Both ``(a, b)`` and ``(b, a)`` for every two different members of a group.

    An equi-join on ``group`` with an ``a != b`` residual; adaptive skew
    handling splits a very large group over several tasks.
    """
    cols = [group, member] + ([value] if value else [])
    a = df.select(*cols).withColumnsRenamed({member: "member_a", **({value: "value_a"} if value else {})})
    b = df.select(*cols).withColumnsRenamed({member: "member_b", **({value: "value_b"} if value else {})})
    return a.join(b, on=group).where(F.col("member_a") != F.col("member_b"))


def unordered_pairs(df: DataFrame, group: str, member: str) -> DataFrame:
    """Each unordered pair of different members of a group once, with ``member_a < member_b``."""
    a = df.select(group, F.col(member).alias("member_a"))
    b = df.select(group, F.col(member).alias("member_b"))
    return a.join(b, on=group).where(F.col("member_a") < F.col("member_b"))


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (``IN (subquery)``)."""
    return left.join(right, on=on, how="left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``."""
    return left.join(right, on=on, how="left_anti")


def join_on_position(left: DataFrame, right: DataFrame, key: str, order_by: Sequence[str], base: int = 1) -> DataFrame:
    """Match ``left[key]`` to the row number (from ``base``) of ``right`` in ``order_by`` order; other rows are dropped."""
    numbered = with_position(right, order_by, base=base, name="__position")
    return left.join(numbered, left[key] == numbered["__position"]).drop("__position")


def zip_columns(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Side-by-side concatenation by row position; the shorter side is padded with nulls."""
    lpos = with_position(left, left_order, name="__position")
    rpos = with_position(right, right_order, name="__position")
    return lpos.join(rpos, on="__position", how="full").orderBy("__position").drop("__position")
