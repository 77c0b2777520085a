"""Sorting, top-k and row slices.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those are merged, so a top-k never sorts the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OrderKey = Column | str


def _keys(order_by: Sequence[OrderKey]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in order_by]


def sort_rows(df: DataFrame, keys: Sequence[OrderKey]) -> DataFrame:
    """Total order on several keys; state null placement explicitly in the keys (e.g. ``asc_nulls_last``)."""
    return df.orderBy(*_keys(keys))


def top_k(df: DataFrame, order_by: Sequence[OrderKey], k: int) -> DataFrame:
    """First ``k`` rows of an order (head, top-k or bottom-k)."""
    return df.orderBy(*_keys(order_by)).limit(int(k))


def tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Last ``n`` rows of an ascending order of named columns, returned in that order."""
    last = df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(int(n))
    return last.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])


def slice_rows(df: DataFrame, order_by: Sequence[OrderKey], start: int, stop: int) -> DataFrame:
    """Half-open positional slice ``[start, stop)`` of an order."""
    return df.orderBy(*_keys(order_by)).offset(int(start)).limit(max(int(stop) - int(start), 0))


def top_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is at least the n-th largest value: ties at the cut are all kept.

    The cut-off is the minimum of a top-n (one row), broadcast to a filter,
    so the full table is scanned twice but never sorted.
    """
    cutoff = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(int(n)).agg(
        F.min(value).alias("__cutoff")
    )
    return df.crossJoin(F.broadcast(cutoff)).where(F.col(value) >= F.col("__cutoff")).drop("__cutoff")


def concat_rows(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union keeping duplicates, matched by column name; missing columns become null."""
    out = df
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out
