"""Reshaping and generators: explode, normalise nested records, stack/unstack, wide series."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.scalars import first_item, split_list


def explode_list(df: DataFrame, col: str, name: str | None = None, distinct: bool = False) -> DataFrame:
    """One row per non-null element of an array column; null and empty arrays give no rows."""
    name = name or col
    keep = [c for c in df.columns if c != col]
    out = df.select(*keep, F.explode(col).alias(name)).where(F.col(name).isNotNull())
    return out.distinct() if distinct else out


def split_explode(df: DataFrame, col: str, sep: str, default: str | None = None, name: str | None = None) -> DataFrame:
    """One row per item of a packed list split on the literal ``sep``.

    Pieces are kept exactly (no trimming; an empty string is one empty item).
    A null list gives one row with ``default`` when it is set, else no row.
    """
    name = name or col
    parts = split_list(col, sep)
    if default is not None:
        parts = F.coalesce(parts, F.array(F.lit(default)))
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(parts).alias(name))


def normalize(
    df: DataFrame,
    key: str,
    scalars: Sequence[str],
    lists: Mapping[str, str],
    first_of: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Nested records to a parent table and one bridge table per list column.

    ``lists`` maps a list column to the bridge's value column name; bridge rows
    are distinct ``(key, value)`` pairs, null elements skipped.  ``first_of``
    maps list columns to a parent column holding their first element.
    Returns ``{"parent": ..., <list column>: bridge, ...}``; all lazy.
    """
    firsts = {name: first_item(src).alias(name) for src, name in (first_of or {}).items()}
    parent = df.select(key, *scalars, *firsts.values())
    out = {"parent": parent}
    for src, value in lists.items():
        out[src] = explode_list(df.select(key, src), src, name=value, distinct=True)
    return out


def stack(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "name", value: str = "value", keep_null: bool = False) -> DataFrame:
    """Columns to ``(name, value)`` rows; missing values are dropped unless ``keep_null``."""
    out = df.unpivot(list(ids), list(cols), name, value)
    return out if keep_null else out.where(F.col(value).isNotNull())


def unstack(df: DataFrame, ids: Sequence[str], name: str, value: str, levels: Sequence[object] | None = None) -> DataFrame:
    """Inverse of :func:`stack`: one column per level of ``name``.

    Pass ``levels`` when known; otherwise Spark computes the distinct levels
    with one extra job.
    """
    grouped = df.groupBy(*ids)
    pivoted = grouped.pivot(name, list(levels)) if levels is not None else grouped.pivot(name)
    return pivoted.agg(F.first(value, ignorenulls=True))


def transpose(df: DataFrame, key: str, name: str = "column") -> DataFrame:
    """Swap rows and columns of a (small, aggregated) table: one row per original column.

    Unlike ``DataFrame.transpose`` there is no row cap; values are cast to
    double so that columns of mixed numeric types line up.
    """
    cols = [c for c in df.columns if c != key]
    long = df.select(F.col(key).cast("string").alias(key), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [key], cols, name, "value"
    )
    return long.groupBy(name).pivot(key).agg(F.first("value"))


def _date_of(column_name: str, prefix: str, fmt: str) -> _dt.date:
    return _dt.datetime.strptime(column_name[len(prefix):], fmt).date()


def date_columns(df: DataFrame, prefix: str = "d_", fmt: str = "%Y_%m_%d") -> list[tuple[str, _dt.date]]:
    """The date-named columns of a wide table with the date each names.

    Only the schema is read; no data is touched.
    """
    out = []
    for c in df.columns:
        if c.startswith(prefix):
            try:
                out.append((c, _date_of(c, prefix, fmt)))
            except ValueError:
                continue
    return out


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def series_generator(pairs: Sequence[tuple[str, _dt.date]], date_name: str, value: str, value_sql: str = "{c}") -> str:
    """SQL generator turning date-named columns into ``(date, value)`` rows.

    Written as one SQL expression (``inline`` over an array of structs with
    literal dates) so that a table with hundreds of day columns is analysed
    once, instead of building hundreds of column objects one call at a time.
    """
    items = ", ".join(
        f"struct(DATE'{d.isoformat()}' AS {_q(date_name)}, {value_sql.format(c=_q(c))} AS {_q(value)})" for c, d in pairs
    )
    return f"inline(array({items}))"


def wide_to_series(
    df: DataFrame,
    id_col: str,
    prefix: str = "d_",
    fmt: str = "%Y_%m_%d",
    value: str = "value",
    date_name: str = "date",
    value_sql: str = "{c}",
) -> DataFrame:
    """Date-named columns to ``(id, date, value)`` rows.

    The dates are parsed once from the column names and become literals, so
    each row only pairs a literal with a cell, inside the scan's code-generated
    stage.  ``value_sql`` optionally transforms each cell, with ``{c}``
    standing for the column (e.g. ``CASE WHEN {c} > 0 THEN log10({c}) END``).
    """
    pairs = date_columns(df, prefix, fmt)
    if not pairs:
        raise ValueError(f"no columns named {prefix}<date>")
    return df.selectExpr(_q(id_col), series_generator(pairs, date_name, value, value_sql))


def row_stats(cols: Sequence[str]) -> tuple[Column, Column]:
    """Sum and mean across columns of one row; null when any input is null.

    Folds an array with ``aggregate`` (one SQL expression) instead of building
    a deep ``+`` tree.
    """
    arr = ", ".join(f"CAST({_q(c)} AS BIGINT)" for c in cols)
    total = F.expr(f"aggregate(array({arr}), CAST(0 AS BIGINT), (acc, x) -> acc + x)")
    return total, total / F.lit(len(cols))
