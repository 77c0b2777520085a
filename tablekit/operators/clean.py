"""Projections, filters and missing-value handling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def project(
    df: DataFrame,
    cols: Sequence[str | int],
    rename: Mapping[str, str] | None = None,
    sort_names: bool = False,
) -> DataFrame:
    """Pick columns by name or 0-based position, rename some, optionally order them by name."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    if sort_names:
        names = sorted(names)
    out = df.select(*[F.col(f"`{n}`") for n in names])
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def derive(df: DataFrame, **exprs: Column | object) -> DataFrame:
    """Add or replace columns from expressions or constants."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def filter_in(df: DataFrame, col: ColumnOrName, values: Sequence[object]) -> DataFrame:
    """Keep rows whose value is in a literal list."""
    return df.where(_c(col).isin(list(values)))


def filter_contains(df: DataFrame, col: ColumnOrName, text: str, negate: bool = False) -> DataFrame:
    """Literal (not regex) substring test; null values are dropped either way."""
    test = _c(col).contains(F.lit(text))
    return df.where(~test if negate else test)


def slice_range(df: DataFrame, key: ColumnOrName, lo: object, hi: object, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``lo <= key <= hi`` (both ends included), optionally projected."""
    out = df.where(_c(key).between(lo, hi))
    return out.select(*cols) if cols else out


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in any listed column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, value: object, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with a constant (in columns of a matching type)."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def mask_cells(df: DataFrame, cols: Sequence[str], predicate: Callable[[Column], Column]) -> DataFrame:
    """Null the cells that fail ``predicate``; every row is kept."""
    return df.withColumns({c: F.when(predicate(F.col(c)), F.col(c)) for c in cols})


def encode_factor(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Integer codes 1, 2, ... for the distinct non-null values of ``col`` in sorted order.

    The level table is the distinct values only; it is ranked with a window
    over that (small) table and joined back, so no window runs over raw rows.
    """
    name = name or f"{col}_code"
    levels = (
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .withColumn(name, F.dense_rank().over(Window.orderBy(F.col(col).asc())).cast("int"))
    )
    return df.join(levels, on=col, how="left")


def cut(col: ColumnOrName, edges: Sequence[float]) -> tuple[Column, Column]:
    """Right-closed bins ``(a, b]`` over sorted ``edges``.

    Returns ``(lower, upper)`` columns; values at or below the lowest edge,
    above the highest edge, or null fall in no bin and give nulls.
    """
    c = _c(col)
    edges = sorted(edges)
    lower = None
    upper = None
    for a, b in zip(edges[:-1], edges[1:]):
        hit = (c > F.lit(a)) & (c <= F.lit(b))
        lower = F.when(hit, F.lit(float(a))) if lower is None else lower.when(hit, F.lit(float(a)))
        upper = F.when(hit, F.lit(float(b))) if upper is None else upper.when(hit, F.lit(float(b)))
    if lower is None:
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    return lower, upper
