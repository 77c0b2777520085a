"""Aggregations.  Spark splits each into a partial (map-side) and a final step,
so a hot key is pre-combined in every task before the shuffle.

Exact quantiles use Spark's ``percentile``, whose buffer is a map from each
distinct value to its count: memory grows with the distinct values of a
group, not with its rows, and partial maps are merged after the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from tablekit.session import materialize

_AGGS = {
    "count": lambda c: F.count(c),
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
    "median": F.median,
    "sd": F.stddev_samp,
    "count_distinct": F.count_distinct,
}


def _measure(spec: tuple[str, str | Column] | Column, alias: str) -> Column:
    if isinstance(spec, Column):
        return spec.alias(alias)
    fn, col = spec
    return _AGGS[fn](F.col(col) if isinstance(col, str) else col).alias(alias)


def summarize(df: DataFrame, measures: Mapping[str, tuple[str, str] | Column]) -> DataFrame:
    """Whole-table aggregates as one lazy row, e.g. ``{"n": ("count", "*"), "avg_x": ("mean", "x")}``."""
    return df.agg(*[_measure(spec, name) for name, spec in measures.items()])


def group_count(df: DataFrame, keys: Sequence[str], col: str | None = None, name: str = "n") -> DataFrame:
    """Rows per group, or non-null values of ``col`` per group."""
    return df.groupBy(*keys).agg((F.count(col) if col else F.count(F.lit(1))).alias(name))


def group_summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, tuple[str, str] | Column],
    having: Column | str | None = None,
) -> DataFrame:
    """Several aggregates per group with an optional ``HAVING`` predicate."""
    out = df.groupBy(*keys).agg(*[_measure(spec, name) for name, spec in measures.items()])
    return out.where(having) if having is not None else out


def group_numeric(df: DataFrame, keys: Sequence[str], fn: str = "mean") -> DataFrame:
    """Apply one aggregate to every numeric non-key column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[_AGGS[fn](F.col(c)).alias(c) for c in cols])


def median(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), approx: bool = False) -> DataFrame:
    """Interpolated median of each column, overall or per group (``approx`` for a bounded sketch)."""
    fn = (lambda c: F.percentile_approx(c, 0.5, 10000)) if approx else F.median
    aggs = [fn(F.col(c)).alias(f"median_{c}") for c in cols]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def count_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unique combinations of ``cols``."""
    return df.select(*cols).distinct()


def crosstab(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Two-way contingency table in long form, with zero cells.

    Cells are counted once and written to the checkpoint folder.  The levels of
    both columns come from that table; every pair of them is a row of the result.
    Nulls in either column are left out.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = materialize(kept.groupBy(row, col).agg(F.count(F.lit(1)).alias(name)), "crosstab")
    grid = cells.select(row).distinct().crossJoin(cells.select(col).distinct())
    return grid.join(cells, [row, col], "left").fillna(0, [name])


def quantiles(df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles interpolated at position ``1 + p(n - 1)`` of the sorted non-null values."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    arr = F.percentile(F.col(col).cast("double"), list(probs))
    agg = (df.groupBy(*keys) if keys else df.groupBy()).agg(arr.alias("__q"), F.count(col).alias("n"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def describe(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of each column, one row per column.

    One aggregation computes every statistic of every column; the single
    result row is then unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias(name),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("sd"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q1"),
            F.col(f"{c}__q")[1].alias("median"),
            F.col(f"{c}__q")[2].alias("q3"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return row.select(F.inline(F.array(*structs)))


def describe_levels(df: DataFrame, cols: Mapping[str, Column] | Sequence[str], top: int = 6, name: str = "column_name", other: str = "(Other)") -> DataFrame:
    """The ``top`` commonest levels of each categorical column plus an "other" row.

    Levels are ranked by count descending, then level ascending.  When a
    column has more than ``top + 1`` levels the rest are summed into one row
    at rank ``top + 1``; with exactly ``top + 1`` the last level is shown as
    itself.  ``cols`` may map names to expressions rendering the level text.
    """
    exprs = dict(cols) if isinstance(cols, Mapping) else {c: F.col(c).cast("string") for c in cols}
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias(name), v.alias("level")) for k, v in exprs.items()]))
    )
    counts = long.groupBy(name, "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(name).orderBy(F.col("n").desc(), F.col("level").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).withColumn(
        "n_levels", F.count(F.lit(1)).over(Window.partitionBy(name))
    )
    folded = ranked.withColumn(
        "level", F.when((F.col("rank") > top) & (F.col("n_levels") > top + 1), F.lit(other)).otherwise(F.col("level"))
    ).withColumn("rank", F.least(F.col("rank"), F.lit(top + 1)))
    return folded.groupBy(name, "rank", "level").agg(F.sum("n").alias("n")).select(
        name, F.col("rank").cast("int").alias("rank"), "level", F.col("n").cast("long").alias("n")
    )
