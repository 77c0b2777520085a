"""Window-style operators that stay distributed.

A window with no ``PARTITION BY`` moves every row to one task.  The
operators here either partition by a key, or run over an already aggregated
table whose size is bounded by the number of distinct keys, or (for global
positions and running totals) split the order into value ranges: each range
is numbered in its own task and a small table of range totals supplies the
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from tablekit.session import materialize


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    try:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    except Exception:
        return 200


def _range_bucket(df: DataFrame, key: str, buckets: int, descending: bool = False) -> DataFrame:
    """Tag rows with a range bucket of ``key`` from approximate quantile bounds.

    Equal keys always share a bucket, and buckets are ordered like the key.
    The bounds are one row of ``buckets - 1`` values, broadcast to the scan.
    """
    dtype = df.schema[key].dataType
    probe = F.col(key)
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        probe = F.unix_micros(F.col(key).cast("timestamp")) if not isinstance(dtype, DateType) else F.unix_date(F.col(key))
    elif not isinstance(dtype, NumericType):
        raise TypeError(f"range buckets need a numeric, date or timestamp key; {key!r} is {dtype.simpleString()}")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(probe.alias("__probe")).agg(
        F.percentile_approx("__probe", probs, 10000).alias("__bounds")
    )
    tagged = df.withColumn("__probe", probe).crossJoin(F.broadcast(bounds))
    bucket = F.size(F.filter(F.col("__bounds"), lambda b: b < F.col("__probe")))
    if descending:
        bucket = F.lit(buckets) - bucket
    return tagged.withColumn("__bucket", F.coalesce(bucket, F.lit(-1))).drop("__bounds", "__probe")


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    base: int = 0,
    name: str = "position",
    buckets: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Consecutive row numbers (from ``base``) in the order of ``order_by``.

    The first order key must be a named numeric, date or timestamp column; it
    is split into value ranges, each range is numbered by ``row_number`` in its
    own task, and the ranges' row counts (one small row per range) give each
    range's offset.  Ties beyond ``order_by`` are broken arbitrarily, so pass a
    unique key last when the numbering must be reproducible.
    """
    first = order_by[0]
    if not isinstance(first, str):
        raise TypeError("the first order key must be a column name")
    nb = _partitions(df, buckets)
    tagged = _range_bucket(df, first, nb, descending)
    orders = [F.col(c).desc() if (descending and isinstance(c, str)) else (F.col(c) if isinstance(c, str) else c) for c in order_by]
    local = tagged.withColumn("__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(*orders)))
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, (F.col("__offset") + F.col("__rn") - 1 + F.lit(base)).cast("long"))
        .drop("__bucket", "__rn", "__offset")
    )


def with_sorted_position(df: DataFrame, order_by: Sequence[str], base: int = 1, name: str = "position") -> DataFrame:
    """Consecutive row numbers (from ``base``) in ascending order of any columns, text included.

    Spark samples the keys to cut the order into ranges of about equal size, so rows
    that share a first key may still be split by the next one.  Each range is sorted and
    numbered in its own task and written once; the row counts of the ranges before it
    are then added.  The order is that of Spark (binary for text, nulls first).
    """
    row = F.monotonically_increasing_id()
    ranged = materialize(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("__row", row), "sorted-ranges")
    rows = ranged.withColumn("__range", F.shiftright("__row", 33)).withColumn("__within", F.col("__row").bitwiseAND(2**33 - 1))
    sizes = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return rows.join(F.broadcast(offsets), "__range").withColumn(name, F.col("__offset") + F.col("__within") + base).drop("__row", "__range", "__within", "__offset")


def hash_position(df: DataFrame, key: str, name: str = "position", buckets: int = 1024) -> DataFrame:
    """Consecutive numbers 0..n-1 in an arbitrary but reproducible order (by hash of ``key``, then ``key``).

    Used to deal rows round-robin into equal folds: hash buckets are numbered
    independently and offset by the (small) table of bucket sizes.  Their number
    is part of the order, so it does not follow any session setting.
    """
    tagged = df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = tagged.withColumn("__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(F.col(key))))
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
        .drop("__bucket", "__rn", "__offset")
    )


def running_total(df: DataFrame, order_col: str, value_col: str, name: str = "running", buckets: int | None = None) -> DataFrame:
    """Cumulative sum of ``value_col`` in ascending ``order_col`` order, rows with equal keys summed together.

    Expects one row per distinct ``order_col`` (aggregate first); computed per
    value range with range offsets, so no single task sees every row.
    """
    nb = _partitions(df, buckets)
    tagged = _range_bucket(df, order_col, nb)
    local = tagged.withColumn(
        "__local",
        F.sum(value_col).over(
            Window.partitionBy("__bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
        ),
    )
    sizes = tagged.groupBy("__bucket").agg(F.sum(value_col).alias("__s"))
    offsets = sizes.withColumn(
        "__offset", F.sum("__s").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, F.col("__offset") + F.col("__local"))
        .drop("__bucket", "__local", "__offset")
    )


def filter_group_size(df: DataFrame, keys: Sequence[str], min_rows: int, name: str | None = None) -> DataFrame:
    """Keep rows of groups with at least ``min_rows`` rows (optionally attaching the size as ``name``).

    The group sizes are aggregated (one row per group, partial aggregation
    map-side) and joined back, which needs no per-group window buffer even
    for a group holding a large share of the rows.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size")).where(F.col("__size") >= min_rows)
    out = df.join(sizes, on=list(keys), how="inner")
    return out.withColumnRenamed("__size", name) if name else out.drop("__size")


def runs_of_rows(df: DataFrame, group: str, order: str, value: str, name: str = "run") -> DataFrame:
    """Number the longest runs of neighbouring rows with the same ``value`` in each group, from 1.

    Rows are neighbours in the order of ``order``, which must be unique in a group.
    Both window steps share one partitioning and sort.
    """
    rows = Window.partitionBy(group).orderBy(order)
    begins = ~F.col(value).eqNullSafe(F.lag(value).over(rows)) | (F.row_number().over(rows) == 1)
    return df.withColumn("__begins", begins).withColumn(name, F.count_if("__begins").over(rows).cast("int")).drop("__begins")


def group_argmax(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows at their group's maximum of ``value``, ties kept.

    ``rank() = 1`` lets Spark insert a per-partition group limit before the
    shuffle (``WindowGroupLimit``), so each group ships only its leaders.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def ecdf(df: DataFrame, col: str, positive_only: bool = False, name: str = "ecdf") -> DataFrame:
    """One row per distinct non-null value with the fraction of rows at or below it.

    The value counts are written to the checkpoint folder once, since ranges,
    offsets and the total all read them.
    """
    values = df.select(F.col(col)).where(F.col(col).isNotNull())
    if positive_only:
        values = values.where(F.col(col) > 0)
    counts = materialize(values.groupBy(col).agg(F.count(F.lit(1)).alias("__n")), "value-counts")
    total = counts.agg(F.sum("__n").alias("__total"))
    cum = running_total(counts, col, "__n", name="__cum")
    return cum.crossJoin(F.broadcast(total)).select(
        F.col(col), (F.col("__cum") / F.col("__total")).alias(name)
    )


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, name: str = "share") -> DataFrame:
    """Group sums of ``value`` and each group's fraction of the overall sum."""
    sums = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    grand = sums.agg(F.sum("total").alias("__grand"))
    return sums.crossJoin(F.broadcast(grand)).withColumn(name, F.try_divide(F.col("total"), F.col("__grand"))).drop("__grand")


def rank_levels(df: DataFrame, key: str, value: str, stat: str = "avg", name: str = "rank") -> DataFrame:
    """Aggregate ``value`` per level of ``key`` and number the levels by the statistic, descending."""
    agg = df.groupBy(key).agg(getattr(F, stat)(value).alias(stat))
    w = Window.orderBy(F.col(stat).desc_nulls_last(), F.col(key).asc())
    return agg.withColumn(name, F.row_number().over(w).cast("int"))
