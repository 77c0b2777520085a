"""Confidence band of a local quadratic trend.

Every fitted value is a weighted sum of all observations.  These weights form the
smoothing matrix, from which the degrees of freedom and the standard error follow.
Observations at the same position share a row and a column, and each task makes the
rows it needs, so the matrix is never stored or moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.regress import t_two_sided_p

#: Rows of the smoothing matrix that one task multiplies at a time.
BLOCK = 256
#: Most different positions: the degrees of freedom take the cube of their number in multiplications.
MOST_POSITIONS = 50_000


def smoother_rows(at: np.ndarray, x: np.ndarray, count: np.ndarray, near: int) -> np.ndarray:
    """Weight of one observation at each ``x`` in the trend at each point ``at``; NaN where no unique quadratic fits.

    ``near`` observations lie within the reach of a point, the last of them with weight 0.
    """
    away = np.abs(x - at[:, None])
    order = np.argsort(away, axis=1)
    last = (np.cumsum(count[order], axis=1) < near).sum(axis=1)
    reach = np.take_along_axis(away, np.take_along_axis(order, np.minimum(last, len(x) - 1)[:, None], 1), 1)
    reach = np.where((reach > 0) & (near > 0), reach, np.nan)
    u = (x - at[:, None]) / reach
    weight = np.clip(1 - np.abs(u) ** 3, 0, None) ** 3
    s0, s1, s2, s3, s4 = ((weight * u**k) @ count for k in range(5))
    one, two, three = s2 * s4 - s3 * s3, s2 * s3 - s1 * s4, s1 * s3 - s2 * s2
    whole = s0 * one + s1 * two + s2 * three
    whole = np.where(np.abs(whole) > 1e-10 * s0 * s2 * s4, whole, np.nan)[:, None]
    return weight * (one[:, None] + two[:, None] * u + three[:, None] * u * u) / whole


def t_quantile(share: float, dof: float) -> float:
    """The value that a Student's t variable stays below with probability ``share`` (above one half)."""
    low, high = 0.0, 1.0
    while t_two_sided_p(high, dof) > 2 * (1 - share):
        low, high = high, 2 * high
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided_p(middle, dof) > 2 * (1 - share) else (low, middle)
    return (low + high) / 2


def smooth_band(df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80, level: float = 0.95) -> DataFrame:
    """The trend of ``smooth`` with its confidence band: ``grid_index``, ``x``, ``fit``, ``lower``, ``upper``.

    Rows without x or y are left out; undefined values are null.  Observations are first
    summed up by position.  That summary is broadcast, and its size is checked: with more
    than ``MOST_POSITIONS`` different x this raises a ValueError (round x first).
    """
    spark = df.sparkSession
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).na.drop()
    by_x = pairs.groupBy("x").agg(F.count("y").alias("c"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count("y")).alias("spread"))
    found = by_x.limit(MOST_POSITIONS + 1).toPandas().sort_values("x")
    if len(found) > MOST_POSITIONS:
        raise ValueError(f"{x} has more than {MOST_POSITIONS} different values; round it first")
    schema = "grid_index int, x double, fit double, lower double, upper double"
    if not len(found):
        return spark.createDataFrame([], schema)
    place, count, mean = (found[c].to_numpy(float) for c in ("x", "c", "mean"))
    near, root = math.floor(span * count.sum()), np.sqrt(count)
    shared = spark.sparkContext.broadcast((place, count, mean))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, count, mean = shared.value

        def residual_rows(start: int) -> np.ndarray:
            part = slice(start, start + BLOCK)
            rows = -smoother_rows(place[part], place, count, near) * root[part, None] * root
            rows[np.arange(len(rows)), np.arange(len(rows)) + start] += 1
            return rows

        for batch in batches:
            for start in batch["id"]:
                own = residual_rows(start)
                squares = sum(float(((own @ residual_rows(other).T) ** 2).sum()) for other in range(0, len(place), BLOCK))
                # The rows are scaled by the roots of the counts, so these are the weighted residuals of the means.
                yield pd.DataFrame({"rss": [float(((own @ (root * mean)) ** 2).sum())], "trace": [float((own**2).sum())], "squares": [squares]})

    blocks = spark.range(0, len(place), BLOCK, numPartitions=-(-len(place) // BLOCK))
    total = blocks.mapInPandas(sums, "rss double, trace double, squares double").agg(
        *(F.sum(F.coalesce(c, F.lit(math.nan))) for c in ("rss", "trace", "squares"))  # one undefined fit leaves the band undefined
    ).first()
    repeated = count.sum() - len(place)
    rss, trace, squares = total[0] + found["spread"].sum(), total[1] + repeated, total[2] + repeated
    width = math.nan
    if trace > 1e-9 * count.sum():  # false for NaN too
        width = t_quantile((1 + level) / 2, trace**2 / squares) * math.sqrt(rss / trace)
    grid = np.linspace(place[0], place[-1], points) if len(place) > 1 else place

    def band(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, count, mean = shared.value
        for batch in batches:
            at = grid[batch["id"]]
            rows = smoother_rows(at, place, count, near)
            fit, half = rows @ (count * mean), width * np.sqrt(rows**2 @ count)
            yield pd.DataFrame({"grid_index": batch["id"].astype("int32"), "x": at, "fit": fit, "lower": fit - half, "upper": fit + half})

    result = spark.range(len(grid)).mapInPandas(band, schema)
    return result.select("grid_index", "x", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("fit", "lower", "upper")))
