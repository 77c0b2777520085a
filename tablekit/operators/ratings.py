"""Ratings from the margins of meetings between two sides each, and from scores given by lenient and strict raters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablekit.operators.graph import connected_groups
from tablekit.session import materialize


def solve_ratings(a: np.ndarray, b: np.ndarray, n: np.ndarray, margin: np.ndarray, sides: int) -> np.ndarray:
    """Ratings of ``sides`` connected sides that fit the summed ``margin`` of ``n`` meetings of each pair best.

    Conjugate gradients on the normal equations, which are as sparse as the pairs and
    leave the mean of the ratings at 0.
    """
    rating = np.zeros(sides)
    rest = np.bincount(a, margin, sides) - np.bincount(b, margin, sides)
    step, size = rest.copy(), rest @ rest
    goal = size * 1e-26
    for _ in range(10 * sides):
        if size <= goal:
            break
        pull = n * (step[a] - step[b])
        turned = np.bincount(a, pull, sides) - np.bincount(b, pull, sides)
        scale = size / (step @ turned)
        rating += scale * step
        rest -= scale * turned
        size, before = rest @ rest, size
        step = rest + size / before * step
    return rating - rating.mean()


def margin_ratings(meetings: DataFrame, side: str, other: str, margin: str) -> DataFrame:
    """``side``, ``n_meetings`` and ``rating`` for everyone who met someone.

    The ratings minimise the squared difference between each meeting's ``margin``
    (positive if ``side`` was ahead) and the difference of the two ratings.  Only
    connected sides can be compared: in each connected group the ratings sum to 0.
    Give each meeting once, in either direction.

    Meetings are summed by pair first.  Each connected group is then solved in one task,
    which holds one row for each pair that met, however often it did.
    """
    ahead = F.col(side) < F.col(other)
    pairs = (
        meetings.where(F.col(side) != F.col(other))
        .select(F.least(side, other).alias("a"), F.greatest(side, other).alias("b"), F.when(ahead, F.col(margin)).otherwise(-F.col(margin)).cast("double").alias("m"))
        .groupBy("a", "b")
        .agg(F.count("m").alias("n"), F.sum("m").alias("m"))
        .where("n > 0")
    )
    grouped = pairs.join(connected_groups(pairs, "a", "b").withColumnRenamed("node", "a"), "a")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        names, codes = np.unique(np.concatenate((group["a"], group["b"])), return_inverse=True)
        a, b = np.split(codes, 2)
        n = group["n"].to_numpy()
        met = np.bincount(codes, np.tile(n, 2)).astype(np.int64)
        return pd.DataFrame({side: names, "n_meetings": met, "rating": solve_ratings(a, b, n, group["m"].to_numpy(), len(names))})

    schema = StructType([StructField(side, meetings.schema[side].dataType), *StructType.fromDDL("n_meetings long, rating double").fields])
    return grouped.groupBy("root").applyInPandas(solve, schema)


def fair_ratings(df: DataFrame, rater: str, rated: str, score: str, penalty: float = 5.0, tolerance: float = 1e-10) -> DataFrame:
    """Ratings corrected for how lenient each rater is: ``rated``, ``n``, ``mean`` and ``fair``.

    With m the mean of all scores, every rater gets a leniency u and everything rated a
    quality q that minimise the squares of ``score - m - u - q`` plus ``penalty`` times those
    of all u and q; ``fair`` is m + q.  Rows without a score are left out, and rows
    without a rater share one.

    Leniencies follow from qualities, so only qualities are searched for, by conjugate
    gradients.  A step sums up the pairs of rater and rated twice, stores one row for
    each thing rated, and sends two sums to Spark's driver.
    """
    known = df.where(F.col(score).isNotNull() & F.col(rated).isNotNull())
    # Prefixed, so that rows without a rater meet in joins.
    who = F.coalesce(F.concat(F.lit("="), F.col(rater).cast("string")), F.lit("")).alias("rater")
    pairs = known.groupBy(who, F.col(rated).alias("rated")).agg(F.count(score).alias("n"), F.sum(F.col(score).cast("double")).alias("total"))
    pairs = materialize(pairs, "rated-pairs")
    whole = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    above = F.sum(F.col("total") - whole * F.col("n"))

    def through_raters(totals: DataFrame) -> DataFrame:
        """What each rater's ``total``, shrunk by the penalty, adds up to over the things rated, as ``back``."""
        return pairs.select("rater", "rated", "n").join(totals.select("rater", (F.col("total") / (F.col("of") + penalty)).alias("u")), "rater").groupBy("rated").agg(F.sum(F.col("n") * F.col("u")).alias("back"))

    first = through_raters(pairs.groupBy("rater").agg(above.alias("total"), F.sum("n").alias("of")))
    own = pairs.groupBy("rated").agg(F.sum("n").alias("count"), F.sum("total").alias("sum"), above.alias("above"))
    weight = F.col("count") + penalty
    state = own.join(first, "rated").select("rated", "count", "sum", F.lit(0.0).alias("q"), (F.col("above") - F.col("back")).alias("rest"))
    state = materialize(state.withColumn("step", F.col("rest") / weight), "ratings")
    left = start = state.agg(F.sum(F.col("rest") * F.col("step"))).first()[0] or 0.0
    while left > tolerance**2 * start:
        met = pairs.join(state.select("rated", "step"), "rated").groupBy("rater").agg(F.sum(F.col("n") * F.col("step")).alias("total"), F.sum("n").alias("of"))
        moved = materialize(state.join(through_raters(met), "rated").withColumn("change", weight * F.col("step") - F.col("back")).drop("back"), "ratings")
        length = left / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        rest = F.col("rest") - length * F.col("change")
        before, left = left, moved.agg(F.sum(rest * rest / weight)).first()[0]
        state = moved.select("rated", "count", "sum", (F.col("q") + length * F.col("step")).alias("q"), rest.alias("rest"), (rest / weight + left / before * F.col("step")).alias("step"))
    return state.select(F.col("rated").alias(rated), F.col("count").alias("n"), (F.col("sum") / F.col("count")).alias("mean"), (F.col("q") + whole).alias("fair"))
