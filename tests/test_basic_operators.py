"""Selections, filters, groupings, joins, orders and daily series on a few made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.functions import scalars as FS
from tablekit.operators import aggregate as A
from tablekit.operators import clean as P
from tablekit.operators import joins as J
from tablekit.operators import order as O

ROWS = [(1, "a", 2.0, "x.y"), (2, "a", None, "xzy"), (3, "b", 5.0, None), (4, None, 5.0, "x.z"), (4, None, 5.0, "x.z")]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "id int, k string, v double, t string").repartition(3)


def values(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.collect())


def test_filters(df):
    assert ids(P.filter_rows(df, "v > 2")) == [3, 4, 4]
    assert ids(P.filter_in(df, "k", ["a", "c"])) == [1, 2]
    assert ids(P.filter_contains(df, "t", "x.")) == [1, 4, 4]
    assert ids(P.filter_contains(df, "t", "x.", negate=True)) == [2]
    assert values(P.slice_range(df, "id", 2, 3, ["id"])) == [(2,), (3,)]


def test_missing_values_and_new_columns(df):
    assert ids(P.drop_missing(df)) == [1]
    assert ids(P.drop_missing(df, ["k"])) == [1, 2, 3]
    assert values(P.fill_missing(df, 0.5, ["v"]).where("id = 2").select("v", "k")) == [(0.5, "a")]
    assert values(P.derive(df, w=F.col("id") * 2, c="same").where("id = 3").select("w", "c")) == [(6, "same")]


def test_groupings(df):
    assert values(A.summarize(df, {"n": ("count", "*"), "m": ("mean", "v"), "d": ("count_distinct", "k")})) == [(5, 4.25, 2)]
    assert values(A.group_count(df, ["k"])) == values(A.group_count(df, ["k"], "id")) == [("a", 2), ("b", 1), (None, 2)]
    assert values(A.group_count(df, ["k"], "v")) == [("a", 1), ("b", 1), (None, 2)]
    assert values(A.group_summarize(df, ["k"], {"s": ("sum", "v")}, having="s > 2")) == [("b", 5.0), (None, 10.0)]
    assert values(A.count_distinct(df, ["k"], "v")) == [("a", 1), ("b", 1), (None, 1)]
    assert values(A.distinct_values(df, ["k", "v"])) == [("a", 2.0), ("a", None), ("b", 5.0), (None, 5.0)]
    assert values(A.quantiles(df, "v", [0.25, 0.5])) == [(4, *np.quantile([2, 5, 5, 5], [0.25, 0.5]))]


def test_joins(spark, df):
    names = spark.createDataFrame([("a", "first"), ("a", "again"), ("c", "none")], "k string, t string")
    assert values(J.inner_join(df, names, "k").select("id", "t_x", "t_y")) == [(1, "x.y", "again"), (1, "x.y", "first"), (2, "xzy", "again"), (2, "xzy", "first")]
    assert values(J.left_join(df.select("id", "k"), (names, "k")).where("id > 2").select("id", "t")) == [(3, None), (4, None), (4, None)]
    assert ids(J.semi_join(df, names, "k")) == [1, 2]
    assert ids(J.anti_join(df, names, "k")) == [3, 4, 4]
    assert values(J.unordered_pairs(df, "k", "id")) == [("a", 1, 2)]
    assert values(J.ordered_pairs(df, "k", "id").select("member_a", "member_b")) == [(1, 2), (2, 1)]


def test_orders(spark, df):
    assert [r["id"] for r in O.sort_rows(df, [F.col("v").desc_nulls_first(), "id"]).collect()] == [2, 3, 4, 4, 1]
    assert [r["id"] for r in O.top_k(df, [F.col("id").desc()], 3).collect()] == [4, 4, 3]
    assert values(O.concat_rows(df.select("id").where("id = 1"), spark.createDataFrame([(1, "z")], "id int, q string"))) == [(1, "z"), (1, None)]


def test_joined_text_skips_nulls(df):
    assert [r[0] for r in df.where("id < 4").orderBy("id").select(FS.join_text(["k", "t"], "-")).collect()] == ["a-x.y", "a-xzy", "b"]
