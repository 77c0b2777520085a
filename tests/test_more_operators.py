"""More small known cases for operators and column functions."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tablekit.functions import scalars as FS
from tablekit.operators import aggregate as A
from tablekit.operators import clean as P
from tablekit.operators import joins as J
from tablekit.operators import reshape as R
from tablekit.operators import windows as W


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("352 pages", "2016.07.01", '{"a": 1, "b": [1, 2]}', ["x", "y"], 8.0)],
        "pages string, d string, js string, arr array<string>, v double",
    )
    r = df.select(
        FS.leading_int("pages").alias("n"),
        FS.parse_date("d", "yyyy.MM.dd").alias("date"),
        FS.weekday_name(FS.parse_date("d", "yyyy.MM.dd")).alias("wd"),
        FS.json_fields("js", "a int, c string").alias("j"),
        FS.json_text("arr").alias("jt"),
        FS.first_item("arr").alias("f"),
        FS.log_scale("v", 2).alias("l2"),
        FS.ratio(F.lit(1), F.lit(0)).alias("r0"),
        FS.replace_all("d", r"\.", "-").alias("rep"),
        FS.convert(F.lit("abc"), "int").alias("bad"),
    ).first()
    assert r["n"] == 352 and r["date"] == dt.date(2016, 7, 1) and r["wd"] == "Friday"
    assert r["j"]["a"] == 1 and r["j"]["c"] is None
    assert r["jt"] == '["x","y"]' and r["f"] == "x" and r["l2"] == 3.0
    assert r["r0"] is None and r["rep"] == "2016-07-01" and r["bad"] is None
    empty = spark.createDataFrame([([],), (None,)], "arr array<string>").select(FS.first_item("arr")).collect()
    assert [x[0] for x in empty] == [None, None]


def test_positions_and_zipping(spark):
    left = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 2.0)], "k string, o double")
    right = spark.createDataFrame([(10, "x"), (20, "y")], "o int, v string")
    zipped = [tuple(r) for r in J.zip_columns(left.select("o", "k"), right.withColumnRenamed("o", "o2"), ["o"], ["o2"]).collect()]
    assert zipped == [(1.0, "b", 10, "x"), (2.0, "c", 20, "y"), (3.0, "a", None, None)]
    keys = spark.createDataFrame([(1,), (2,), (5,)], "pos long")
    got = {r["pos"]: r["v"] for r in J.join_on_position(keys, right, "pos", ["o"], base=1).collect()}
    assert got == {1: "x", 2: "y"}


def test_group_helpers(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 3, 4.0), ("b", 5, None)], "k string, x int, y double")
    means = {r["k"]: (r["x"], r["y"]) for r in A.group_numeric(df, ["k"], "mean").collect()}
    assert means == {"a": (2.0, 3.0), "b": (5.0, None)}
    share = {r["k"]: r["share"] for r in W.share_of_total(df, ["k"], "x").collect()}
    assert math.isclose(share["a"], 4 / 9) and math.isclose(share["b"], 5 / 9)
    ranks = {r["k"]: r["rank"] for r in W.rank_levels(df, "k", "x").collect()}
    assert ranks == {"b": 1, "a": 2}
    lead = W.group_argmax(df, ["k"], "x").collect()
    assert sorted((r["k"], r["x"]) for r in lead) == [("a", 3), ("b", 5)]
    big = W.filter_group_size(df, ["k"], 2, name="n").collect()
    assert {r["k"] for r in big} == {"a"} and all(r["n"] == 2 for r in big)
    masked = P.mask_cells(df, ["x"], lambda c: c > 1).collect()
    assert [r["x"] for r in masked] == [None, 3, 5]


def test_normalize_and_transpose(spark):
    df = spark.createDataFrame(
        [("m1", "T", ["g1", "g2", "g1"], ["US", "UK"]), ("m2", "U", None, [])],
        "id string, title string, genres array<string>, country array<string>",
    )
    out = R.normalize(df, "id", ["title"], {"genres": "genre"}, first_of={"country": "country"})
    assert {r["id"]: r["country"] for r in out["parent"].collect()} == {"m1": "US", "m2": None}
    assert sorted(tuple(r) for r in out["genres"].collect()) == [("m1", "g1"), ("m1", "g2")]
    wide = spark.createDataFrame([("r1", 1.0, 2.0), ("r2", 3.0, 4.0)], "k string, a double, b double")
    t = {r["column"]: (r["r1"], r["r2"]) for r in R.transpose(wide, "k").collect()}
    assert t == {"a": (1.0, 3.0), "b": (2.0, 4.0)}


def test_describe_matches_python(spark):
    vals = [1.0, 2.0, 4.0, 8.0, 16.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = A.describe(df, ["x"]).first()
    mean = sum(vals) / 5
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / 4)
    assert (r["n"], r["min"], r["q1"], r["median"], r["q3"], r["max"]) == (5, 1.0, 2.0, 4.0, 8.0, 16.0)
    assert math.isclose(r["mean"], mean) and math.isclose(r["sd"], sd)


def test_csv_month_first_dates(spark, tmp_path):
    from tablekit.sources.files import read_csv

    src = tmp_path / "c.csv"
    src.write_text("id,date\n1,04/14/1999\n2,bad\n", encoding="utf-8")
    df = read_csv(spark, str(src), "id bigint, date string", date_cols={"date": "MM/dd/yyyy"})
    got = {r["id"]: r["date"] for r in df.collect()}
    assert got[1].date() == dt.date(1999, 4, 14) and got[2] is None


def test_positions_need_an_ordered_numeric_key(spark):
    import pytest

    df = spark.createDataFrame([("b",), ("a",)], "k string")
    with pytest.raises(TypeError):
        W.with_position(df, ["k"])
