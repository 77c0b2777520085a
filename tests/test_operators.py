"""Small known cases for the reusable operators and for reports built on hand-made tables."""

import datetime as dt
import glob
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablekit.operators import aggregate as A
from tablekit.operators import clean as P
from tablekit.operators import order as O
from tablekit.operators import reshape as R
from tablekit.operators import windows as W
from tablekit.sources import files as S


def test_cut_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 4.0, 4.01, 5.0]], "x double")
    lo, hi = P.cut("x", [0, 1, 2, 3, 4, 5])
    got = [r["u"] for r in df.select(hi.alias("u")).collect()]
    assert got == [None, 1.0, 4.0, 5.0, 5.0]


def test_top_with_ties(spark):
    df = spark.createDataFrame([(x,) for x in [9, 7, 7, 3]], "v int")
    assert sorted(r["v"] for r in O.top_with_ties(df, "v", 2).collect()) == [7, 7, 9]


def test_ecdf_positive_only(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 1.0, 4.0]], "v double")
    got = {r["v"]: r["ecdf"] for r in W.ecdf(df, "v", positive_only=True).collect()}
    assert got.keys() == {1.0, 4.0}
    assert math.isclose(got[1.0], 2 / 3) and got[4.0] == 1.0


def test_date_range_inclusive_steps(spark):
    got = [r["ts"] for r in S.date_range(spark, "2024-01-01", 3, end="2024-01-04").orderBy("ts").collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 4)]
    days = [r["ts"] for r in S.date_range(spark, "2024-01-30", 3).orderBy("ts").collect()]
    assert days[-1] == dt.datetime(2024, 2, 1)


def test_positions_are_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = sorted((r["k"], r["position"]) for r in W.with_position(df, ["k"], base=1, buckets=4).collect())
    assert [p for _k, p in got] == list(range(1, 1001))
    folds = W.hash_position(df, "k", buckets=3).select("position").collect()
    assert sorted(r[0] for r in folds) == list(range(1000))


def test_stack_unstack_round_trip(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 3.0, 4.0)], "id int, a double, b double")
    long = R.stack(df, ["id"], ["a", "b"])
    assert long.count() == 3
    back = R.unstack(long, ["id"], "name", "value", ["a", "b"]).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 1.0, None), (2, 3.0, 4.0)]


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p"), (None, "q")], "r string, c string")
    got = {(r["r"], r["c"]): r["n"] for r in A.crosstab(df, "r", "c").collect()}
    assert got == {("x", "p"): 1, ("x", "q"): 1, ("y", "p"): 1, ("y", "q"): 0}


def test_describe_levels_other_row(spark):
    rows = [(lv,) for lv, n in zip("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1]) for _ in range(n)]
    df = spark.createDataFrame(rows, "c string")
    got = sorted((r["rank"], r["level"], r["n"]) for r in A.describe_levels(df, ["c"]).collect())
    assert got[-1] == (7, "(Other)", 3)
    seven = df.where("c != 'h'")
    got7 = sorted((r["rank"], r["level"], r["n"]) for r in A.describe_levels(seven, ["c"]).collect())
    assert got7[-1] == (7, "g", 2)


def test_encode_factor_and_split_explode(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, None)], "id int, f string")
    codes = {r["id"]: r["f_code"] for r in P.encode_factor(df, "f").collect()}
    assert codes == {1: 2, 2: 1, 3: 2, 4: None}
    packed = spark.createDataFrame([(1, "Beer, Wine & Spirits"), (2, None), (3, "")], "id int, cats string")
    got = sorted((r["id"], r["cats"]) for r in R.split_explode(packed, "cats", ", ", default="Unknown").collect())
    assert got == [(1, "Beer"), (1, "Wine & Spirits"), (2, "Unknown"), (3, "")]


def test_tail_and_slice(spark):
    df = spark.range(10)
    assert [r["id"] for r in O.tail(df, ["id"], 3).collect()] == [7, 8, 9]
    assert [r["id"] for r in O.slice_rows(df, ["id"], 2, 5).collect()] == [2, 3, 4]


# -- sources: round trips through a fresh folder ------------------------------

def test_csv_null_tokens_and_json_lines(spark):
    work = tempfile.mkdtemp(prefix="tablekit-io-")
    src = os.path.join(work, "beers.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("id,name,abv,ibu\n1,Crème,0.065,35.0\n2,Plain, NA,-\n3,Odd,,x\n")
    df = S.csv_to_jsonl(spark, src, os.path.join(work, "out"), "id bigint, name string, abv double, ibu double", ("", "-", "NA"))
    rows = {r["id"]: (r["name"], r["abv"], r["ibu"]) for r in df.collect()}
    assert rows == {1: ("Crème", 0.065, 35.0), 2: ("Plain", None, None), 3: ("Odd", None, None)}
    lines = [json.loads(x) for f in glob.glob(os.path.join(work, "out", "*.json")) for x in open(f, encoding="utf-8")]
    assert {"id": 2, "name": "Plain", "abv": None, "ibu": None} in lines


def test_tsv_short_rows_and_quotes(spark):
    work = tempfile.mkdtemp(prefix="tablekit-io-")
    src = os.path.join(work, "c.tsv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('Country\tRegion\tPopulation\tArea\nA "q"\tR1   \t10\t5\nB\tR1   \t20\n')
    got = {r["Country"]: (r["Region"], r["Area"]) for r in S.read_tsv(spark, src, "Country string, Region string, Population double, Area double").collect()}
    assert got == {'A "q"': ("R1   ", 5.0), "B": ("R1   ", None)}


def test_single_ordered_text_file(spark):
    work = tempfile.mkdtemp(prefix="tablekit-io-")
    df = spark.createDataFrame([("b", 2, None), ("a", 1, 1.5), ("c", 3, 2.0)], "k string, n int, x double")
    S.write_lines(df, os.path.join(work, "out"), order_by=["k"], single_file=True)
    parts = glob.glob(os.path.join(work, "out", "part-*"))
    assert len(parts) == 1
    assert open(parts[0], encoding="utf-8").read().splitlines() == ["a\t1\t1.5", "b\t2\t", "c\t3\t2.0"]
    back = S.read_lines(spark, os.path.join(work, "out"))
    assert back.count() == 3


def test_query_binds_parameters(spark):
    df = spark.createDataFrame([("x'; DROP", 1), ("y", 2)], "k string, v int")
    out = S.query(spark, "SELECT v FROM {t} WHERE k = :k LIMIT :n", {"t": df}, {"k": "x'; DROP", "n": 5})
    assert [r["v"] for r in out.collect()] == [1]
