"""Cases that are easy to get wrong: folders of part files, equal averages, odd CSV and HTML."""

from tablekit.functions.scalars import decimal_or_null
from tablekit.operators.cluster import kmedoids
from tablekit.operators.regress import linear_regression
from tablekit.operators.windows import hash_position
from tablekit.sources.files import read_csv
from tablekit.streaming import live


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    for name, report in (("plays", live.live_team_yards), ("reviews", live.business_review_stream)):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        parts = sorted(map(str, report(spark, str(tmp_path)).drop("mean_stars").collect()))
        assert parts and parts == sorted(map(str, report(spark, sf_small).drop("mean_stars").collect()))


def test_positions_do_not_follow_the_shuffle_setting(spark):
    rows, found = spark.range(200).withColumnRenamed("id", "k"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(sorted(map(tuple, hash_position(rows, "k").collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sorted(p for _, p in found[0]) == list(range(200))


def test_medoids_of_repeated_rows(spark):
    at = [0, 0, 0, 1, 50, 50, 51, 99, 99, 100]
    pairs = [(i, j, abs(a - b) * 0.1) for i, a in enumerate(at) for j, b in enumerate(at)]
    assert kmedoids(spark.createDataFrame(pairs, "id_a long, id_b long, distance double"), 3)[0] == [0, 4, 7]


def test_csv_quotes_and_null_tokens(spark, tmp_path):
    (tmp_path / "beers.csv").write_text('id,name,ibu\n1,"The ""Grog"", dark",35.0\n2,Plain,NA\n3,-,12.5\n')
    df = read_csv(spark, str(tmp_path / "beers.csv"), null_tokens=["NA", "-"])
    assert dict(df.dtypes) == {"id": "int", "name": "string", "ibu": "double"}
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 'The "Grog", dark', 35.0), (2, "Plain", None), (3, None, 12.5)]


def test_only_decimal_text_is_a_number(spark):
    texts = ["35.0", " .5 ", "1e3", "-2", "NaN", "Infinity", "35.0d", "NA", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_or_null("t")).collect()] == [35.0, 0.5, 1000.0, -2.0, None, None, None, None, None]


def test_regression_on_a_text_factor(spark):
    rows = [(x * 2.0 + (5 if k == "b" else 0), float(x), k) for x in range(20) for k in ("a", "b")]
    table = linear_regression(spark.createDataFrame(rows, "y double, x double, kind string"), "y", ["x"], ["kind"])
    found = {(r["term"], r["level"]): round(r["estimate"], 6) for r in table.collect()}
    assert found == {("intercept", None): 0, ("x", None): 2, ("kind", "b"): 5}
