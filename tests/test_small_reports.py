"""Reports run over tiny hand-made tables (made up for the tests) with their expected answers."""

import datetime as dt
import math
import os
import tempfile

from tablekit.plans import businesses, plays
from tablekit.plans.businesses import BUSINESS_SCHEMA
from tablekit.plans.plays import PLAY_SCHEMA


def _folder(spark, **tables):
    work = tempfile.mkdtemp(prefix="tablekit-small-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(work, f"{name}.parquet"))
    return work


def test_category_rollup(spark):
    rows = [
        ("b1", "n", "A", "S", 4.0, 10, 1, "x, y"),
        ("b2", "n", "A", "S", 3.5, 5, 1, "x"),
        ("b3", "n", "A", "S", 5.0, 2, 1, None),
        ("b4", "n", "A", "S", None, 9, 1, "x"),
    ]
    folder = _folder(spark, businesses=(rows, BUSINESS_SCHEMA))
    got = businesses.business_category_rollup(spark, folder).orderBy("city", "n_businesses", "category").collect()
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0], -r[2], r[1]))
    assert got == [("A", "x", 2, 15, 1), ("A", "Unknown", 1, 2, 1), ("A", "y", 1, 10, 1)]


def _play(pid, game, team, ptype, yards):
    return (pid, game, dt.date(2014, 9, 7), 1, 1, team, "Z", ptype, yards)


def test_team_margin_and_ratio(spark):
    rows = [
        _play(1, 1, "A", "Pass", 10), _play(2, 1, "A", "Run", 5), _play(3, 1, "B", "Run", 7),
        _play(4, 1, None, "Timeout", 99), _play(5, 2, "A", "Pass", 3), _play(6, 2, "C", "Run", 9),
        _play(6, 2, "C", "Run", 9),  # a repeated delivery counts once
    ]
    folder = _folder(spark, plays=(rows, PLAY_SCHEMA))
    margin = [(r["team"], r["mean_margin"]) for r in plays.team_mean_margin(spark, folder).collect()]
    assert margin == [("C", 6.0), ("A", 1.0), ("B", -8.0)]
    ratio = {r["team"]: r["run_pass_ratio"] for r in plays.team_run_pass_ratio(spark, folder).collect()}
    assert ratio == {"A": 0.5}
