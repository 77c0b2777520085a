"""Streaming reports: any split into batches, repeated deliveries and restarts give the batch answer."""

import os
import tempfile

import pyarrow.parquet as pq

from tablekit.streaming import live
from tests.oracle import assert_same_rows


def _split(src, dst, parts):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst, exist_ok=True)
    step = max(1, n // parts)
    for i, start in enumerate(range(0, n, step)):
        pq.write_table(table.slice(start, step), os.path.join(dst, f"part-{i:04d}.parquet"))
    # a late repeat of the first rows, delivered again as the last file
    pq.write_table(table.slice(0, min(50, n)), os.path.join(dst, f"part-{i + 1:04d}.parquet"))


def test_team_yards_any_batches_and_restart(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="tablekit-stream-")
    src = os.path.join(work, "in")
    _split(os.path.join(sf_mid, "plays.parquet"), src, 6)
    files = sorted(os.listdir(src))
    # first run sees only half of the files, the restart sees the rest
    hold = os.path.join(work, "hold")
    os.makedirs(hold)
    for f in files[len(files) // 2:]:
        os.rename(os.path.join(src, f), os.path.join(hold, f))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    live.run_team_yards(spark, src, out, ck, max_files_per_trigger=1)
    for f in os.listdir(hold):
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    got = live.run_team_yards(spark, src, out, ck, max_files_per_trigger=2)
    assert_same_rows(got, sf_mid, live.LIVE_TEAM_YARDS_SQL)


def test_registered_stream_queries(spark, sf_mid):
    assert_same_rows(live.live_team_yards(spark, sf_mid), sf_mid, live.LIVE_TEAM_YARDS_SQL)
    assert_same_rows(live.business_review_stream(spark, sf_mid), sf_mid, live.BUSINESS_REVIEW_STREAM_SQL)


def test_review_stream_in_batches(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="tablekit-stream-")
    src = os.path.join(work, "in")
    _split(os.path.join(sf_mid, "reviews.parquet"), src, 5)
    got = live.run_review_stats(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"), max_files_per_trigger=1)
    assert_same_rows(got, sf_mid, live.BUSINESS_REVIEW_STREAM_SQL)
