"""Reports over reviews, businesses, books and page views against the same report in SQL, with small cases of their operators."""

import math
import os
import random

import pytest

from tablekit.functions.scalars import json_value_sum
from tablekit.operators import text
from tablekit.operators.text import class_scores
from tablekit.operators.windows import with_sorted_position
from tablekit.plans import books, businesses, pages, review_text
from tablekit.sources.files import read_table, write_lines, write_table
from tests.oracle import assert_same_rows

REPORTS = [
    (review_text.review_tone_scores, review_text.REVIEW_TONE_SCORES_SQL),
    (books.book_title_index, books.BOOK_TITLE_INDEX_SQL),
    (businesses.reviewer_retention, businesses.REVIEWER_RETENTION_SQL),
    (businesses.city_spelling_merge, businesses.CITY_SPELLING_MERGE_SQL),
    (pages.page_view_forecast, pages.PAGE_VIEW_FORECAST_SQL),
    (pages.page_view_forecast_error, pages.PAGE_VIEW_FORECAST_ERROR_SQL),
]


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, part, report, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    assert_same_rows(report(spark, folder), folder, sql)


def test_tone_agreement(spark):
    rows = [("a", 5.0, 1.0, "good"), ("b", 4.0, -1.0, "bad"), ("c", 1.0, -2.0, "bad"), ("d", 3.0, 1.0, "good"), ("e", None, 1.0, "good")]
    found = review_text.tone_agreement(spark.createDataFrame(rows, "review_id string, stars double, score double, tone string"))
    assert {tuple(r) for r in found.collect()} == {("good", 2, 1), ("bad", 1, 1)}


@pytest.mark.parametrize("common", [1, 50_000])
def test_class_scores(spark, monkeypatch, common):
    monkeypatch.setattr(text, "COMMON_WORDS", common)
    rows = [(1, "fine fine food", True), (2, "bad food", False), (3, "food new fine", None), (4, None, None), (5, "", False)]
    table = spark.createDataFrame(rows, "id int, text string, label boolean")
    found = {r["id"]: r["score"] for r in class_scores(table, "id", "text", "label").collect()}
    weight = {"fine": math.log((3 / 6) / (1 / 5)), "food": math.log((2 / 6) / (2 / 5)), "bad": math.log((1 / 6) / (2 / 5))}
    for key, words, _ in rows:
        assert math.isclose(found[key], math.log(1 / 2) + sum(weight.get(w, 0) for w in (words or "").split()))
    assert {r["score"] for r in class_scores(table.where("label or label is null"), "id", "text", "label").collect()} == {None}


def test_positions_over_text_with_a_very_common_key(spark):
    rng = random.Random(3)
    rows = [(i, "same" if i % 3 else rng.choice(["B", "a", "é", "", None, " a", "the"])) for i in range(900)]
    found = with_sorted_position(spark.createDataFrame(rows, "id int, title string").repartition(4), ["title", "id"]).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    assert [(r["id"], r["title"]) for r in sorted(found, key=lambda r: r["position"])] == ordered
    assert sorted(r["position"] for r in found) == list(range(1, 901))


def test_an_object_that_names_a_member_twice_has_no_sum(spark):
    rows = spark.createDataFrame([('{"a": 1, "b": 2.5, "c": "3"}',), ('{"a": 1, "a": 2}',)], "t string")
    assert [r[0] for r in rows.select(json_value_sum("t")).collect()] == [3.5, None]


def test_a_table_is_read_from_the_catalog(spark):
    write_table(spark.createDataFrame([(1, "a"), (2, None)], "id int, name string"), "stored_rows")
    assert sorted(map(tuple, read_table(spark, "stored_rows").collect())) == [(1, "a"), (2, None)]


def test_a_single_file_is_in_order(spark, tmp_path):
    numbers = [i * 7919 % 10_007 for i in range(10_007)]
    write_lines(spark.createDataFrame([(i,) for i in numbers], "i int").repartition(16), f"{tmp_path}/out", order_by=["i"], single_file=True)
    parts = [name for name in os.listdir(f"{tmp_path}/out") if name.startswith("part-")]
    assert len(parts) == 1
    with open(f"{tmp_path}/out/{parts[0]}") as lines:
        assert [int(line) for line in lines] == sorted(numbers)
