"""Ratings corrected for lenient raters, against the normal equations solved as one dense system."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablekit.operators.ratings import fair_ratings
from tablekit.plans import businesses


def plain_ratings(rows) -> dict:
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    raters, rated = (sorted({r[i] for r in rows}, key=str) for i in (0, 1))
    place = [{name: i for i, name in enumerate(names)} for names in (raters, rated)]
    mean, size = np.mean([r[2] for r in rows]), len(raters) + len(rated)
    matrix, right = 5 * np.eye(size), np.zeros(size)
    for a, b, score in rows:
        both = [place[0][a], len(raters) + place[1][b]]
        matrix[np.ix_(both, both)] += 1
        right[both] += score - mean
    solved = np.linalg.solve(matrix, right) + mean
    return {name: solved[len(raters) + i] for name, i in place[1].items()}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_fair_stars(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    columns = ["review_id", "user_id", "business_id", "stars"]
    rows = {tuple(r[c] for c in columns) for r in pq.read_table(f"{folder}/reviews.parquet", columns=columns).to_pylist()}
    expected = plain_ratings([r[1:] for r in rows])
    found = businesses.business_fair_stars(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        stars = [row[3] for row in rows if row[2] == r["business_id"] and row[3] is not None]
        assert r["n_rated"] == len(stars) and np.isclose(r["mean_stars"], np.mean(stars))
        assert np.isclose(r["fair_stars"], expected[r["business_id"]], rtol=0, atol=1e-8)


def test_small_cases(spark):
    def fair(rows):
        return {r["b"]: r["fair"] for r in fair_ratings(spark.createDataFrame(rows, "u string, b string, s double"), "u", "b", "s").collect()}

    found = fair([("x", "a", 5.0), ("y", "b", 1.0)])
    assert np.allclose([found["a"], found["b"]], [23 / 7, 19 / 7])
    assert fair([("x", "a", None)]) == {} and fair([("x", "a", 4.0), (None, "b", 4.0)]) == {"a": 4.0, "b": 4.0}
