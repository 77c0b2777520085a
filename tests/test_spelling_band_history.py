"""Near-equal names, the trend's confidence band, trending pages and record histories, against plain versions."""

import json
import math
import os
import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablekit.operators.spelling import near_equal_pairs
from tablekit.operators.trend_band import smooth_band, t_quantile
from tablekit.plans import beers, businesses, pages
from tests.oracle import assert_same_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_pairs(rows) -> dict:
    found = {}
    for (a, x, s), (b, y, t) in combinations(sorted({r for r in rows if None not in r}), 2):
        if a != b and s == t and abs(len(x) - len(y)) <= 2 and (n := edits(x, y)) <= 2:
            found[a, b] = min(n, found.get((a, b), 2))
    return found


def test_near_equal_texts_of_all_lengths(spark):
    rng = random.Random(5)
    rows = [(0, "", "x"), (1, "", "x"), (2, None, "x"), (3, "é", "x"), (4, "ab", "x"), (5, "abc", "y"), (5, "ab", "y"), (6, "abc", None), (7, "ac", "y")]
    for length in [1, 2, 3, 5, 9, 38, 39, 40, 41, 42, 43, 44, 90]:
        base = "".join(rng.choice("abcé ") for _ in range(length))
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = rng.choice(["", "z", "é"])
            rows.append((len(rows), "".join(text), rng.choice("xy")))
    found = near_equal_pairs(spark.createDataFrame(rows, "id int, name string, town string"), "id", "name", ["town"]).collect()
    assert len(found) > 100 and {(r["a"], r["b"]): r["edits"] for r in found} == near_pairs(rows)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_business_duplicates(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)

    def tidy(text):
        return None if text is None else " ".join(w for w in text.lower().split(" ") if w)

    table = pq.read_table(f"{folder}/businesses.parquet").to_pylist()
    rows = [(r["business_id"], tidy(r["name"]), None if None in (r["state"], r["city"]) or not tidy(r["city"]) else (r["state"], tidy(r["city"]))) for r in table]
    found = businesses.business_duplicate_pairs(spark, folder).collect()
    assert {(r["business_a"], r["business_b"]): r["edits"] for r in found} == near_pairs(rows) and len(found) == len(near_pairs(rows))


def test_hashes_of_names_are_not_broadcast(spark, tmp_path):
    spark.range(50).selectExpr("id", "concat('Name ', id) AS name", "'x' AS town").write.parquet(f"{tmp_path}/names")
    found = near_equal_pairs(spark.read.parquet(f"{tmp_path}/names"), "id", "name", ["town"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def plain_band(x: np.ndarray, y: np.ndarray) -> list:
    """Each observation has a row of its own in the smoothing matrix; quadratics are fitted by least squares."""
    def row(g):
        d = np.abs(x - g)
        h = np.sort(d)[math.floor(0.75 * len(x)) - 1]
        root = np.sqrt(np.where(d < h, (1 - (d / h) ** 3) ** 3, 0))
        return np.linalg.pinv(np.vander(x - g, 3) * root[:, None])[2] * root

    rest = np.eye(len(x)) - np.array([row(g) for g in x])
    m = rest @ rest.T
    wide = t_quantile(0.975, np.trace(m) ** 2 / np.trace(m @ m)) * math.sqrt(((rest @ y) ** 2).sum() / np.trace(m))
    return [(g, row(g) @ y, wide * math.sqrt((row(g) ** 2).sum())) for g in np.linspace(x.min(), x.max(), 80)]


def test_trend_band(spark, sf_mid):
    points = [(float(r["ibu"]), float(r["abv"])) for r in beers.merged_beers(spark, sf_mid).select("ibu", "abv").collect()]
    expected = plain_band(*np.array(points).T)
    found = sorted(beers.abv_ibu_trend_band(spark, sf_mid).collect())
    assert [r["grid_index"] for r in found] == list(range(80))
    for r, (x, fit, half) in zip(found, expected):
        assert np.allclose([r["x"], r["fit"], r["lower"], r["upper"]], [x, fit, fit - half, fit + half], rtol=1e-7, atol=1e-10)
    trend = sorted(beers.abv_ibu_trend(spark, sf_mid).collect())
    assert np.allclose([r["fit"] for r in trend], [r["fit"] for r in found])


def test_trend_band_over_several_blocks(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(0, 40, 700), 1)
    y = np.sin(x / 9) + rng.normal(0, 0.2, len(x))
    found = sorted(smooth_band(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "a double, b double"), "a", "b").collect())
    assert np.allclose([(r["x"], r["fit"], r["upper"] - r["fit"]) for r in found], plain_band(x, y), rtol=1e-6)


def test_undefined_bands(spark):
    def band(rows):
        return [tuple(r) for r in sorted(smooth_band(spark.createDataFrame(rows, "a double, b double"), "a", "b").collect())]

    assert band([(None, 1.0), (1.0, None)]) == []
    assert band([(2.0, 1.0), (2.0, 3.0)]) == [(0, 2.0, None, None, None)]
    assert {r[2:] for r in band([(1.0, 1.0), (2.0, 3.0)])} == {(None, None, None)}


def test_t_quantiles():
    for dof, value in [(1, 12.7062047), (2, 4.30265273), (10, 2.22813885), (1000, 1.96233908)]:  # from printed tables
        assert math.isclose(t_quantile(0.975, dof), value, rel_tol=1e-7)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_trending_pages(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    assert_same_rows(pages.daily_trending_pages(spark, folder), folder, pages.DAILY_TRENDING_PAGES_SQL)


def as_history(rows) -> set:
    names = ["imdb_id", "title", "year", "rating", "genres", "actors", "country"]
    return {(r["imdb_id"], r["version"], json.dumps([r[n] for n in names]), r["from_file"], r["to_file"]) for r in rows}
