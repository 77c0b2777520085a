"""Least squares with many levels, undetermined predictions, and tail probabilities."""

import math
import os

import numpy as np
import pytest

from tablekit.operators import regress
from tablekit.operators.regress import cross_validate, t_two_sided_p
from tablekit.plans import beers, vehicles
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_expected_economy_equals_a_dense_fit(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    _, rows = duckdb_rows(folder, "SELECT make, comb08, year, displ, VClass, cylinders, trany FROM (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL)")
    levels = sorted({(i, r[i]) for r in rows for i in (4, 5, 6)})
    x = np.array([[1.0, r[2] - 2000, r[3], *(float(r[i] == level) for i, level in levels)] for r in rows])
    y = np.array([float(r[1]) for r in rows])
    fitted = x @ np.linalg.lstsq(x, y)[0]
    found = vehicles.make_mpg_advantage(spark, folder).collect()
    for r in found:
        own = np.array([row[0] == r["make"] for row in rows])
        assert r["n"] == own.sum() and math.isclose(r["mean_mpg"], y[own].mean()) and math.isclose(r["mean_expected"], fitted[own].mean(), rel_tol=1e-8)
    assert len(found) == len({r[0] for r in rows})
    ahead = [r["mean_mpg"] - r["mean_expected"] for r in found]
    assert ahead == sorted(ahead, reverse=True)


def test_predictions_that_the_other_folds_leave_open_are_null(spark, monkeypatch):
    # The slope is known only where the training rows have two different values of x.
    monkeypatch.setattr(regress, "assign_folds", lambda df, id_col, folds: df.withColumn("fold", df["id"] % 2 + 1))
    rows = [(0, 1.0, 5.0, "a"), (2, 1.0, 7.0, "a"), (1, 1.0, 1.0, "a"), (3, 2.0, 2.0, "b"), (5, 3.0, 3.0, "a")]
    found, metrics = cross_validate(spark.createDataFrame(rows, "id int, x double, y double, f string"), "id", "y", ["x"], ["f"], folds=2)
    predicted = {r["id"]: r["cv_prediction"] for r in found.collect()}
    assert math.isclose(predicted[0], 1.0) and math.isclose(predicted[2], 1.0)
    assert math.isclose(predicted[1], 6.0) and predicted[3] is None and predicted[5] is None
    assert {r["fold"]: r["n"] for r in metrics.collect()} == {"1": 2, "2": 1, "all": 3}
    alone, _ = cross_validate(spark.createDataFrame(rows[:1], "id int, x double, y double, f string"), "id", "y", ["x"], ["f"], folds=2)
    assert alone.first()["cv_prediction"] is None


def test_tail_probabilities():
    for t in (0.0, 0.3, 1.0, 12.0, 1e6):
        assert math.isclose(t_two_sided_p(t, 1), 1 - 2 / math.pi * math.atan(t), rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(t_two_sided_p(-t, 2), 1 - t / math.sqrt(2 + t * t), rel_tol=1e-9, abs_tol=2e-16)
    assert math.isclose(t_two_sided_p(6.0, 1e9), math.erfc(6 / math.sqrt(2)), rel_tol=1e-6)
    assert t_two_sided_p(math.inf, 5) == 0 and math.isnan(t_two_sided_p(math.nan, 5))


def test_missing_bitterness_comes_from_the_best_model(spark, sf_mid):
    beers_ = {r["id"]: r for r in beers.parsed_beers(spark, sf_mid).collect() if None not in (r["style"], r["abv"], r["ounces"])}
    known = sorted(i for i, r in beers_.items() if r["ibu"] is not None)
    found = {r["id"]: r for r in beers.beer_ibu_imputed(spark, sf_mid).collect()}
    assert found.keys() == beers_.keys()
    assert all(r["ibu"] == beers_[i]["ibu"] and r["ibu_filled"] is not None and (r["held_out"] is None) == (r["ibu"] is None) for i, r in found.items())
    error = math.sqrt(np.mean([(found[i]["held_out"] - beers_[i]["ibu"]) ** 2 for i in known]))
    means = [np.mean([beers_[i]["ibu"] for n, i in enumerate(known, 1) if n % 10 != k]) for k in range(10)]
    plain = math.sqrt(np.mean([(means[n % 10] - beers_[i]["ibu"]) ** 2 for n, i in enumerate(known, 1)]))
    report = beers.beer_ibu_models(spark, sf_mid).collect()
    errors = {r["model"]: r["rmse"] for r in report}
    assert math.isclose(errors["mean"], plain) and [r["rmse"] for r in report if r["chosen"]] == [min(errors.values())]
    assert math.isclose(error, min(errors.values())) and error <= plain


@pytest.mark.parametrize("n", [0, 1, 2])
def test_models_with_few_known_rows(spark, n):
    known = spark.createDataFrame([(i, 0.05, "IPA", 40.0 + i, i) for i in range(n)], "id int, abv double, style string, ibu double, fold int")
    held, report, best = regress.compare_models(known, "id", "ibu", "fold", {"mean": regress.mean_model("id", "ibu"), "other": regress.levels_model("id", "ibu", ["abv"], ["style"])})
    assert best == "mean" and held.count() == (4 if n == 2 else 0) and report.count() == 2
