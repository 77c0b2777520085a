import math
import os

import numpy as np
import pytest

from tablekit.plans import beers as B
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (B.state_mean_ibu_abv, B.STATE_MEAN_IBU_ABV_SQL),
    (B.style_profile, B.STYLE_PROFILE_SQL),
    (B.state_brewery_count, B.STATE_BREWERY_COUNT_SQL),
    (B.style_abv_box_stats, B.STYLE_ABV_BOX_STATS_SQL),
    (B.beer_clean_convert, B.BEER_CLEAN_CONVERT_SQL),
    (B.style_mean_ibu, B.STYLE_MEAN_IBU_SQL),
    (B.style_mean_abv, B.STYLE_MEAN_ABV_SQL),
    (B.style_beer_listing, B.STYLE_BEER_LISTING_SQL),
    (B.beers_by_combo_frequency, B.BEERS_BY_COMBO_FREQUENCY_SQL),
    (B.beers_per_brewery_name, B.BEERS_PER_BREWERY_NAME_SQL),
    (B.matched_beers_per_style, B.MATCHED_BEERS_PER_STYLE_SQL),
    (B.style_leading_breweries, B.STYLE_LEADING_BREWERIES_SQL),
    (B.breweries_per_state, B.BREWERIES_PER_STATE_SQL),
    (B.breweries_per_city, B.BREWERIES_PER_CITY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf_mid, fn, sql):
    assert_same_rows(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_duckdb_odd(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(fn(spark, odd), odd, sql)


def _merged(folder):
    _, rows = duckdb_rows(folder, f"WITH {B._COMPLETE_SQL} SELECT id, abv, ibu, ounces FROM merged ORDER BY id")
    return np.array(rows, dtype=float)


def _design(m, levels):
    cols = [np.ones(len(m)), m[:, 2]] + [(m[:, 3] == lv).astype(float) for lv in levels[1:]]
    return np.column_stack(cols)


def test_linear_model_matches_numpy(spark, sf_mid):
    m = _merged(sf_mid)
    levels = sorted(set(m[:, 3]))
    X = _design(m, levels)
    beta, *_ = np.linalg.lstsq(X, m[:, 1], rcond=None)
    got = B.abv_linear_model(spark, sf_mid).collect()
    assert len(got) == X.shape[1]
    est = [r["estimate"] for r in got]
    assert np.allclose(est, beta, rtol=1e-6, atol=1e-9)
    resid = m[:, 1] - X @ beta
    r2 = 1 - resid @ resid / ((m[:, 1] - m[:, 1].mean()) ** 2).sum()
    assert math.isclose(got[0]["r_squared"], r2, rel_tol=1e-6)
    assert all(r["n_obs"] == len(m) for r in got)
    assert all(0 <= r["p_value"] <= 1 for r in got if r["p_value"] is not None)


def test_t_distribution_tail():
    from tablekit.operators.regress import t_two_sided_p

    # Known two-sided values: t=2.228 with 10 dof is the 5% point; t=0 gives 1.
    assert math.isclose(t_two_sided_p(2.228138852, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)
    assert math.isclose(t_two_sided_p(1.959963985, 1e7), 0.05, rel_tol=1e-5)


def test_predictions_match_numpy(spark, sf_mid):
    rows = B.abv_predictions_flagged(spark, sf_mid).collect()
    assert abs(sum(r["residual"] for r in rows)) < 1e-9
    assert all(r["strong"] == (r["abv"] > 0.10) for r in rows)
    m = _merged(sf_mid)
    X = _design(m, sorted(set(m[:, 3])))
    beta, *_ = np.linalg.lstsq(X, m[:, 1], rcond=None)
    fitted = dict(zip(m[:, 0].astype(int), X @ beta))
    assert all(math.isclose(r["prediction"], fitted[r["id"]], rel_tol=1e-9, abs_tol=1e-12) for r in rows)


def test_cross_validation_matches_numpy(spark, sf_mid):
    cv = B.abv_cross_validation(spark, sf_mid).collect()
    m = _merged(sf_mid)
    n = len(m)
    assert len(cv) == n
    sizes = np.bincount([r["fold"] for r in cv], minlength=11)[1:]
    assert sizes.min() >= 0.8 * n / 10 and sizes.max() <= 1.2 * n / 10
    fold_of = {r["id"]: r["fold"] for r in cv}
    levels = sorted(set(m[:, 3]))
    X = _design(m, levels)
    folds = np.array([fold_of[int(i)] for i in m[:, 0]])
    pred = {}
    for f in range(1, 11):
        tr = folds != f
        # Re-fit with the training set's own levels; its smallest level is the baseline.
        lv = sorted(set(m[tr, 3]))
        Xt = _design(m[tr], lv)
        beta = np.linalg.lstsq(Xt, m[tr, 1], rcond=None)[0]
        for i in np.where(~tr)[0]:
            row = [1.0, m[i, 2]] + [float(m[i, 3] == v) for v in lv[1:]]
            pred[int(m[i, 0])] = np.dot(row, beta)
    for r in cv:
        assert math.isclose(r["cv_prediction"], pred[r["id"]], rel_tol=1e-6, abs_tol=1e-9)
    report = B.abv_cross_validation_report(B.abv_cross_validation(spark, sf_mid)).collect()
    assert len(report) == 11


def test_trend_matches_brute_force(spark, sf_mid):
    m = _merged(sf_mid)
    x, y = m[:, 2], m[:, 1]
    n = len(x)
    got = sorted(B.abv_ibu_trend(spark, sf_mid).collect(), key=lambda r: r["grid_index"])
    assert len(got) == 80
    grid = np.linspace(x.min(), x.max(), 80)
    q = int(math.floor(0.75 * n))
    for r, g in zip(got, grid):
        d = np.abs(x - g)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        A = np.column_stack([np.ones(n), x - g, (x - g) ** 2])
        W = np.diag(w)
        M = A.T @ W @ A
        assert math.isclose(r["x"], g, rel_tol=1e-9, abs_tol=1e-9)
        if np.linalg.matrix_rank(M) < 3:
            assert r["fit"] is None
        else:
            b = np.linalg.solve(M, A.T @ W @ y)
            assert math.isclose(r["fit"], b[0], rel_tol=1e-6, abs_tol=1e-9)


def test_random_forest_laws(spark, sf_mid):
    pred, report = B.abv_random_forest_fit(spark, sf_mid)
    rows = pred.select("id", "abv", "prediction").collect()
    abv = np.array([r["abv"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    assert p.min() >= abv.min() - 1e-12 and p.max() <= abv.max() + 1e-12
    assert np.sqrt(((p - abv) ** 2).mean()) < abv.std()
    again = {r["id"]: r["prediction"] for r in B.abv_random_forest(spark, sf_mid).collect()}
    assert all(math.isclose(again[r["id"]], r["prediction"]) for r in rows)
    rep = report.collect()
    assert sum(r["chosen"] for r in rep) == 1
