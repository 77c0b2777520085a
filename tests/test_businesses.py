import pytest

from tablekit.plans import businesses as B
from tests.oracle import assert_same_rows

CASES = [
    (B.business_category_rollup, B.BUSINESS_CATEGORY_ROLLUP_SQL),
    (B.reviewer_city_histograms, B.REVIEWER_CITY_HISTOGRAMS_SQL),
    (B.business_star_histograms, B.BUSINESS_STAR_HISTOGRAMS_SQL),
    (B.business_review_count_histogram, B.BUSINESS_REVIEW_COUNT_HISTOGRAM_SQL),
    (B.state_star_box_stats, B.STATE_STAR_BOX_STATS_SQL),
    (B.businesses_per_state, B.BUSINESSES_PER_STATE_SQL),
    (B.daily_review_counts, B.DAILY_REVIEW_COUNTS_SQL),
    (B.review_votes_filled, B.REVIEW_VOTES_FILLED_SQL),
    (B.review_ingest, B.REVIEW_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_mid, fn, sql):
    assert_same_rows(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, fn, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(fn(spark, odd), odd, sql)


def test_reach_estimate_within_five_percent(spark, sf_mid):
    from tests.oracle import duckdb_rows

    _, exact = duckdb_rows(
        sf_mid,
        "SELECT b.city, count(DISTINCT r.user_id) FROM reviews r JOIN businesses b USING (business_id) "
        "WHERE b.city IS NOT NULL GROUP BY b.city",
    )
    got = {r["city"]: r["approx_reviewers"] for r in B.city_reviewer_reach_approx(spark, sf_mid).collect()}
    assert got.keys() == {c for c, _ in exact}
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact)
