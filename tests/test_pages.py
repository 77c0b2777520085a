import os

import pytest

from tablekit.plans import pages as P
from tests.oracle import assert_same_rows

CASES = [
    (P.page_views_long, P.PAGE_VIEWS_LONG_SQL),
    (P.page_totals, P.PAGE_TOTALS_SQL),
    (P.page_mean_ecdf, P.PAGE_MEAN_ECDF_SQL),
    (P.extreme_pages, P.EXTREME_PAGES_SQL),
    (P.daily_total_views, P.DAILY_TOTAL_VIEWS_SQL),
    (P.weekday_mean_views, P.WEEKDAY_MEAN_VIEWS_SQL),
    (P.deseasonalized_daily_views, P.DESEASONALIZED_DAILY_VIEWS_SQL),
    (P.top_pages_deseasonalized, P.TOP_PAGES_DESEASONALIZED_SQL),
    (P.page_log_views, P.PAGE_LOG_VIEWS_SQL),
    (P.top_pages_weekday_mean_views, P.TOP_PAGES_WEEKDAY_MEANS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf_mid, fn, sql):
    assert_same_rows(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_duckdb_odd(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(fn(spark, odd), odd, sql)


def test_top_pages_keeps_ties_at_the_cut(spark, sf_mid):
    small = P.top_pages_deseasonalized(spark, sf_mid, n=3).first()
    totals = sorted((r["total_views"] for r in P.page_totals(spark, sf_mid).collect()), reverse=True)
    cut = totals[2]
    assert small["n_pages"] == sum(t >= cut for t in totals)


def test_quantiles_within_rank_error(spark, sf_mid):
    import collections

    long = P.wide_to_series(P.page_views(spark, sf_mid), "page", "d_", "%Y_%m_%d", value="views", date_name="d")
    cells = collections.defaultdict(list)
    for r in long.select(P.project_of("page").alias("p"), "views").where("views IS NOT NULL").collect():
        cells[r["p"]].append(r["views"])
    got = P.page_view_quantiles_approx(spark, sf_mid).collect()
    assert {r["project"] for r in got} == set(cells)
    for r in got:
        vals = sorted(cells[r["project"]])
        n = len(vals)
        for col, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            v = r[col]
            assert v in vals
            lo = sum(x < v for x in vals) / n
            hi = sum(x <= v for x in vals) / n
            assert lo - 0.01 <= p <= hi + 0.01
