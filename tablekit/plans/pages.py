"""Reports over daily page views stored wide: one ``d_YYYY_MM_DD`` column per day.

*Complete* pages have no missing day; a page with any missing day is left
out of every report except the masked log table and the per-project
quantiles.  Per-day totals are computed column-wise on the wide table (one
aggregation producing one row of day sums, then turned into one row per
day), which reads each cell once and never materialises the long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.scalars import weekday_name
from tablekit.operators.distributions import above_usual, deseasonalize, forecast_error, weekday_forecast
from tablekit.operators.order import top_with_ties
from tablekit.operators.reshape import date_columns, row_stats, series_generator, wide_to_series
from tablekit.operators.windows import ecdf
from tablekit.sources.files import table

PREFIX = "d_"
DATE_FORMAT = "%Y_%m_%d"


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "page_views")


def day_columns(df: DataFrame) -> list[str]:
    return [c for c, _d in date_columns(df, PREFIX, DATE_FORMAT)]


def complete_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with a value on every day."""
    df = page_views(spark, folder)
    return df.na.drop(how="any", subset=day_columns(df))


def with_totals(df: DataFrame) -> DataFrame:
    """Add each page's total and mean over its day columns."""
    total, mean = row_stats(day_columns(df))
    return df.select("page", total.alias("total_views"), mean.alias("mean_views"))


def page_views_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete page and day: page, view_date, views."""
    return wide_to_series(complete_pages(spark, folder), "page", PREFIX, DATE_FORMAT, value="views", date_name="view_date")


def write_page_views_long(df: DataFrame, path: str) -> None:
    """Store the long table as Parquet, partitioned by nothing (a plain scan-friendly layout)."""
    df.write.mode("overwrite").parquet(path)


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean daily views of each complete page."""
    return with_totals(complete_pages(spark, folder))


def page_mean_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    """ECDF of complete pages' average daily views, leaving out zero averages."""
    means = with_totals(complete_pages(spark, folder)).select(F.col("mean_views").alias("avg_views"))
    return ecdf(means, "avg_views", positive_only=True)


def extreme_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most and ``k`` least viewed complete pages by average daily views (ties by page).

    Each end is a top-k (every task keeps only its k best), and the ranks are
    numbered on those 2k rows.
    """
    means = with_totals(complete_pages(spark, folder)).select("page", F.col("mean_views").alias("avg_views"))
    top = means.orderBy(F.col("avg_views").desc(), "page").limit(k)
    bottom = means.orderBy(F.col("avg_views").asc(), "page").limit(k)
    def ranked(df: DataFrame, end: str, order) -> DataFrame:
        return df.select(
            F.lit(end).alias("end"),
            F.row_number().over(Window.orderBy(order, F.col("page"))).cast("int").alias("rank"),
            "page",
            "avg_views",
        )

    return ranked(top, "top", F.col("avg_views").desc()).unionByName(
        ranked(bottom, "bottom", F.col("avg_views").asc())
    )


def _calendar(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The days named by the day columns (read from the schema, one row per column)."""
    return spark.createDataFrame([(d,) for _c, d in date_columns(df, PREFIX, DATE_FORMAT)], "view_date date")


def _daily_sums(df: DataFrame) -> DataFrame:
    """One row per day column: the sum of that day over the given pages and their number (0 when there are none).

    The day cells are generated and summed per day inside the scan stage
    (partial aggregation), so only one partial sum per day and task is
    shuffled; the calendar from the schema supplies days without pages.
    """
    pairs = date_columns(df, PREFIX, DATE_FORMAT)
    cells = df.selectExpr(series_generator(pairs, "view_date", "views"))
    sums = cells.groupBy("view_date").agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("n_pages"))
    return _calendar(df.sparkSession, df).join(sums, "view_date", "left").select(
        "view_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_views", "n_pages")]
    )


def daily_total_views(spark: SparkSession, folder: str) -> DataFrame:
    """Total views over complete pages for each day, with the weekday name."""
    daily = _daily_sums(complete_pages(spark, folder))
    return daily.select("view_date", weekday_name("view_date").alias("weekday"), "total_views").orderBy("view_date")


def weekday_mean_views(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the daily totals for each weekday, highest first."""
    daily = daily_total_views(spark, folder)
    return daily.groupBy("weekday").agg(F.avg("total_views").alias("mean_views")).orderBy(F.col("mean_views").desc())


def deseasonalized_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals and the totals with the weekday effect removed."""
    daily = _daily_sums(complete_pages(spark, folder))
    return deseasonalize(daily, "view_date", "total_views", name="adjusted_views").select(
        "view_date", "weekday", "total_views", "adjusted_views"
    ).orderBy("view_date")


def selected_top_pages(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """Complete pages whose total is at least the n-th largest total (ties at the cut kept)."""
    pages = complete_pages(spark, folder)
    total, _mean = row_stats(day_columns(pages))
    with_sum = pages.withColumn("__sum_views", total)
    return top_with_ties(with_sum, "__sum_views", n).drop("__sum_views")


def top_pages_deseasonalized(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """Raw and weekday-adjusted daily totals over the ``n`` most viewed complete pages."""
    daily = _daily_sums(selected_top_pages(spark, folder, n))
    adjusted = deseasonalize(daily, "view_date", "total_views", name="adjusted_views")
    return adjusted.select("view_date", "weekday", "n_pages", "total_views", "adjusted_views").orderBy("view_date")


def top_pages_weekday_means(daily: DataFrame) -> DataFrame:
    """Weekday means of the selected pages' daily totals (from :func:`top_pages_deseasonalized`)."""
    return daily.groupBy("weekday").agg(F.avg("total_views").alias("mean_views")).orderBy(F.col("mean_views").desc())


def top_pages_weekday_mean_views(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """Weekday means of the daily totals of the ``n`` most viewed complete pages, highest first."""
    return top_pages_weekday_means(top_pages_deseasonalized(spark, folder, n))


def page_log_views(spark: SparkSession, folder: str) -> DataFrame:
    """Base-10 log of every cell of every page (complete or not), null for missing or non-positive cells."""
    return wide_to_series(
        page_views(spark, folder),
        "page",
        PREFIX,
        DATE_FORMAT,
        value="log10_views",
        date_name="view_date",
        value_sql="CASE WHEN {c} > 0 THEN log10({c}) END",
    )


def project_of(page: str = "page"):
    """Wiki project of a page name ``title_project_access_agent`` (third field from the right); null for shorter names."""
    return F.try_element_at(F.split(F.col(page), "_"), F.lit(-3))


def page_view_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of all non-null daily cells per wiki project.

    ``percentile_approx`` keeps a bounded sketch per project (relative rank
    error about ``1 / accuracy``) and returns actual cell values.
    """
    long = wide_to_series(page_views(spark, folder), "page", PREFIX, DATE_FORMAT, value="views", date_name="view_date")
    cells = long.select(project_of("page").alias("project"), "views").where(F.col("views").isNotNull())
    q = cells.groupBy("project").agg(F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return q.select(
        "project",
        F.col("__q")[0].cast("long").alias("q50"),
        F.col("__q")[1].cast("long").alias("q90"),
        F.col("__q")[2].cast("long").alias("q99"),
    )


# DuckDB statements of the same reports.  UNPIVOT ... INCLUDE NULLS keeps
# missing cells so that complete pages can be recognised.
_LONG_SQL = """
l AS (
  SELECT page, strptime(substr(col, 3), '%Y_%m_%d')::DATE AS view_date, views
  FROM (FROM page_views UNPIVOT INCLUDE NULLS (views FOR col IN (COLUMNS('^d_'))))
),
complete AS (SELECT page FROM l GROUP BY page HAVING count(views) = count(*)),
cl AS (SELECT * FROM l WHERE page IN (SELECT page FROM complete)),
totals AS (SELECT page, sum(views) AS total_views, sum(views) / count(*) AS mean_views FROM cl GROUP BY page),
daily AS (
  SELECT view_date, dayname(view_date) AS weekday,
         coalesce(sum(views) FILTER (WHERE page IN (SELECT page FROM complete)), 0)::BIGINT AS total_views
  FROM l GROUP BY view_date
)
"""

PAGE_VIEWS_LONG_SQL = f"WITH {_LONG_SQL} SELECT page, view_date, views FROM cl"

PAGE_TOTALS_SQL = f"WITH {_LONG_SQL} SELECT page, total_views::BIGINT AS total_views, mean_views FROM totals"

PAGE_MEAN_ECDF_SQL = f"""WITH {_LONG_SQL},
p AS (SELECT mean_views AS avg_views FROM totals WHERE mean_views > 0)
SELECT DISTINCT avg_views, (count(*) OVER (ORDER BY avg_views RANGE UNBOUNDED PRECEDING))::DOUBLE
       / (SELECT count(*) FROM p) AS ecdf
FROM p
"""

EXTREME_PAGES_SQL = f"""WITH {_LONG_SQL}
(SELECT 'top' AS "end", (row_number() OVER (ORDER BY mean_views DESC, page))::INT AS rank, page, mean_views AS avg_views
 FROM totals ORDER BY mean_views DESC, page LIMIT 10)
UNION ALL
(SELECT 'bottom', (row_number() OVER (ORDER BY mean_views ASC, page))::INT, page, mean_views
 FROM totals ORDER BY mean_views ASC, page LIMIT 10)
"""

DAILY_TOTAL_VIEWS_SQL = f"WITH {_LONG_SQL} SELECT view_date, weekday, total_views FROM daily ORDER BY view_date"

WEEKDAY_MEAN_VIEWS_SQL = f"""WITH {_LONG_SQL}
SELECT weekday, avg(total_views) AS mean_views FROM daily GROUP BY weekday ORDER BY mean_views DESC
"""

DESEASONALIZED_DAILY_VIEWS_SQL = f"""WITH {_LONG_SQL}
SELECT view_date, weekday, total_views,
       total_views - avg(total_views) OVER (PARTITION BY weekday) + avg(total_views) OVER () AS adjusted_views
FROM daily ORDER BY view_date
"""

TOP_PAGES_DESEASONALIZED_SQL = f"""WITH {_LONG_SQL},
cut AS (SELECT min(total_views) AS c FROM (SELECT total_views FROM totals ORDER BY total_views DESC LIMIT 50000)),
chosen AS (SELECT page FROM totals WHERE total_views >= (SELECT c FROM cut)),
d AS (
  SELECT view_date, dayname(view_date) AS weekday, (SELECT count(*) FROM chosen)::BIGINT AS n_pages,
         coalesce(sum(views) FILTER (WHERE page IN (SELECT page FROM chosen)), 0)::BIGINT AS total_views
  FROM l GROUP BY view_date
)
SELECT view_date, weekday, n_pages, total_views,
       total_views - avg(total_views) OVER (PARTITION BY weekday) + avg(total_views) OVER () AS adjusted_views
FROM d ORDER BY view_date
"""

PAGE_LOG_VIEWS_SQL = f"""WITH {_LONG_SQL}
SELECT page, view_date, CASE WHEN views > 0 THEN log10(views) END AS log10_views FROM l
"""

TOP_PAGES_WEEKDAY_MEANS_SQL = f"""WITH {_LONG_SQL},
cut AS (SELECT min(total_views) AS c FROM (SELECT total_views FROM totals ORDER BY total_views DESC LIMIT 50000)),
chosen AS (SELECT page FROM totals WHERE total_views >= (SELECT c FROM cut)),
d AS (
  SELECT view_date, dayname(view_date) AS weekday,
         coalesce(sum(views) FILTER (WHERE page IN (SELECT page FROM chosen)), 0) AS total_views
  FROM l GROUP BY view_date
)
SELECT weekday, avg(total_views) AS mean_views FROM d GROUP BY weekday ORDER BY mean_views DESC
"""


def page_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's expected views on each of the 60 days after the data ends: its recent median for that weekday."""
    return weekday_forecast(page_views(spark, folder), "page").withColumnRenamed("date", "view_date")


def page_view_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the same forecast on the last 60 days given, made from the days before them."""
    return forecast_error(page_views(spark, folder), "page")


_FORECAST_SQL = """
WITH v AS (
  SELECT page, strptime(name[3:], '%Y_%m_%d')::DATE AS day, views
  FROM (UNPIVOT page_views ON COLUMNS('^d_') INTO NAME name VALUE views)
),
m AS (
  SELECT page, dayofweek(day) AS w, median(views) AS forecast FROM v, (SELECT DATE '2016-12-31' - {skip} AS last)
  WHERE day <= last AND day > last - 56 GROUP BY ALL
),
d AS (SELECT (DATE '2016-12-31' - {skip} + i)::DATE AS view_date FROM (SELECT unnest(range(1, 61))::INT AS i)),
f AS (
  SELECT p.page, d.view_date, m.forecast::DOUBLE AS forecast
  FROM page_views p CROSS JOIN d LEFT JOIN m ON m.page = p.page AND m.w = dayofweek(d.view_date)
)
"""
PAGE_VIEW_FORECAST_SQL = _FORECAST_SQL.format(skip=0) + "SELECT * FROM f"
PAGE_VIEW_FORECAST_ERROR_SQL = _FORECAST_SQL.format(skip=60) + """
SELECT count(*)::BIGINT AS n, avg(abs(forecast - views)) AS mean_absolute_error
FROM f JOIN v ON v.page = f.page AND v.day = f.view_date WHERE forecast IS NOT NULL
"""


def daily_trending_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each day, the ``k`` pages whose views rose most above their median of the 28 days before.

    Pages with missing days count too; equal rises are ranked by page.
    """
    best = Window.partitionBy("date").orderBy(F.col("rise").desc(), "page", F.col("value").desc())
    ranked = above_usual(page_views(spark, folder), "page").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("date").alias("view_date"), "rank", "page", F.col("value").cast("long").alias("views"), "usual", "rise")


DAILY_TRENDING_PAGES_SQL = """
WITH n AS (SELECT row_number() OVER () AS row, * FROM page_views),
v AS (
  SELECT row, page, strptime(day, 'd_%Y_%m_%d')::DATE AS view_date, views
  FROM (UNPIVOT n ON COLUMNS('^d_[0-9]') INTO NAME day VALUE views)
),
u AS (
  SELECT *, median(views) OVER (PARTITION BY row ORDER BY view_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS usual FROM v
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY view_date ORDER BY views - usual DESC, page NULLS FIRST, views DESC) AS rank
  FROM u WHERE views IS NOT NULL AND usual IS NOT NULL
)
SELECT view_date, rank::INT AS rank, page, views::BIGINT AS views, usual, views - usual AS rise FROM r WHERE rank <= 10
"""
