"""Reports over the business directory and its reviews.

Reviews may be delivered more than once (same ``review_id``, all columns
equal); every report counts a review once.  One business can hold a large
share of all reviews: joins on ``business_id`` are left to adaptive
execution, which broadcasts the directory when it is small and otherwise
splits the hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.distributions import box_stats, histogram, integer_histogram
from tablekit.operators.overlap import most_similar_sets
from tablekit.operators.ratings import fair_ratings
from tablekit.operators.reshape import split_explode
from tablekit.operators.spelling import near_equal_pairs, tidy
from tablekit.session import materialize
from tablekit.sources.files import table, write_csv, write_lines, write_table

BUSINESS_SCHEMA = (
    "business_id string, name string, city string, state string, stars double, "
    "review_count bigint, is_open int, categories string"
)
REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date timestamp_ntz"
)


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "businesses", BUSINESS_SCHEMA)


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "reviews", REVIEW_SCHEMA)


def unique_reviews(df: DataFrame) -> DataFrame:
    """Each ``review_id`` once.

    Repeated deliveries are identical copies, so removing duplicate rows of
    any projection that keeps ``review_id`` leaves one row per review.  A
    plain ``distinct`` is a hash aggregation on the row that drops copies
    inside each task before the shuffle, unlike keeping the first row per
    id, which needs a sort.
    """
    if "review_id" not in df.columns:
        raise ValueError("unique_reviews needs the review_id column")
    return df.distinct()


def listed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with name, state, stars and review count all present."""
    return businesses(spark, folder).na.drop(subset=["name", "state", "stars", "review_count"])


# -- city and category rollup ------------------------------------------------

def business_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per (city, category): businesses, summed review counts, businesses rated 4 or more.

    Categories are split on the exact separator ``", "`` without trimming; a
    missing list counts as the category ``Unknown``; businesses without stars
    are left out.  City is grouped exactly as stored.
    """
    rated = businesses(spark, folder).select("city", "categories", "review_count", "stars").where(
        F.col("stars").isNotNull()
    )
    tagged = split_explode(rated, "categories", ", ", default="Unknown", name="category")
    return tagged.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("review_count").alias("total_reviews"),
        F.count_if(F.col("stars") >= 4).alias("n_high"),
    )


BUSINESS_CATEGORY_ROLLUP_SQL = """
WITH rated AS (
  SELECT city, review_count, stars,
         CASE WHEN categories IS NULL THEN ['Unknown'] ELSE string_split(categories, ', ') END AS cats
  FROM businesses WHERE stars IS NOT NULL
)
SELECT city, category, count(*)::BIGINT AS n_businesses, sum(review_count)::BIGINT AS total_reviews,
       count(*) FILTER (WHERE stars >= 4)::BIGINT AS n_high
FROM (SELECT city, review_count, stars, unnest(cats) AS category FROM rated)
GROUP BY city, category
"""


def write_category_rollup(df: DataFrame, path: str) -> None:
    """One tab-separated file ordered by city, then business count descending, then category."""
    write_lines(
        df.select("city", "category", "n_businesses", "total_reviews", "n_high"),
        path,
        order_by=[F.col("city").asc_nulls_first(), F.col("n_businesses").desc(), F.col("category").asc()],
        single_file=True,
    )


# -- reviewer reach -----------------------------------------------------------

def star_segments() -> dict:
    """Review segments by stars: all (> 1), good (> 3) and bad (< 3); null stars are in none."""
    return {
        "all": F.col("stars") > 1,
        "good": F.col("stars") > 3,
        "bad": F.col("stars") < 3,
    }


def reviewer_city_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Users by the number of distinct cities they reviewed, per star segment, empty bins included.

    One pass: each review is tagged with the segments it belongs to, the
    (segment, user, city) triples are de-duplicated by the distinct count, and
    the reach histogram is filled from 1 to each segment's maximum.
    """
    revs = unique_reviews(reviews(spark, folder).select("review_id", "user_id", "business_id", "stars"))
    cities = businesses(spark, folder).select("business_id", "city")
    joined = revs.join(cities, "business_id", "left")
    segs = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in star_segments().items()]), lambda s: s.isNotNull()
    )
    tagged = joined.select("user_id", "city", F.explode(segs).alias("segment"))
    reach = tagged.groupBy("segment", "user_id").agg(F.count_distinct("city").alias("reach"))
    return integer_histogram(reach, "reach", start=1, by=["segment"], name="n_users").select(
        "segment", "reach", "n_users"
    )


REVIEWER_CITY_HISTOGRAMS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars FROM reviews),
j AS (SELECT r.user_id, r.stars, b.city FROM r LEFT JOIN businesses b USING (business_id)),
t AS (
  SELECT 'all' AS segment, user_id, city FROM j WHERE stars > 1
  UNION ALL SELECT 'good', user_id, city FROM j WHERE stars > 3
  UNION ALL SELECT 'bad', user_id, city FROM j WHERE stars < 3
),
reach AS (SELECT segment, user_id, count(DISTINCT city) AS reach FROM t GROUP BY segment, user_id),
cnt AS (SELECT segment, reach, count(*) AS n FROM reach WHERE reach >= 1 GROUP BY segment, reach),
top AS (SELECT segment, max(reach) AS hi FROM cnt GROUP BY segment),
grid AS (SELECT segment, unnest(range(1, hi + 1)) AS reach FROM top)
SELECT g.segment, g.reach::BIGINT AS reach, coalesce(c.n, 0)::BIGINT AS n_users
FROM grid g LEFT JOIN cnt c USING (segment, reach)
"""


def write_reviewer_histograms(df: DataFrame, path: str) -> None:
    """One headed CSV file per segment (folders ``segment=<name>``), rows in reach order."""
    write_csv(df, path, order_by=["reach"], partition_by=["segment"])


def business_also_reviewed(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every reviewed business, the ``k`` others that share the largest part of its reviewers.

    Businesses missing from the directory count too.  Repeated reviews change nothing.
    """
    found = most_similar_sets(reviews(spark, folder), "business_id", "user_id", k)
    return found.withColumnRenamed("other", "other_id")


BUSINESS_ALSO_REVIEWED_SQL = """
WITH r AS (SELECT DISTINCT business_id, user_id FROM reviews),
c AS (SELECT business_id, count(*) AS size FROM r GROUP BY business_id),
p AS (
  SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
),
s AS (
  SELECT p.*, n_shared / (c.size + d.size - n_shared) AS similarity
  FROM p JOIN c USING (business_id) JOIN c d ON d.business_id = p.other_id
)
SELECT business_id, rank::INT AS rank, other_id, n_shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id) AS rank FROM s
) WHERE rank <= 10
"""


def business_fair_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Every business's stars, corrected for how lenient or strict its reviewers are elsewhere."""
    rated = unique_reviews(reviews(spark, folder).select("review_id", "user_id", "business_id", "stars"))
    return fair_ratings(rated, "user_id", "business_id", "stars").withColumnsRenamed({"n": "n_rated", "mean": "mean_stars", "fair": "fair_stars"})


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the reviewers who began in a month, how many wrote in each month since, months without any included.

    Every cohort runs up to the latest month of all reviews.  Months come from the
    stored dates as they are.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    users = reviews(spark, folder).select("user_id", month).groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    active = materialize(active, "active-reviewers")
    last = active.agg(F.max("month").alias("last"))
    sizes = active.where("month = cohort").select("cohort", F.col("n_active").alias("size"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort", "size", F.explode(F.sequence("cohort", "last")).alias("month"))
    n = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.expr("cohort div 12").cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), n.alias("n_active"), (n / F.col("size")).alias("share"),
    )


REVIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month FROM reviews),
u AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n FROM m JOIN u USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS size FROM u GROUP BY ALL),
g AS (SELECT cohort_month, size, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS months_since FROM s)
SELECT cohort_month, months_since::INT AS months_since, coalesce(n, 0)::BIGINT AS n_active, coalesce(n, 0) / size AS share
FROM g LEFT JOIN a USING (cohort_month, months_since)
"""


def city_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored spelling of a city with that city's commonest spelling in the same state.

    Spellings mean the same city if they only differ in case or in spaces.  The
    commonest one is that of most businesses, equals in binary order.
    """
    counts = businesses(spark, folder).groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_businesses")).withColumn("same", tidy("city")).where("same <> ''")
    best = Window.partitionBy("state", "same").orderBy(F.col("n_businesses").desc(), "city")
    return counts.select("state", "city", F.first("city").over(best).alias("main_city"), "n_businesses")


CITY_SPELLING_MERGE_SQL = """
WITH c AS (
  SELECT state, city, regexp_replace(trim(lower(city), ' '), ' +', ' ', 'g') AS same, count(*)::BIGINT AS n_businesses
  FROM businesses GROUP BY ALL HAVING same <> ''
)
SELECT state, city, first_value(city) OVER (PARTITION BY state, same ORDER BY n_businesses DESC, city) AS main_city, n_businesses FROM c
"""


def business_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses of one city that may be the same one entered twice: their names are at most two edits apart.

    Case and extra spaces don't count, neither in names nor in cities.
    """
    places = businesses(spark, folder).select("business_id", "state", tidy("city").alias("city"), tidy("name").alias("name")).where("city <> ''")
    return near_equal_pairs(places, "business_id", "name", ["state", "city"]).withColumnsRenamed({"a": "business_a", "b": "business_b"})


# -- business directory summaries --------------------------------------------

def business_star_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, counts of businesses in star bins of width one (bins shared by all states)."""
    kept = listed_businesses(spark, folder).select("state", "stars")
    return histogram(kept, "stars", 1, by=["state"], center="bin_center")


BUSINESS_STAR_HISTOGRAMS_SQL = """
WITH k AS (
  SELECT state, ceil(stars - 0.5)::BIGINT AS bin_center FROM businesses
  WHERE name IS NOT NULL AND state IS NOT NULL AND stars IS NOT NULL AND review_count IS NOT NULL
),
c AS (SELECT state, bin_center, count(*) AS n FROM k GROUP BY state, bin_center),
b AS (SELECT min(bin_center) AS lo, max(bin_center) AS hi FROM k),
g AS (SELECT s.state, unnest(range(b.lo, b.hi + 1)) AS bin_center FROM (SELECT DISTINCT state FROM k) s, b)
SELECT g.state, g.bin_center::BIGINT AS bin_center, coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING (state, bin_center)
"""


def business_review_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses per review-count bin of width ten, centred on multiples of ten, empty bins included."""
    kept = listed_businesses(spark, folder).select("review_count")
    return histogram(kept, "review_count", 10, center="bin_center")


BUSINESS_REVIEW_COUNT_HISTOGRAM_SQL = """
WITH k AS (
  SELECT ceil((review_count - 5) / 10.0)::BIGINT AS k FROM businesses
  WHERE name IS NOT NULL AND state IS NOT NULL AND stars IS NOT NULL AND review_count IS NOT NULL
),
c AS (SELECT k, count(*) AS n FROM k GROUP BY k),
g AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM k)
SELECT (g.k * 10)::BIGINT AS bin_center, coalesce(c.n, 0)::BIGINT AS n FROM g LEFT JOIN c USING (k)
"""


def state_star_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of star ratings per state."""
    kept = listed_businesses(spark, folder).select("state", "stars")
    return box_stats(kept, ["state"], "stars").select(
        "state", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


STATE_STAR_BOX_STATS_SQL = """
WITH k AS (
  SELECT state, stars FROM businesses
  WHERE name IS NOT NULL AND state IS NOT NULL AND stars IS NOT NULL AND review_count IS NOT NULL
),
q AS (
  SELECT state, count(*) AS n, quantile_cont(stars, 0.25) AS q1, quantile_cont(stars, 0.5) AS median,
         quantile_cont(stars, 0.75) AS q3 FROM k GROUP BY state
)
SELECT q.state, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(k.stars) FILTER (WHERE k.stars >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(k.stars) FILTER (WHERE k.stars <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE k.stars < q.q1 - 1.5 * (q.q3 - q.q1) OR k.stars > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_outliers
FROM q JOIN k USING (state) GROUP BY q.state, q.n, q.q1, q.median, q.q3
"""


def businesses_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Listed businesses per state, largest first, then state."""
    kept = listed_businesses(spark, folder)
    return (
        kept.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_businesses"))
        .orderBy(F.col("n_businesses").desc(), F.col("state").asc())
    )


BUSINESSES_PER_STATE_SQL = """
SELECT state, count(*)::BIGINT AS n_businesses FROM businesses
WHERE name IS NOT NULL AND state IS NOT NULL AND stars IS NOT NULL AND review_count IS NOT NULL
GROUP BY state ORDER BY n_businesses DESC, state
"""


def city_reviewer_reach_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per city (HyperLogLog++, relative standard deviation ``rsd``).

    Repeated review rows cannot change a distinct count, so no de-duplication
    shuffle is needed: each task folds its rows into a fixed-size sketch.
    """
    revs = reviews(spark, folder).select("business_id", "user_id")
    cities = businesses(spark, folder).select("business_id", "city").where(F.col("city").isNotNull())
    return (
        revs.join(cities, "business_id")
        .groupBy("city")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_reviewers"))
    )


# -- reviews by day and votes ------------------------------------------------

def daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per calendar day from the first to the last review day, days without reviews as 0."""
    revs = unique_reviews(reviews(spark, folder).select("review_id", "date"))
    days = revs.select(F.to_date("date").alias("day"))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_reviews"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews")
    )


DAILY_REVIEW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, date FROM reviews),
c AS (SELECT CAST(date AS DATE) AS day, count(*) AS n FROM r GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT g.day, coalesce(c.n, 0)::BIGINT AS n_reviews FROM g LEFT JOIN c USING (day)
"""


def review_votes_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's vote counts with missing counts as 0."""
    revs = unique_reviews(reviews(spark, folder).select("review_id", "useful", "funny", "cool"))
    return revs.na.fill(0, subset=["useful", "funny", "cool"])


REVIEW_VOTES_FILLED_SQL = """
SELECT DISTINCT review_id, coalesce(useful, 0) AS useful, coalesce(funny, 0) AS funny, coalesce(cool, 0) AS cool
FROM reviews
"""


def review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The review table with every ``review_id`` once and all nine columns unchanged."""
    return unique_reviews(reviews(spark, folder))


REVIEW_INGEST_SQL = "SELECT DISTINCT * FROM reviews"


def ingest_reviews_jsonl(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Load JSON-lines reviews with the declared schema into ``table_name``, each review once.

    The table is replaced, so loading the same input again gives the same table.
    """
    from tablekit.sources.files import read_jsonl

    df = unique_reviews(read_jsonl(spark, path, REVIEW_SCHEMA))
    write_table(df, table_name, mode="overwrite")
    return spark.table(table_name)
