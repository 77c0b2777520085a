"""Reports over a book catalogue exported as CSV.

Page counts arrive as text such as ``352 pages``; the number before the
first space is taken.  Author and genre lists are packed with ``|``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalars import leading_int, split_list
from tablekit.operators.clean import cut
from tablekit.operators.windows import with_sorted_position
from tablekit.sources.files import table

BOOK_SCHEMA = (
    "book_id bigint, book_title string, book_authors string, book_pages string, book_rating double, "
    "book_rating_count bigint, book_review_count bigint, book_format string, genres string"
)
RATING_EDGES = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def books(spark: SparkSession, folder: str) -> DataFrame:
    """Every book with ``pages`` parsed from ``book_pages`` (null when absent or not a number)."""
    return table(spark, folder, "books", BOOK_SCHEMA).withColumn("pages", leading_int("book_pages"))


_PAGES = "TRY_CAST(split_part(book_pages, ' ', 1) AS INTEGER)"


def author_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Books by one author against books by several: counts (before any page filter) and mean pages."""
    b = books(spark, folder).where(F.col("book_authors").isNotNull())
    return b.groupBy(F.col("book_authors").contains("|").alias("multi_author")).agg(
        F.count(F.lit(1)).alias("n_books"), F.avg("pages").alias("mean_pages")
    )


AUTHOR_COUNT_COMPARISON_SQL = f"""
SELECT contains(book_authors, '|') AS multi_author, count(*)::BIGINT AS n_books, avg({_PAGES}) AS mean_pages
FROM books WHERE book_authors IS NOT NULL GROUP BY 1
"""


def book_catalog_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: book count, then page, review and rating figures over books with a page count."""
    b = books(spark, folder)
    has_pages = F.col("pages").isNotNull()
    return b.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.avg("pages").alias("mean_pages"),
        F.median("pages").cast("double").alias("median_pages"),
        F.avg(F.when(has_pages, F.col("book_review_count"))).alias("mean_reviews"),
        F.count_if(has_pages & (F.col("book_rating") >= 4.25)).alias("n_rating_ge_425"),
        F.count_if(has_pages & (F.col("book_rating") <= 4)).alias("n_rating_le_4"),
    )


BOOK_CATALOG_OVERVIEW_SQL = f"""
WITH b AS (SELECT *, {_PAGES} AS pages FROM books)
SELECT count(*)::BIGINT AS n_books, avg(pages) AS mean_pages, quantile_cont(pages, 0.5) AS median_pages,
       avg(book_review_count) FILTER (WHERE pages IS NOT NULL) AS mean_reviews,
       count(*) FILTER (WHERE pages IS NOT NULL AND book_rating >= 4.25)::BIGINT AS n_rating_ge_425,
       count(*) FILTER (WHERE pages IS NOT NULL AND book_rating <= 4)::BIGINT AS n_rating_le_4
FROM b
"""


def book_means_by_rating_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Means of rating, rating count, review count and pages per right-closed one-point rating bin.

    All five bins are listed, empty ones with null means; the bin list is a
    five-row literal table joined to the aggregate.
    """
    b = books(spark, folder).where(F.col("pages").isNotNull())
    lower, upper = cut("book_rating", RATING_EDGES)
    binned = b.withColumn("bin_lower", lower).where(F.col("bin_lower").isNotNull())
    agg = binned.groupBy("bin_lower").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.avg("book_rating").alias("mean_rating"),
        F.avg("book_rating_count").alias("mean_rating_count"),
        F.avg("book_review_count").alias("mean_review_count"),
        F.avg("pages").alias("mean_pages"),
    )
    spark_ = b.sparkSession
    bins = spark_.createDataFrame(
        [(float(a), float(c)) for a, c in zip(RATING_EDGES[:-1], RATING_EDGES[1:])], "bin_lower double, bin_upper double"
    )
    return (
        bins.join(agg, "bin_lower", "left")
        .select(
            "bin_lower",
            "bin_upper",
            F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"),
            "mean_rating",
            "mean_rating_count",
            "mean_review_count",
            "mean_pages",
        )
        .orderBy("bin_lower")
    )


BOOK_MEANS_BY_RATING_BIN_SQL = f"""
WITH b AS (SELECT *, {_PAGES} AS pages FROM books),
k AS (SELECT *, ceil(book_rating) - 1 AS bin_lower FROM b WHERE pages IS NOT NULL AND book_rating > 0 AND book_rating <= 5),
bins AS (SELECT unnest(range(0, 5))::DOUBLE AS bin_lower)
SELECT bins.bin_lower, bins.bin_lower + 1 AS bin_upper, count(k.book_id)::BIGINT AS n_books,
       avg(k.book_rating) AS mean_rating, avg(k.book_rating_count) AS mean_rating_count,
       avg(k.book_review_count) AS mean_review_count, avg(k.pages) AS mean_pages
FROM bins LEFT JOIN k ON k.bin_lower = bins.bin_lower GROUP BY bins.bin_lower ORDER BY bins.bin_lower
"""


def book_genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: books, mean and median rating, mean and median pages.

    Genres are split within each book's own row; a genre repeated in one list
    counts once, and empty pieces are ignored.
    """
    b = books(spark, folder).where(F.col("pages").isNotNull())
    genres = F.array_distinct(F.filter(split_list("genres", "|"), lambda g: g != F.lit("")))
    exploded = b.select("book_rating", "pages", F.explode(genres).alias("genre"))
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.avg("book_rating").alias("mean_rating"),
        F.median("book_rating").cast("double").alias("median_rating"),
        F.avg("pages").alias("mean_pages"),
        F.median("pages").cast("double").alias("median_pages"),
    )


BOOK_GENRE_STATS_SQL = f"""
WITH b AS (SELECT *, {_PAGES} AS pages FROM books),
g AS (
  SELECT DISTINCT book_id, book_rating, pages, genre
  FROM (SELECT book_id, book_rating, pages, unnest(string_split(genres, '|')) AS genre FROM b WHERE pages IS NOT NULL)
  WHERE genre <> ''
)
SELECT genre, count(*)::BIGINT AS n_books, avg(book_rating) AS mean_rating, quantile_cont(book_rating, 0.5) AS median_rating,
       avg(pages) AS mean_pages, quantile_cont(pages, 0.5) AS median_pages
FROM g GROUP BY genre
"""


def book_title_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every book's position in the alphabetical (binary) order of titles; equal titles by id."""
    titles = table(spark, folder, "books", BOOK_SCHEMA).select("book_id", "book_title")
    return with_sorted_position(titles, ["book_title", "book_id"]).select("position", "book_id", "book_title")


BOOK_TITLE_INDEX_SQL = "SELECT row_number() OVER (ORDER BY book_title, book_id) AS position, book_id, book_title FROM books"
