"""Word statistics over review texts.

The corpus is the text of each distinct review once (repeated deliveries do
not add to it); a null text contributes nothing.  Text is used as stored,
without Unicode normalisation, so a decomposed accent splits a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.text import class_scores, distinctive_words, frequent_words, most_used_word, ngram_count, word_count
from tablekit.plans.businesses import reviews, unique_reviews
from tablekit.session import materialize, spread
from tablekit.sources.files import write_lines


def review_texts(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Texts (and any extra columns) with ``times``, how often to count them; null texts dropped.

    Every stored row counts once.  A review that was delivered n times is listed
    once more with 1 - n, so that it counts once in all.  Repeated ids are found
    from the id column alone; only their texts are gathered to be compared.
    """
    revs = reviews(spark, folder).select("review_id", "text", *cols)
    copies = revs.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    surplus = revs.join(materialize(copies, "repeated-reviews"), "review_id").distinct()
    each = spread(revs.withColumn("times", F.lit(1).cast("long")).drop("review_id"))
    return each.unionByName(surplus.select("text", *cols, (1 - F.col("copies")).alias("times"))).where(F.col("text").isNotNull())


def long_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word of five or more ASCII letters."""
    return word_count(review_texts(spark, folder), "text", mode="long", times="times")


def write_word_counts(df: DataFrame, path: str) -> None:
    """Tab-separated ``word<TAB>n`` lines."""
    write_lines(df.select("word", "n"), path)


def most_used_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """The commonest lower-cased token (apostrophes kept inside tokens); ties to the greatest word."""
    return most_used_word(review_texts(spark, folder), "text", mode="apostrophe", times="times")


def review_trigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each case-sensitive word trigram within a line."""
    return ngram_count(review_texts(spark, folder), "text", n=3, name="trigram", times="times")


def useful_review_words(spark: SparkSession, folder: str, min_count: int = 1000) -> DataFrame:
    """Words over-represented in reviews with more than five useful votes, and in reviews with none."""
    texts = review_texts(spark, folder, "useful")
    segments = {"useful": F.col("useful") > 5, "useless": F.col("useful") == 0}
    return distinctive_words(texts, "text", segments, min_count=min_count, times="times")


def write_segment_words(df: DataFrame, folder: str) -> None:
    """One tab-separated file per segment, words by score descending."""
    for seg in [r[0] for r in df.select("segment").distinct().collect()]:
        part = df.where(F.col("segment") == seg).select("word", "score")
        write_lines(part, f"{folder}/{seg}", order_by=[F.col("score").desc(), F.col("word")], single_file=True)


def frequent_words_approx(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Lower-cased words making up at least ``share`` of all tokens, with their counts."""
    return frequent_words(review_texts(spark, folder), "text", share=share, times="times")


def review_tone_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every review with ``score`` and ``tone``, learned from the words of reviews above and below three stars.

    Unrated reviews and those of three stars are scored too.  Without a good or without
    a bad review, score and tone are null.
    """
    revs = materialize(unique_reviews(reviews(spark, folder).select("review_id", "stars", "text")), "reviews")
    good = F.when(F.col("stars") > 3, True).when(F.col("stars") < 3, False)
    scores = class_scores(revs.withColumn("good", good), "review_id", "text", "good")
    tone = F.when(F.col("score") > 0, "good").when(F.col("score") <= 0, "bad")
    return revs.select("review_id", "stars").join(scores, "review_id").select("review_id", "stars", "score", tone.alias("tone"))


def tone_agreement(scored: DataFrame) -> DataFrame:
    """How many good (above three stars) and bad (below three) reviews get their own tone."""
    own = F.when(F.col("stars") > 3, "good").when(F.col("stars") < 3, "bad")
    rated = scored.withColumn("class", own).where("class is not null")
    return rated.groupBy("class").agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("class") == F.col("tone")).alias("n_same_tone"))


REVIEW_TONE_SCORES_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, stars, text FROM reviews),
t AS (SELECT review_id, stars, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS w FROM r),
c AS (SELECT w, count(*) FILTER (WHERE stars > 3) AS g, count(*) FILTER (WHERE stars < 3) AS b FROM t WHERE stars <> 3 GROUP BY w),
n AS (SELECT sum(g) AS ng, sum(b) AS nb, count(*) AS v FROM c),
p AS (SELECT ln((count(*) FILTER (WHERE stars > 3))::DOUBLE / nullif(count(*) FILTER (WHERE stars < 3), 0)) AS prior FROM r),
s AS (SELECT review_id, sum(ln(((g + 1) / (ng + v)) / ((b + 1) / (nb + v)))) AS words FROM t JOIN c USING (w), n GROUP BY review_id)
SELECT review_id, stars, prior + coalesce(words, 0) AS score, CASE WHEN score > 0 THEN 'good' WHEN score <= 0 THEN 'bad' END AS tone
FROM r LEFT JOIN s USING (review_id), p
"""
