"""Word statistics over a text column.

Tokenising is a built-in regular-expression extraction (JVM side), the
tokens are exploded and counted with an ordinary aggregation, which
combines counts inside each task before the shuffle: the vocabulary, not
the corpus, crosses the network.

``times`` names a column that says how often a row's text counts (once without
it).  A negative number takes words back, so copies can be left out of a count
without moving the texts that have none.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.scalars import tokens
from tablekit.session import materialize, spread_text

#: Characters of text whose n-grams one task counts.  Most n-grams are rare, so a task
#: holds nearly all of its own until it ends, in some 20 bytes for each character.
NGRAM_TASK_CHARS = 8_000_000


def _times(times: str | None) -> Column:
    return (F.col(times) if times else F.lit(1)).cast("long").alias("__times")


def word_count(df: DataFrame, text: str, mode: str = "long", name: str = "word", times: str | None = None, lower: bool = False) -> DataFrame:
    """``(word, n)`` for every token of ``text`` in the given tokeniser mode."""
    words = df.select(F.explode(tokens(text, mode, lower=lower)).alias(name), _times(times))
    return words.groupBy(name).agg(F.sum("__times").alias("n"))


def most_used_word(df: DataFrame, text: str, mode: str = "apostrophe", times: str | None = None) -> DataFrame:
    """The single commonest token; among equal counts the greatest word (code-point order) wins."""
    counts = word_count(df, text, mode, times=times)
    return counts.orderBy(F.col("n").desc(), F.col("word").desc()).limit(1)


def ngram_count(
    df: DataFrame, text: str, n: int = 3, mode: str = "inner_apostrophe", name: str = "ngram", times: str | None = None
) -> DataFrame:
    """Case-sensitive space-joined n-grams of consecutive tokens within each line (never across a line feed).

    Large texts are dealt over more tasks first: moving them costs less than spilling their n-grams.
    """
    lines = spread_text(df, text, NGRAM_TASK_CHARS).select(F.explode(F.split(F.col(text), "\n")).alias("__line"), _times(times))
    toks = lines.select(tokens("__line", mode).alias("__t"), "__times").where(F.size("__t") >= n)
    grams = toks.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("__t") - (n - 1)),
                lambda i: F.array_join(F.slice("__t", i, n), " "),
            )
        ).alias(name),
        "__times",
    )
    return grams.groupBy(name).agg(F.sum("__times").alias("n"))


def distinctive_words(
    df: DataFrame,
    text: str,
    segments: Mapping[str, Column],
    min_count: int = 1000,
    mode: str = "word",
    times: str | None = None,
) -> DataFrame:
    """Per segment, words scored ``ln(n_seg / N_seg) - ln(n_all / N_all)``.

    Only words with ``n_all > min_count`` that occur in the segment are
    reported.  One aggregation per word counts every segment at once
    (conditional counts); that word table is written once to the checkpoint
    folder, because both the totals (sums over it, taken before the
    frequency cut, broadcast as one row) and the scores read it.
    """
    names = list(segments)
    flags = [F.when(cond, F.lit(True)).otherwise(F.lit(False)).alias(f"__in_{i}") for i, cond in enumerate(segments.values())]
    words = df.select(F.explode(tokens(text, mode)).alias("word"), _times(times), *flags)
    per_word = materialize(
        words.groupBy("word").agg(
            F.sum("__times").alias("n_all"),
            *[F.sum(F.when(F.col(f"__in_{i}"), F.col("__times")).otherwise(0)).alias(f"n_{i}") for i in range(len(names))],
        ),
        "word-counts",
    )
    totals = per_word.agg(
        F.sum("n_all").alias("tot_all"), *[F.sum(f"n_{i}").alias(f"tot_{i}") for i in range(len(names))]
    )
    frequent = per_word.where(F.col("n_all") > F.lit(min_count)).crossJoin(F.broadcast(totals))
    scored = frequent.select(
        "word",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(nm).alias("segment"),
                        F.col(f"n_{i}").alias("n_seg"),
                        F.when(
                            F.col(f"n_{i}") > 0,
                            F.ln(F.col(f"n_{i}") / F.col(f"tot_{i}")) - F.ln(F.col("n_all") / F.col("tot_all")),
                        ).alias("score"),
                    )
                    for i, nm in enumerate(names)
                ]
            )
        ),
    )
    return scored.where(F.col("n_seg") >= 1).select("segment", "word", "score")


def frequent_words(df: DataFrame, text: str, share: float = 0.001, mode: str = "word", lower: bool = True, times: str | None = None) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts are exact (per-task combined, then merged), which is within any
    error allowance of an approximate frequent-items answer; the word table
    is written once to the checkpoint folder and read twice, for the total
    token count (a one-row aggregate) and for the threshold filter.
    """
    counts = materialize(word_count(df, text, mode, times=times, lower=lower).withColumnRenamed("n", "approx_n"), "word-counts")
    total = counts.agg(F.sum("approx_n").alias("__total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_n") >= F.lit(share) * F.col("__total"))
        .select("word", "approx_n")
    )


#: Words whose weights are sent to every task; they make up most of any text.
COMMON_WORDS = 50_000


def class_scores(df: DataFrame, id_col: str, text: str, label: str, mode: str = "word") -> DataFrame:
    """Naive Bayes scores ``(id, score)``: above 0 if the text reads more like those whose boolean ``label`` is true.

    The weight of a word is the log ratio of its shares in the two classes, each count
    raised by one; words found in neither add nothing.  Texts without a label are scored
    but teach nothing.  The score is null if a class has no row.  ``id_col`` must be unique.

    The weights of the commonest words are joined within each task, so only what the
    texts hold of rarer words is shuffled, and no common word becomes a hot key.
    """
    rows = materialize(df.select(F.col(id_col).alias("id"), F.col(label).alias("label"), tokens(text, mode).alias("words")), "tokens")
    sizes = rows.agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no")).first()
    if not sizes["yes"] or not sizes["no"]:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("score"))
    words = rows.select("id", "label", F.explode("words").alias("word"))
    known = words.where("label is not null").groupBy("word").agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no"))
    counts = materialize(known, "word-counts")
    totals = counts.agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"), F.count(F.lit(1)).alias("distinct"))
    shift = F.ln((F.col("all_no") + F.col("distinct")) / (F.col("all_yes") + F.col("distinct")))
    weights = counts.crossJoin(F.broadcast(totals)).select("word", (F.ln((F.col("yes") + 1) / (F.col("no") + 1)) + shift).alias("weight"), (F.col("yes") + F.col("no")).alias("n"))
    common = materialize(weights.orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).select("word", "weight"), "common-words")
    rare = weights.select("word", "weight").join(common, "word", "left_anti")
    near = words.select("id", "word").join(F.broadcast(common), "word").groupBy("id").agg(F.sum("weight").alias("part"))
    far = words.select("id", "word").join(F.broadcast(common), "word", "left_anti").join(rare, "word").groupBy("id").agg(F.sum("weight").alias("part"))
    sums = near.union(far).groupBy("id").agg(F.sum("part").alias("part"))
    prior = F.ln(F.lit(sizes["yes"] / sizes["no"]))
    return rows.select("id").join(sums, "id", "left").select(F.col("id").alias(id_col), (prior + F.coalesce("part", F.lit(0.0))).alias("score"))
