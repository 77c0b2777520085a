"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits tell which rules failed.  Policies are versioned sets
of rules; applying one, or asking what would change without one of its rules,
only needs the bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5

#: Rules in the order of their bits: name and the condition under which a text fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 0.3 * n_words",
    "duplicate_lines": "n_dup_lines > 0.5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Rules that each version of the policy applies.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "many_symbols", "duplicate_lines", "odd_word_length"],
}


def policy_mask(version: int) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[version])


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every text.

    Words are separated by ASCII white space; a null text has none.  Windows are
    compared by a 64-bit hash.  Where some hash repeats, the hashes are sorted with
    their positions, equal ones become neighbours, and the words that any repeated
    window covers are added up from the gaps between their starting positions.
    """
    blank = " \t\n\x0b\x0c\r"
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.trim(text, F.lit(blank))
    split = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.when(inner != "", F.split(inner, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(blank)) != "").alias("lines"),
    )
    hashed = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), "
            f"i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})))"
        ).alias("hashes"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    ordered = hashed.select(
        "id", *counts,
        F.expr("if(size(array_distinct(hashes)) = size(hashes), array(), sort_array(transform(hashes, (h, i) -> struct(h as h, i as i))))").alias("windows"),
    )
    repeated = ordered.select(
        "id", *counts,
        F.expr(
            "sort_array(transform(filter(windows, (w, k) -> (k > 0 and windows[greatest(k - 1, 0)].h = w.h) "
            "or (k < size(windows) - 1 and windows[least(k + 1, size(windows) - 1)].h = w.h)), w -> w.i))"
        ).alias("starts"),
    )
    covered = F.expr(
        f"aggregate(transform(starts, (s, k) -> if(k = size(starts) - 1, {WINDOW}, "
        f"least({WINDOW}, starts[least(k + 1, size(starts) - 1)] - s))), 0L, (a, x) -> a + x)"
    )
    return repeated.select(F.col("id").alias(id_col), *counts, covered.alias("n_repeat_words"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules that it fails."""
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measurements(docs, id_col, text_col).withColumn("failed", bits.cast("long"))


def passes(version: int) -> F.Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(book: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, and ``n_only``, the documents kept without it.

    Documents are first counted by their failure bits, so only a few rows meet.
    """
    counts = book.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(version))).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, rule in enumerate(RULES) if rule in POLICIES[version]])
    each = counts.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdicts of the basic and the full policy for every document."""
    book = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return book.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), passes(2).alias("kept"), "failed",
    )
