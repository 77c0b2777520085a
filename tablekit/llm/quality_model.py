"""Quality classifier: supervised subword embeddings.

A document is the average of learned vectors of its hashed words and character
n-grams, followed by a softmax over the two classes.  Vectors and output layer
are trained together by stochastic gradient descent on a bounded sample of
labelled documents.  As scoring is linear in the averaged vectors, the trained
model is applied as one number per hash bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.hashing import split_words

#: Hash buckets, length of the learned vectors, passes over the sample, first learning rate.
BUCKETS, WIDTH, EPOCHS, RATE = 1 << 16, 16, 8, 1.0
#: Most labelled documents per class that are used for training.
SAMPLE_PER_CLASS = 3000
#: Score from which a document counts as good.
GOOD = 0.7

_BLOCK = 1 << 20
_REPEATED = BUCKETS - 1


def bucket_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs among a text's words and byte trigrams.

    A word that repeats the one before it counts for a bucket of its own.
    """
    counts = np.zeros(BUCKETS, np.int64)
    words = split_words(text)
    if not words:
        return counts
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    buckets = (hashed & np.uint32(BUCKETS - 1)).astype(np.int64)
    buckets[1:][hashed[1:] == hashed[:-1]] = _REPEATED
    counts += np.bincount(buckets, minlength=BUCKETS)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, max(0, len(raw) - 2), _BLOCK):
        part = raw[at : at + _BLOCK + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(grams >> np.uint32(16), minlength=BUCKETS)
    return counts


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> tuple[np.ndarray, float]:
    """Fit vectors and output layer; return each bucket's weight for class 1 and the bias.

    A document is given as its buckets and their shares.
    """
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    output, bias = np.zeros((WIDTH, 2)), np.zeros(2)
    steps, step = EPOCHS * max(1, len(documents)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(documents)):
            buckets, shares = documents[i]
            rate = RATE * (1 - step / steps)
            hidden = shares @ vectors[buckets]
            logits = hidden @ output + bias
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            back = output @ slope
            output -= rate * np.outer(hidden, slope)
            bias -= rate * slope
            vectors[buckets] -= rate * np.outer(shares, back) * len(buckets) ** 0.5
            step += 1
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on at most ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).
    Only hashed counts of the sample reach the driver, never its texts.  Without
    labelled documents every score is 0.5.
    """
    chosen = [labels.where(F.col("quality") == q).select(F.col("doc_id").alias("chosen_id"), F.lit(q).alias("label")).orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(per_class) for q in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(batch["doc_id"], batch["text"], batch["label"]):
                counts = bucket_counts(text)
                buckets = np.flatnonzero(counts)
                if len(buckets):
                    rows.append((doc_id, label, buckets.astype("<i4").tobytes(), (counts[buckets] / counts.sum()).astype("<f4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "label", "buckets", "shares"])

    rows = (
        docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("chosen_id")).select("doc_id", "text", "label")
        .mapInPandas(shares, "doc_id long, label int, buckets binary, shares binary")
        .toPandas()
        .sort_values(["doc_id", "label"])
    )
    return train([(np.frombuffer(b, "<i4"), np.frombuffer(s, "<f4")) for b, s in zip(rows["buckets"], rows["shares"])], rows["label"].tolist())


def quality_score(model: tuple[np.ndarray, float], text_col: str = "text") -> F.Column:
    """Column with each text's probability of being good, 0 to 1; null and empty texts are scored by the bias alone."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> float:
            counts = bucket_counts(text)
            return float(1 / (1 + np.exp(-bias - counts @ weights / max(1, counts.sum()))))

        return pd.Series([one(t) for t in texts], dtype="float64")

    return score(F.col(text_col))


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_quality(spark: SparkSession, folder: str) -> tuple[np.ndarray, float]:
    """The model fitted to a folder's ``documents`` and ``labels`` outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it reaches the acceptance threshold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(learned_quality(spark, folder)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))
