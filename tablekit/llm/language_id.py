"""Language identification by nearest centroids.

A text is a vector of hashed byte trigrams of its lower-cased letters, weighted
by TF-IDF and normalised.  Each language is described by several centroids,
found by clustering its training vectors on the sphere.  The closest centroid by
cosine gives the language; a text that lies farther from it than nearly all
training texts do is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.quality_model import held_out

#: Hash buckets, centroids per language, clustering steps, and texts that the model is fitted to in all.
BUCKETS, CENTROIDS, STEPS, SAMPLE = 1 << 12, 4, 12, 2000
#: Share of a centroid's training texts that may lie farther away than the rejection distance.
REJECTED_SHARE = 0.01
#: Language of texts without letters.
UNKNOWN = "und"

#: Letters and numerals such as ½, which only ``isalpha`` tells apart.
_LETTER = re.compile(r"[^\W\d_]")
_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 1 << 20


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed trigram counts of a text's letters, words separated by one space; None without letters."""
    if not text or not any(found[0].isalpha() for found in _LETTER.finditer(text)):
        return None
    raw = np.frombuffer(f" {_NO_LETTERS.sub(' ', text.lower())} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(raw) - 2, _BLOCK):
        part = raw[at : at + _BLOCK + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(grams >> np.uint32(20), minlength=BUCKETS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """A fitted model: term weights, and the centroids with their languages and least cosines."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its centroid (0 to 1), and whether that is too far to be trusted."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centres @ _unit(np.log1p(counts) * self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best])


def fit_centroids(counts: np.ndarray, languages: list[str]) -> Centroids:
    """Cluster the trigram counts of each language into at most ``CENTROIDS`` groups."""
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, names = _unit(np.log1p(counts) * idf), np.array(languages, dtype=object)
    centres, owners, least = [], [], []
    for language in sorted(set(languages)):
        own = vectors[names == language]
        chosen = [0]
        while len(chosen) < min(CENTROIDS, len(own)):
            chosen.append(int((own @ own[chosen].T).max(axis=1).argmin()))
        middle = own[chosen]
        for _ in range(STEPS):
            group = (own @ middle.T).argmax(axis=1)
            middle = _unit(np.array([own[group == k].mean(axis=0) if (group == k).any() else middle[k] for k in range(len(middle))]))
        cosines = own @ middle.T
        group = cosines.argmax(axis=1)
        for k in range(len(middle)):
            if (group == k).any():
                centres.append(middle[k])
                owners.append(language)
                least.append(np.quantile(cosines[group == k, k], REJECTED_SHARE))
    return Centroids(idf, np.array(centres, np.float32).reshape(-1, BUCKETS), owners, np.array(least))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Centroids:
    """Fit the model to about ``sample`` documents, an equal number per language as far as there are.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language are
    ignored.  Documents are chosen by a hash of their ids, and only fixed-size
    trigram counts reach the driver.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null")
    totals = known.groupBy("lang").agg(F.count("*").alias("n"))
    n_languages = max(1, min(sample, totals.count()))
    rate = F.least(F.lit(1.0), sample / (n_languages * F.col("n")))
    quota = F.broadcast(totals.orderBy(F.desc("n"), "lang").limit(sample).select(F.col("lang").alias("sampled"), rate.alias("rate")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, lang, c.astype("<f4").tobytes()) for i, lang, c in zip(batch["doc_id"], batch["lang"], map(trigram_counts, batch["text"])) if c is not None]
            yield pd.DataFrame(found, columns=["doc_id", "lang", "counts"])

    chosen = known.join(quota, known["lang"] == F.col("sampled")).where(place < F.col("rate"))
    rows = chosen.select("doc_id", "text", "lang").mapInPandas(count, "doc_id long, lang string, counts binary").toPandas().sort_values(["doc_id", "lang"])
    return fit_centroids(np.frombuffer(b"".join(rows["counts"]), "<f4").reshape(-1, BUCKETS), rows["lang"].tolist())


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, predicted language, cosine score and rejection mark of every document."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(text) for text in texts], columns=["lang_pred", "score", "rejected"])

    return docs.select(F.col(id_col), nearest(F.col(text_col)).alias("found")).select(id_col, "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
