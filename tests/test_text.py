"""Word statistics: small known cases and a brute-force recount in plain Python."""

import collections
import math
import os

import duckdb
import pytest
import regex

from tablekit.functions.scalars import tokens
from tablekit.operators import text as text_operators
from tablekit.operators.text import distinctive_words, most_used_word, ngram_count, word_count
from tablekit.plans import review_text as RT

WORD = regex.compile(r"[\p{L}\p{N}_]+")
APOS = regex.compile(r"[\p{L}\p{N}_']+")
INNER = regex.compile(r"[\p{L}\p{N}_]+(?:'+[\p{L}\p{N}_]+)*")
LONG = regex.compile(r"^[a-zA-Z]{5,}$")


def _corpus(folder):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT DISTINCT ON (review_id) review_id, text, useful FROM read_parquet('{folder}/reviews.parquet')"
    ).fetchall()
    return [(t, u) for _rid, t, u in rows if t is not None]


def test_tokeniser_modes(spark):
    df = spark.createDataFrame([("'Tis don't élève Plain world9 dogs'",)], "t string")
    row = df.select(
        tokens("t", "word").alias("w"),
        tokens("t", "long").alias("l"),
        tokens("t", "apostrophe").alias("a"),
        tokens("t", "inner_apostrophe").alias("i"),
    ).first()
    assert row["w"] == ["Tis", "don", "t", "élève", "Plain", "world9", "dogs"]
    assert row["l"] == ["plain"]
    assert row["a"] == ["'tis", "don't", "élève", "plain", "world9", "dogs'"]
    assert row["i"] == ["Tis", "don't", "élève", "Plain", "world9", "dogs"]


def test_small_cases(spark):
    df = spark.createDataFrame([("b a B A",)], "t string")
    assert [tuple(r) for r in most_used_word(df, "t").collect()] == [("b", 2)]
    lines = spark.createDataFrame([("a b c d\ne f",)], "t string")
    got = {r["ngram"]: r["n"] for r in ngram_count(lines, "t").collect()}
    assert got == {"a b c": 1, "b c d": 1}
    seg = spark.createDataFrame([("a a b", 1), ("a b b c", 0)], "t string, s int")
    scores = {r["word"]: r["score"] for r in distinctive_words(seg, "t", {"seg": seg.s == 1}, min_count=1).collect()}
    assert math.isclose(scores["a"], math.log(14 / 9)) and math.isclose(scores["b"], math.log(7 / 9))
    assert set(scores) == {"a", "b"}


def test_ngrams_of_much_text_are_counted_in_more_tasks(spark, monkeypatch):
    rows = [("a b c d\ne f", 1), (None, 1), ("", 1), ("b c d", 1), ("b c d", -1)] * 20
    df = spark.createDataFrame(rows, "t string, times int").coalesce(1)

    def counted(frame):
        found = ngram_count(frame, "t", times="times")
        return {r["ngram"]: r["n"] for r in found.collect()}, "RoundRobinPartitioning(6)" in found._jdf.queryExecution().toString()

    expected = {"a b c": 20, "b c d": 20}
    assert counted(df) == (expected, False)
    monkeypatch.setattr(text_operators, "NGRAM_TASK_CHARS", 80)
    assert counted(df) == (expected, True)  # 420 characters
    assert counted(df.where("t is null")) == ({}, False)
    assert counted(df.where("false")) == ({}, False)


@pytest.fixture(scope="module")
def corpus():
    return _corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_long_word_count(spark, sf_mid, corpus):
    exp = collections.Counter(w.lower() for t, _ in corpus for w in WORD.findall(t) if LONG.match(w))
    got = {r["word"]: r["n"] for r in RT.long_word_count(spark, sf_mid).collect()}
    assert got == dict(exp)


def test_most_used_word(spark, sf_mid, corpus):
    c = collections.Counter(w.lower() for t, _ in corpus for w in APOS.findall(t))
    best = max(c.items(), key=lambda kv: (kv[1], kv[0]))
    assert tuple(RT.most_used_word_report(spark, sf_mid).first()) == best


def test_trigrams(spark, sf_mid, corpus):
    c = collections.Counter()
    for t, _ in corpus:
        for line in t.split("\n"):
            toks = INNER.findall(line)
            for i in range(len(toks) - 2):
                c[" ".join(toks[i:i + 3])] += 1
    got = {r["trigram"]: r["n"] for r in RT.review_trigram_count(spark, sf_mid).collect()}
    assert got == dict(c)


def test_useful_words(spark, sf_mid, corpus):
    allc, useful, useless = collections.Counter(), collections.Counter(), collections.Counter()
    for t, u in corpus:
        ws = WORD.findall(t)
        allc.update(ws)
        if u is not None and u > 5:
            useful.update(ws)
        if u is not None and u == 0:
            useless.update(ws)
    n_all, n_u, n_z = sum(allc.values()), sum(useful.values()), sum(useless.values())
    exp = {}
    for w, n in allc.items():
        if n > 100:
            if useful[w]:
                exp[("useful", w)] = math.log(useful[w] / n_u) - math.log(n / n_all)
            if useless[w]:
                exp[("useless", w)] = math.log(useless[w] / n_z) - math.log(n / n_all)
    got = {(r["segment"], r["word"]): r["score"] for r in RT.useful_review_words(spark, sf_mid, min_count=100).collect()}
    assert got.keys() == exp.keys()
    assert all(math.isclose(got[k], exp[k], rel_tol=1e-9, abs_tol=1e-12) for k in exp)


def test_frequent_words(spark, sf_mid, corpus):
    c = collections.Counter(w.lower() for t, _ in corpus for w in WORD.findall(t))
    n = sum(c.values())
    got = {r["word"]: r["approx_n"] for r in RT.frequent_words_approx(spark, sf_mid).collect()}
    assert {w for w, k in c.items() if k >= 0.001 * n} <= set(got)
    assert all(c[w] >= 0.0005 * n and abs(c[w] - k) <= 0.0005 * n for w, k in got.items())


def test_empty_segment_gives_no_rows(spark):
    seg = spark.createDataFrame([("a a b", 0), ("a b b c", 0)], "t string, s int")
    got = distinctive_words(seg, "t", {"none": seg.s == 1, "all": seg.s == 0}, min_count=1).collect()
    assert {r["segment"] for r in got} == {"all"}
    assert all(abs(r["score"]) < 1e-12 for r in got)


def test_negative_times_take_copies_back(spark):
    df = spark.createDataFrame([("a b a", 1), ("a b a", 1), ("a b a", -1), ("c", 1)], "t string, times int")
    assert {r["word"]: r["n"] for r in word_count(df, "t", "word", times="times").collect()} == {"a": 2, "b": 1, "c": 1}


def test_review_texts_are_not_shuffled_to_drop_copies(spark, sf_small):
    plan = RT.long_word_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    with_text = [line for line in plan.splitlines() if "Exchange" in line and "text#" in line]
    assert with_text and all("copies#" in line for line in with_text)  # only texts of repeated ids move
