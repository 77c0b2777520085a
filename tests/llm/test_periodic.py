"""Periodic runs against a search over all periods."""

import hashlib
import random

import numpy as np

from tablekit.llm.periodic import periodic_runs, run_summary, runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def plain(words: list, least: int) -> list:
    """Every longest stretch with a period of at most half its length, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    """Made-up words with repeated blocks, some of them changed in one place."""
    words = []
    while len(words) < rng.randrange(1, 120):
        block = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 12))]
        words += (block * rng.randrange(1, 6))[: rng.randrange(1, 50)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(500):
        words = repetitive(rng)
        symbols = np.unique(words, return_inverse=True)[1]
        for least in (2, 5, 12):
            assert runs(symbols, least) == plain(words, least)


def test_texts_with_odd_rows(spark):
    rng = random.Random(9)
    texts = [" ".join(repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \n", "a\x1cb é " * 30, "again " * 30000, texts[0], " ".join(f"w{i % 5000}" for i in range(30000))]
    rows = [(None if i == 3 else 2**60 + i, text, "x", "y") for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in run_summary(periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(2))).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        if len(words) == 30000:
            period = len(set(words))
            expected = [(0, 30000, period)]
        else:
            expected = plain(words, 12)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in expected)
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        top = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        exponent = 1000 * top[1] // top[2] if expected else None
        assert tuple(found[doc_id])[1:] == (len(expected), *top, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_an_empty_table(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
