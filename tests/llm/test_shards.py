"""Shards: whole groups of equal texts, the smallest capacity, numbered places."""

import random
from itertools import combinations
from zlib import crc32

import pytest

from tablekit.llm import shards
from tablekit.llm.shards import Scale, cuts, sharded, smallest_capacity

SCHEMA = "doc_id long, text string, size string, hash string, shard string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA).repartition(3)


def test_capacity_equals_that_of_all_possible_cuts():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 5, 40]) for _ in range(rng.randrange(1, 9))]
        scale = Scale([(i, 63, size, True) for i, size in enumerate(sizes)])
        n = rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in combinations(sorted([*range(len(sizes) + 1)] * n), n - 1))
        assert smallest_capacity(scale, n) == best
        borders = [0, *cuts(scale, n), sum(sizes)]
        assert max(b - a for a, b in zip(borders, borders[1:])) == best


def check(rows, found, n=8):
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted((i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in rows)
    text = dict(rows)
    homes = {}
    for r in found:
        assert 0 <= r["shard"] < n
        homes.setdefault(text[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(len(home) == 1 for home in homes.values())
    for shard in range(n):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    return [sum(r["size"] for r in found if r["shard"] == shard) for shard in range(n)]


def test_shards_of_mixed_texts(spark, monkeypatch):
    monkeypatch.setattr(shards, "FIRST_BITS", 3)
    monkeypatch.setattr(shards, "MORE_BITS", 2)
    monkeypatch.setattr(shards, "AT_ONCE", 5)
    monkeypatch.setattr(shards, "NUMBERED_TOGETHER", 50)
    rng = random.Random(1)
    rows = [(2**60 + i, rng.choice(["é" * rng.randrange(200), f"text {rng.randrange(50)}", None, ""])) for i in range(1000)]
    loads = check(rows, sharded(table(spark, rows)).collect())
    assert max(loads) - min(loads) < 0.25 * max(loads)


def test_a_group_with_a_third_of_all_rows_leaves_no_shard_empty(spark):
    rows = [(i, "copied everywhere" if i % 3 == 0 else f"another text {i}") for i in range(600)]
    loads = check(rows, sharded(table(spark, rows)).collect())
    assert max(loads) == 200 * len("copied everywhere.") and min(loads) > 0


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a"), (1, "a"), (None, "b")]])
def test_few_rows(spark, rows):
    found = sharded(table(spark, rows)).collect()
    assert len(found) == len(rows) and len({(r["shard"], r["slot"]) for r in found}) == len(rows)
