"""Set similarity, links through groups, and ratings, against plain versions on small rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tablekit.operators import overlap
from tablekit.operators.graph import connected_groups, linked_counts, steps_from
from tablekit.operators.overlap import most_similar_sets
from tablekit.operators.ratings import margin_ratings
from tablekit.operators.windows import runs_of_rows
from tablekit.plans import plays
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("crowded", [1, 3, 1000])
def test_similar_sets_with_members_of_very_many_sets(spark, crowded):
    rng = random.Random(crowded)
    rows = [(f"s{rng.randrange(40):02}", min(rng.randrange(1, 60), rng.randrange(1, 60), rng.randrange(1, 60))) for _ in range(400)]
    rows += rows[:20] + [(None, 1), ("s01", None), ("alone", 999)]
    sets = {}
    for item, member in rows:
        if item and member:
            sets.setdefault(item, set()).add(member)
    expected = []
    for item, own in sets.items():
        ranked = sorted((-len(own & other) / len(own | other), name, len(own & other)) for name, other in sets.items() if name != item and own & other)
        expected += [(item, place, name, shared, -likeness) for place, (likeness, name, shared) in enumerate(ranked[:4], 1)]
    found = most_similar_sets(spark.createDataFrame(rows, "business string, member int"), "business", "member", k=4, crowded=crowded)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_similar_sets_dealt_over_many_blocks(spark, monkeypatch):
    rng = random.Random(5)
    table = spark.createDataFrame([(f"s{min(rng.randrange(80), rng.randrange(80)):02}", rng.randrange(50)) for _ in range(900)], "item string, member int")
    whole = sorted(map(tuple, most_similar_sets(table, "item", "member", k=3).collect()))
    for name, value in {"BLOCK_ROWS": 100, "PAIRS": 60, "LARGE": 15}.items():
        monkeypatch.setattr(overlap, name, value)
    assert sorted(map(tuple, most_similar_sets(table, "item", "member", k=3, crowded=7).collect())) == whole


def rows_shuffled(df):
    """Rows that the exchanges of a collected table wrote."""
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind, metrics = node.getClass().getSimpleName(), node.metrics()
        rows += metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
        inner = node.executedPlan() if kind == "AdaptiveSparkPlanExec" else node.plan() if kind.endswith("QueryStageExec") else None
        todo += [inner] if inner else [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_pairs_of_sets_with_a_common_member_are_not_shuffled(spark):
    rows = [(f"s{i:03}", m) for i in range(600) for m in (0, i + 1, i // 2 + 1000)]
    found = most_similar_sets(spark.createDataFrame(rows, "item string, member int"), "item", "member", k=2)
    assert len(found.collect()) == 1200
    assert 0 < rows_shuffled(found) < 20 * len(rows)


def test_steps_along_a_chain_and_apart_from_it(spark):
    rows = [(i, f"m{i + d:02}") for i in range(12) for d in (0, 1)] + [(3, "m03"), (3, "x"), (99, "alone"), (98, "p"), (98, "q")]
    table = spark.createDataFrame(rows, "film int, name string")
    found = dict(map(tuple, steps_from(table, "film", "name", "m03").collect()))
    assert found == {f"m{i:02}": abs(i - 3) for i in range(13)} | {"x": 1}
    linked = dict(map(tuple, linked_counts(table, "film", "name").collect()))
    assert linked["m03"] == 3 and linked["alone"] == 0 and linked["q"] == 1
    assert steps_from(table.where("film < 0"), "film", "name", "m03").collect() == []


def test_connected_groups(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(30)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert dict(map(tuple, connected_groups(spark.createDataFrame(links, "a int, b int"), "a", "b").collect())) == root


def least_squares(meetings: list[tuple]) -> dict:
    """Minimum-norm solution, whose ratings sum to 0 in each connected group."""
    names = sorted({x for a, b, _ in meetings for x in (a, b)})
    rows = np.array([[(x == a) - (x == b) for x in names] for a, b, _ in meetings], float)
    met = Counter(x for a, b, _ in meetings for x in (a, b))
    return {x: (met[x], r) for x, r in zip(names, np.linalg.lstsq(rows, np.array([m for *_, m in meetings], float))[0])}


def same_ratings(found, expected):
    assert {r[0]: r[1] for r in found} == {x: n for x, (n, _) in expected.items()}
    assert all(abs(r[2] - expected[r[0]][1]) < 1e-7 for r in found)


def test_ratings_of_connected_sides(spark):
    rng = random.Random(6)
    meetings = [("A", "B", 6), ("B", "C", 2)] + [(*rng.sample("defghij", 2), rng.randrange(-90, 90)) for _ in range(40)] + [(f"n{i:03}", f"n{i + 1:03}", i) for i in range(40)]
    found = margin_ratings(spark.createDataFrame(meetings, "team string, other string, margin long"), "team", "other", "margin").collect()
    same_ratings(found, least_squares(meetings))
    assert abs({r["team"]: r["rating"] for r in found}["A"] - 14 / 3) < 1e-9


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_team_ratings(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    _, meetings = duckdb_rows(folder, """
        WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL),
        t AS (SELECT GameID, posteam, sum(YardsGained)::BIGINT AS y FROM p GROUP BY ALL HAVING y IS NOT NULL)
        SELECT a.posteam, b.posteam, a.y - b.y FROM t a JOIN t b ON a.GameID = b.GameID AND a.posteam < b.posteam""")
    found = plays.team_strength_ratings(spark, folder).collect()
    same_ratings(found, least_squares(meetings))
    assert [r["rating"] for r in found] == sorted((r["rating"] for r in found), reverse=True)


def test_runs_of_rows_with_missing_values(spark):
    rows = [(1, 5, "a"), (1, 2, None), (1, 3, None), (1, 4, "a"), (1, 1, "b"), (2, 1, None)]
    found = runs_of_rows(spark.createDataFrame(rows, "g int, o int, v string"), "g", "o", "v").collect()
    assert {(r["g"], r["o"]): r["run"] for r in found} == {(1, 1): 1, (1, 2): 2, (1, 3): 2, (1, 4): 3, (1, 5): 3, (2, 1): 1}
