import json

from tablekit.functions.scalars import json_value_sum
from tablekit.plans.events import event_prop_sums


def _python_sum(text):
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    nums = [v for v in obj.values() if isinstance(v, (int, float)) and not isinstance(v, bool)]
    return float(sum(nums)) if nums else None


def test_known_objects(spark):
    rows = [
        (1, '{"a": 3, "b": 2, "c": 1, "d": 1, "e": 1}'),
        (2, '{"a": "3", "b": true, "c": null, "d": [1], "e": {"x": 1}}'),
        (3, '{"a": 1.5, "b": -2, "s": "x"}'),
        (4, "[1, 2]"),
        (5, "not json"),
        (6, None),
        (7, "{}"),
    ]
    df = spark.createDataFrame(rows, "event_id long, props string")
    got = {r["event_id"]: r["s"] for r in df.select("event_id", json_value_sum("props").alias("s")).collect()}
    assert got == {i: _python_sum(t) for i, t in rows}
    assert got[1] == 8.0


def test_every_event_row(spark, sf_mid):
    src = spark.read.parquet(f"{sf_mid}/events.parquet").select("event_id", "props").collect()
    got = event_prop_sums(spark, sf_mid).collect()
    assert len(got) == len(src)
    expected = sorted((r["event_id"], _python_sum(r["props"])) for r in src)
    assert sorted((r["event_id"], r["prop_sum"]) for r in got) == expected
