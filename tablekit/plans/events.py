"""Reports over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.functions.scalars import json_value_sum
from tablekit.sources.files import table

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def event_prop_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per event row: the sum of the numeric top-level members of its JSON ``props`` object."""
    events = table(spark, folder, "events", EVENT_SCHEMA)
    return events.select("event_id", json_value_sum("props").alias("prop_sum"))
