"""Incrementally maintained reports over record streams.

Records arrive as files in a folder (any split into files and batches).  A
record may be delivered more than once, at any time, so de-duplication keeps
every key it has seen in the streaming state store (no watermark: a late
copy must still be recognised); on a cluster that state should live in the
RocksDB state store provider, which spills to local disk and checkpoints
to the shared checkpoint folder.

Each micro-batch's changed aggregate rows are written to
``<output>/updates/epoch=<n>``; a batch that is replayed after a failure
overwrites its own folder, so the sink is idempotent.  The current table is
the latest update of every key.  Progress and state are checkpointed, so a
query restarted on the same checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.plans.businesses import REVIEW_SCHEMA
from tablekit.plans.plays import PLAY_SCHEMA
from tablekit.session import scratch_path


def stored_table(folder: str, name: str) -> str:
    """Path of a table that may be one file or a folder of files.

    A file stream takes a plain path for a folder; a pattern, here one that
    matches only the table itself, may also stand for a file.
    """
    return f"{folder}/{name}.parque[t]"


def _epoch_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/updates/epoch={epoch_id}")

    return write


def start_incremental(
    aggregated: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into the epoch-folder sink."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(output))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, output: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest update of every key, i.e. the current state of the result table."""
    try:
        updates = spark.read.parquet(f"{output}/updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # else no batch has produced rows yet
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in updates.columns if c not in (*keys, "epoch")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


# -- per-game team yardage -------------------------------------------------------

TEAM_YARDS_KEYS = ["GameID", "posteam"]
TEAM_YARDS_SCHEMA = "GameID bigint, posteam string, game_date date, n_plays bigint, total_yards bigint"


def team_yards_stream(spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-(game, team) play count, yards and latest date, each ``play_id`` counted once."""
    reader = spark.readStream.schema(PLAY_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plays = reader.parquet(source).where(F.col("posteam").isNotNull())
    return (
        plays.dropDuplicates(["play_id"])
        .groupBy(*TEAM_YARDS_KEYS)
        .agg(
            F.max("Date").alias("game_date"),
            F.count(F.lit(1)).alias("n_plays"),
            F.sum("YardsGained").alias("total_yards"),
        )
    )


def run_team_yards(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available play file, then return the current result table."""
    q = start_incremental(team_yards_stream(spark, source, glob, max_files_per_trigger), output, checkpoint)
    q.awaitTermination()
    return current_table(spark, output, TEAM_YARDS_KEYS, TEAM_YARDS_SCHEMA).select(
        "GameID", "posteam", "game_date", "n_plays", "total_yards"
    )


def live_team_yards(spark: SparkSession, folder: str) -> DataFrame:
    """Per-game team yardage maintained by a streaming query over the ``plays`` table of ``folder``, a file or a folder of files."""
    work = scratch_path(spark, "live_team_yards")
    return run_team_yards(spark, stored_table(folder, "plays"), f"{work}/table", f"{work}/checkpoint")


LIVE_TEAM_YARDS_SQL = """
SELECT GameID, posteam, max(Date) AS game_date, count(*)::BIGINT AS n_plays, sum(YardsGained)::BIGINT AS total_yards
FROM (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL) GROUP BY GameID, posteam
"""


# -- per-business review statistics ---------------------------------------------

REVIEW_STATS_KEYS = ["business_id"]
REVIEW_STATS_SCHEMA = "business_id string, n_reviews bigint, n_rated bigint, mean_stars double, last_review timestamp_ntz"


def review_stats_stream(spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-business review count, rated count, mean stars and latest date, each review once."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    revs = reader.parquet(source).select("review_id", "business_id", "stars", "date")
    return (
        revs.dropDuplicates(["review_id"])
        .groupBy(*REVIEW_STATS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_rated"),
            F.avg("stars").alias("mean_stars"),
            F.max("date").alias("last_review"),
        )
    )


def run_review_stats(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    q = start_incremental(review_stats_stream(spark, source, glob, max_files_per_trigger), output, checkpoint)
    q.awaitTermination()
    return current_table(spark, output, REVIEW_STATS_KEYS, REVIEW_STATS_SCHEMA).select(
        "business_id", "n_reviews", "n_rated", "mean_stars", "last_review"
    )


def business_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-business review statistics maintained by a streaming query over the ``reviews`` table of ``folder``, a file or a folder of files."""
    work = scratch_path(spark, "business_review_stream")
    return run_review_stats(spark, stored_table(folder, "reviews"), f"{work}/table", f"{work}/checkpoint")


BUSINESS_REVIEW_STREAM_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews, count(stars)::BIGINT AS n_rated, avg(stars) AS mean_stars,
       max(date) AS last_review
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY business_id
"""
