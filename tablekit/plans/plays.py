"""Reports over football play-by-play records.

A play may be delivered more than once (same ``play_id``, identical rows);
each play counts once.  Plays without an offensive team (timeouts, quarter
ends) are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.scalars import ratio
from tablekit.operators.aggregate import crosstab
from tablekit.operators.joins import unordered_pairs
from tablekit.operators.ratings import margin_ratings
from tablekit.operators.windows import runs_of_rows
from tablekit.sources.files import table, write_lines

PLAY_SCHEMA = (
    "play_id bigint, GameID bigint, Date date, qtr int, down int, posteam string, "
    "DefensiveTeam string, PlayType string, YardsGained bigint"
)
WIDE_LEVELS = [
    ("Pass", "n_pass"),
    ("Run", "n_run"),
    ("Punt", "n_punt"),
    ("Kickoff", "n_kickoff"),
    ("Field Goal", "n_field_goal"),
    ("Sack", "n_sack"),
]


def plays(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "plays", PLAY_SCHEMA)


def team_plays(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Each play once, with an offensive team.

    Repeated deliveries are identical rows, so a hash ``distinct`` over the
    needed columns (which keep ``play_id``) leaves one row per play and drops
    copies inside each task before the shuffle.
    """
    keep = ["play_id", "posteam", *cols]
    return plays(spark, folder).select(*keep).where(F.col("posteam").isNotNull()).distinct()


def team_mean_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's mean yardage lead over its opponents across its games.

    For team t in a game with n teams whose yard totals sum to s over the n'
    teams with a total, the leads over the other teams add up to ``n' y_t - s``
    over ``n' - 1`` pairs, so no self-join is needed: per-game sums come from
    a window partitioned by game over the (game, team) totals.
    """
    totals = (
        team_plays(spark, folder, "GameID", "YardsGained")
        .groupBy("GameID", "posteam")
        .agg(F.sum("YardsGained").alias("y"))
    )
    g = Window.partitionBy("GameID")
    per_game = totals.withColumns(
        {
            "n_teams": F.count(F.lit(1)).over(g),
            "n_known": F.count("y").over(g),
            "s_known": F.sum("y").over(g),
        }
    )
    lead = F.when(F.col("y").isNotNull(), F.col("n_known") * F.col("y") - F.col("s_known"))
    pairs = F.when(F.col("y").isNotNull(), F.col("n_known") - 1)
    return (
        per_game.groupBy(F.col("posteam").alias("team"))
        .agg(
            F.sum(F.col("n_teams") - 1).alias("__any"),
            F.sum(lead).alias("__lead"),
            F.sum(pairs).alias("__pairs"),
        )
        .where(F.col("__any") > 0)
        .select("team", F.try_divide(F.col("__lead").cast("double"), F.when(F.col("__pairs") > 0, F.col("__pairs"))).alias("mean_margin"))
        .orderBy(F.col("mean_margin").desc_nulls_last(), "team")
    )


TEAM_MEAN_MARGIN_SQL = """
WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL),
t AS (SELECT GameID, posteam, sum(YardsGained) AS y FROM p GROUP BY GameID, posteam)
SELECT a.posteam AS team, avg(a.y - b.y) AS mean_margin
FROM t a JOIN t b ON a.GameID = b.GameID AND a.posteam <> b.posteam
GROUP BY a.posteam ORDER BY mean_margin DESC
"""


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Teams rated by yardage margin, allowing for the strength of their opponents, best first.

    A rating is the margin to expect against an average team of the same connected
    group of opponents.
    """
    totals = team_plays(spark, folder, "GameID", "YardsGained").groupBy("GameID", "posteam").agg(F.sum("YardsGained").alias("yards")).where("yards is not null")
    sides = totals.select("GameID", F.struct("posteam", "yards").alias("side"))
    meetings = unordered_pairs(sides, "GameID", "side").select(
        F.col("member_a.posteam").alias("team"), F.col("member_b.posteam").alias("opponent"),
        (F.col("member_a.yards") - F.col("member_b.yards")).alias("margin"),
    )
    return margin_ratings(meetings, "team", "opponent", "margin").orderBy(F.col("rating").desc(), "team")


def game_drives(spark: SparkSession, folder: str) -> DataFrame:
    """Every game's drives: unbroken runs of plays by one team, with their yards and last play.

    Plays without a team never split a drive, nor do quarters.
    """
    plays_ = team_plays(spark, folder, "GameID", "PlayType", "YardsGained")
    return runs_of_rows(plays_, "GameID", "play_id", "posteam", name="drive").groupBy("GameID", "drive", "posteam").agg(
        F.count(F.lit(1)).alias("n_plays"), F.sum("YardsGained").alias("yards"), F.max_by("PlayType", "play_id").alias("last_play_type")
    )


GAME_DRIVES_SQL = """
WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL),
c AS (SELECT *, coalesce(posteam <> lag(posteam) OVER (PARTITION BY GameID ORDER BY play_id), true) AS begins FROM p),
d AS (SELECT *, (count(*) FILTER (WHERE begins) OVER (PARTITION BY GameID ORDER BY play_id))::INT AS drive FROM c)
SELECT GameID, drive, posteam, count(*)::BIGINT AS n_plays, sum(YardsGained)::BIGINT AS yards,
       arg_max_null(PlayType, play_id) AS last_play_type
FROM d GROUP BY GameID, drive, posteam
"""


def team_run_pass_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Run plays over pass plays per team with both, smallest ratio first."""
    p = team_plays(spark, folder, "PlayType")
    return (
        p.groupBy(F.col("posteam").alias("team"))
        .agg(F.count_if(F.col("PlayType") == "Run").alias("n_run"), F.count_if(F.col("PlayType") == "Pass").alias("n_pass"))
        .where((F.col("n_run") > 0) & (F.col("n_pass") > 0))
        .withColumn("run_pass_ratio", ratio("n_run", "n_pass"))
        .orderBy("run_pass_ratio", "team")
    )


TEAM_RUN_PASS_RATIO_SQL = """
WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL)
SELECT posteam AS team, count(*) FILTER (WHERE PlayType = 'Run')::BIGINT AS n_run,
       count(*) FILTER (WHERE PlayType = 'Pass')::BIGINT AS n_pass,
       (count(*) FILTER (WHERE PlayType = 'Run'))::DOUBLE / count(*) FILTER (WHERE PlayType = 'Pass') AS run_pass_ratio
FROM p GROUP BY posteam
HAVING count(*) FILTER (WHERE PlayType = 'Run') > 0 AND count(*) FILTER (WHERE PlayType = 'Pass') > 0
ORDER BY run_pass_ratio
"""


def write_team_lines(df: DataFrame, path: str, value: str) -> None:
    """Tab-separated ``team<TAB>value`` lines in one file, in the report's order."""
    order = [F.col(value).desc_nulls_last()] if value == "mean_margin" else [F.col(value).asc()]
    write_lines(df.select("team", value), path, order_by=order + [F.col("team")], single_file=True)


def team_play_type_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per (team, play type) for every team and type that occur, zero cells included."""
    p = team_plays(spark, folder, "PlayType").where(F.col("PlayType").isNotNull())
    return crosstab(p.select(F.col("posteam").alias("team"), F.col("PlayType").alias("play_type")), "team", "play_type")


TEAM_PLAY_TYPE_CROSSTAB_SQL = """
WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL AND PlayType IS NOT NULL),
c AS (SELECT posteam, PlayType, count(*) AS n FROM p GROUP BY ALL)
SELECT t.posteam AS team, y.PlayType AS play_type, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT posteam FROM p) t CROSS JOIN (SELECT DISTINCT PlayType FROM p) y
LEFT JOIN c ON c.posteam = t.posteam AND c.PlayType = y.PlayType
"""


def team_play_type_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team with its counts of the six main play types (0 when none)."""
    p = team_plays(spark, folder, "PlayType")
    return p.groupBy(F.col("posteam").alias("team")).agg(
        *[F.count_if(F.col("PlayType") == F.lit(level)).alias(name) for level, name in WIDE_LEVELS]
    )


TEAM_PLAY_TYPE_WIDE_SQL = "WITH p AS (SELECT DISTINCT ON (play_id) * FROM plays WHERE posteam IS NOT NULL) SELECT posteam AS team, " + ", ".join(
    f"count(*) FILTER (WHERE PlayType = '{level}')::BIGINT AS {name}" for level, name in WIDE_LEVELS
) + " FROM p GROUP BY posteam"
