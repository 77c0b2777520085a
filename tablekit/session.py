"""Session helpers: where to put checkpoints and scratch tables.

Iterative operators (clustering rounds, pointer jumping) and streaming queries
cut their lineage with ``DataFrame.checkpoint()`` or write their state under the
folder named by ``spark.checkpoint.dir``.  That folder must be on shared
storage on a cluster, so it is read from the session.  Only on a ``local``
master, where nothing else can be shared anyway, is a private folder created
when the setting is missing.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting it up if needed."""
    root = spark.conf.get(_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; point it at a shared folder (HDFS, S3, ...) "
                "so that checkpoints survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="tablekit-checkpoints-")
        spark.conf.set(_CONF, root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over the cores if it is read in fewer pieces, for work that costs more than moving the rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def spread_text(df: DataFrame, text: str, chars: int) -> DataFrame:
    """``df`` dealt over tasks of about ``chars`` characters of ``text``; as it is if no task has more.

    For work that holds many times its text in memory: the number of tasks grows with
    the texts, not with the files.  This runs a job immediately, which adds up their lengths.
    """
    sizes = df.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(F.length(text)).alias("chars"))
    total, largest = sizes.agg(F.sum("chars"), F.max("chars")).first()
    return df if (largest or 0) <= chars else df.repartition(math.ceil(total / chars))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the checkpoint root and read it back.

    Used where one expensive intermediate table (e.g. a corpus vocabulary)
    feeds two branches of a plan: it is computed once, its lineage is cut,
    and the planner sees its true size.  This runs a job immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
