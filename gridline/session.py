"""Session helpers: a local session for development and the checkpoint folder."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "gridline") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A session that runs in one process on one machine gets a fresh temporary
    folder when it names none.  On a cluster the executors could not read that,
    so there the setting is required.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not named and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="gridline-ckpt-"))
    return named or sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, on any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    return [entry.getPath().getName() for entry in found if entry.isDirectory()]


def default_location(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder under the checkpoint folder for outputs derived from ``source``.

    Runs over the same source reuse it (so stores accumulate and streams
    resume); different sources never share one.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{digest}"


def keep(df):
    """Cache a small intermediate that several branches of one plan read.

    Lazy and spilling to disk when memory is short; a lost executor
    recomputes the cached blocks from their lineage.  Used where a result is
    far smaller than its input, so reading it twice from the cache beats
    scanning the input twice.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def dealt(df):
    """``df`` to be joined by dealing both sides over the tasks, never by a copy of it in every task.

    Spark guesses sizes from the compressed files.  Rows unnested from documents
    or numbered along the way are far larger than it thinks, and a copy of them
    would pass whole through the driver.  For tables that grow with the input.
    """
    return df.hint("merge")


def looked_up(df):
    """``df`` to be joined by dealing both sides over the tasks, which keep their share of ``df`` in memory.

    For tables with a short row per key that are joined to far larger rows: those
    are not sorted, and nothing passes whole through the driver.
    """
    return df.hint("shuffle_hash")


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where one intermediate feeds many later branches: the plan of each
    branch then starts from the saved rows instead of repeating the whole
    upstream lineage, and a lost executor does not force a recompute.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
