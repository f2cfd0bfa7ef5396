"""Session and storage helpers shared by jobs.

Intermediate tables, checkpoints and streaming progress live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent (a laptop or a unit test) is a private scratch folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "monthwise") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; created privately only when the session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="monthwise-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder that stays the same from session to session, below the configured checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "monthwise", name])


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store that Spark reads, or None if it does not exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files at or below ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the checkpoint folder, unique to this call."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "monthwise", *parts, uuid.uuid4().hex])


def fresh_path(spark: SparkSession, parent: str | None, name: str) -> str:
    """A new folder for one run's output: below ``parent`` when given, else in the work folder.

    Jobs write only into folders they create this way, so nothing already stored under a
    caller's path is replaced.
    """
    if parent:
        return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return work_path(spark, name)


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder (reliable under executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder as Parquet and read back.

    Later passes over a wide table read only the columns they name; how rows were dealt is lost.
    Values are written plainly: looking each one up in a dictionary of its column takes most of the
    time in a table with hundreds of columns of measures.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.parquet(path)
