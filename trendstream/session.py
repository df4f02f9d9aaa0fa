"""Session-level helpers: where durable job state lives, stored intermediate tables, and
size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup table may have before it is joined by shuffle
# instead of being broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000

# Folders that this process made under the checkpoint root.
_run_dirs: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without
    one gets a private temporary folder.  On a cluster that would be a folder
    other machines cannot read, so a missing setting is an error there.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all "
                             "executors share")
        configured = tempfile.mkdtemp(prefix="trendstream-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _run_dirs.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh run folder and read back.

    It cuts lineage: later steps reread the shared files instead of repeating
    the work, also after an executor is lost, and Spark knows the table's size
    when it picks a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Give a file or folder its final name in one step; False if that name is taken."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files, old = file_system(spark, source)
    context = hadoop.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(old, hadoop.Path(target), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def remove_run_dirs(spark: SparkSession) -> int:
    """Delete the run folders this process made (stored tables, stream state); return how many.

    Call it once the results that read them are written or no longer needed.
    """
    removed = 0
    while _run_dirs:
        files, path = file_system(spark, _run_dirs.pop())
        removed += bool(files.delete(path, True))
    return removed


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; else leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
