"""Session helpers: where jobs may write, and deterministic folder names."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SUBDIR = "textloom"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and models written by jobs.

    The cluster names it in ``spark.checkpoint.dir``; jobs write under a
    ``textloom`` sub-folder of it.  Only a local session without that setting
    gets a fresh temporary folder, since a machine-local folder is useless
    to executors on other hosts.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write "
                "checkpoints, models and output tables there"
            )
        base = tempfile.mkdtemp(prefix="textloom-")
        sc.setCheckpointDir(base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _SUBDIR


def stable_name(*parts: object) -> str:
    """A short name that is the same for the same inputs, for cache folders."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


# Bumped whenever the layout of saved models, checkpoints or job outputs
# changes, so that a job never resumes from files of another layout.
STORAGE_VERSION = 5


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Folder of one job over given inputs, stable across calls of the same
    storage layout."""
    return f"{work_dir(spark)}/{job}/{stable_name(job, STORAGE_VERSION, *inputs)}"


def run_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A fresh folder for one call of a job: tables a call writes and returns
    are never overwritten by a later call while still being read."""
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder.

    Later steps read the written rows: they do not recompute them, and a lost
    executor takes none of them along.
    """
    work_dir(df.sparkSession)  # names the checkpoint folder
    return df.checkpoint()


def content_id(*tables: DataFrame) -> str:
    """A short name that changes when any row of the tables does; their order
    and partitioning do not matter."""
    sums = []
    for df in tables:
        value = F.xxhash64(*df.columns).cast("decimal(38,0)")
        sums.append(tuple(df.agg(F.count("*"), F.sum(value)).first()))
    return stable_name(*sums)


def table_version(spark: SparkSession, *paths: str) -> str:
    """A short name that changes when a file of the tables at ``paths`` is
    added, removed or replaced; it lists files and reads no rows."""
    seen = []
    for path in paths:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            seen.append((path, file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return stable_name(*sorted(seen))


def _status(spark: SparkSession, path: str):
    """The entry at ``path`` on its own file system, or null if there is none."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists; without a scheme it is one of the default file system."""
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a plain file rather than a folder."""
    status = _status(spark, path)
    return status is not None and status.isFile()


def _file_sizes(spark: SparkSession, files: list[str]) -> int:
    """Bytes of all ``files``: one listing for each folder they lie in."""
    wanted = set(files)
    total = 0
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(path):
            if folder + "/" + status.getPath().toUri().getRawPath().rsplit("/", 1)[1] in wanted:
                total += status.getLen()
    return total


def input_splits(df: DataFrame) -> int:
    """About how many tasks read the files of ``df``, from their sizes alone.

    No part of ``df`` is run; without files (rows held by Spark) it is 0.
    """
    spark = df.sparkSession
    width = spark.conf.get("spark.sql.files.maxPartitionBytes").lower().rstrip("b")
    units = {"k": 10, "m": 20, "g": 30}
    size = int(width[:-1]) << units[width[-1]] if width[-1] in units else int(width)
    return -(-_file_sizes(spark, df.inputFiles()) // size)


def spread(df: DataFrame) -> DataFrame:
    """The rows of ``df`` over every core before heavy per-row work.

    Small files are read as one split and would be one task; larger inputs,
    rows held by Spark and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < input_splits(df) < cores else df
