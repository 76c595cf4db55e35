"""Session-level helpers: the shared checkpoint folder, scratch paths and file-system access.

Everything here goes through the Hadoop ``FileSystem`` of the running session, so
the same code lists a local folder, HDFS, or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session without the setting gets a
    private temporary folder; a cluster session must name a shared folder,
    because executors on other machines have to read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tiered-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


#: Intermediate tables that this process has named, see :func:`remove_scratch`.
_scratch: list[str] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _scratch.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written; returns how many there were.

    Results are read from these tables when they are computed, so call this once
    the results of all jobs so far are stored.
    """
    removed = 0
    while _scratch:
        fs, jpath = _fs(spark, _scratch.pop())
        removed += bool(fs.delete(jpath, True))
    return removed


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jpath(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_entries(spark: SparkSession, path: str) -> list[tuple[str, str, bool, int]]:
    """Entries directly under ``path`` as ``(name, full_path, is_dir, size)``, sorted by name."""
    fs, jpath = _fs(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        out.append((p.getName(), p.toString(), bool(status.isDirectory()), int(status.getLen())))
    return sorted(out)


def is_hidden(name: str) -> bool:
    """Spark's own convention: names starting with '.' or '_' are not data."""
    return name.startswith(".") or name.startswith("_")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, notes) through the session's file system."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    return bool(fs.rename(jsrc, _jpath(spark, dst)))


def materialize(df, label: str):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan once (an RDD
    checkpoint runs it a second time to write the files), and the written table
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (one file-system call), sorted."""
    fs, jpattern = _fs(spark, pattern)
    statuses = fs.globStatus(jpattern)
    return sorted(status.getPath().toString() for status in (statuses or []))
