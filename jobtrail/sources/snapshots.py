"""Run state as immutable snapshots: one new folder per write, readers take the latest complete.

A snapshot is complete once Spark's commit has written its ``_SUCCESS`` marker, so a job
that fails half way leaves only an incomplete folder, which readers skip.  Nothing is ever
overwritten or deleted; listing uses the Hadoop file system of the path, so the same code
serves local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtrail.session import state_dir

#: Parquet looks at its buffers after every row, not after a hundred, and ends a row group early, so that neither
#: writers nor readers hold many long rows at a time.
LONG_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 16 << 20}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files below it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_snapshot(df: DataFrame, root: str, name: str, label: str, tag: str | None = None,
                   partition_by: list[str] | None = None, fmt: str = "parquet", long_rows: bool = False) -> str:
    """Write ``df`` as a new snapshot of ``name`` and return its folder.

    With ``tag`` (for example a stream batch id) the folder name is fixed, and a complete
    snapshot under that tag is kept as it is: replaying the same tag writes nothing.
    Without it, the name is a UTC time stamp plus a random suffix, which sorts by time.
    ``long_rows`` is for rows that may hold many megabytes each, such as long lists.
    """
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/{name}"
    if tag is not None:
        done = tagged_snapshots(spark, root, name).get(tag)
        if done:
            return done
        path = f"{base}/tag={tag}"
        if exists(spark, path):
            path = f"{path}-retry-{uuid.uuid4().hex[:8]}"
    else:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{base}/run={stamp}-{label}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if long_rows:
        writer = writer.options(**LONG_ROWS)
    writer.format(fmt).option("ignoreNullFields", False).save(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, name: str,
                    counts: Callable[[str], bool] = lambda path: True) -> str | None:
    """Folder of the newest complete snapshot of ``name`` that ``counts``, or None when there is none."""
    base = f"{root.rstrip('/')}/{name}"
    for child in reversed(_children(spark, base)):
        path = f"{base}/{child}"
        if counts(path) and is_complete(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, root: str, name: str, empty_schema) -> DataFrame:
    """The newest complete snapshot of ``name``; an empty table when none exists yet."""
    path = latest_snapshot(spark, root, name)
    if path is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path)


def tagged_snapshots(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Tag and folder of each complete tagged snapshot of ``name``, one folder per tag.

    An interrupted write leaves an incomplete folder and its retry has a folder of its own, so
    the tag is looked up in all of them.
    """
    base = f"{root.rstrip('/')}/{name}"
    found: dict[str, str] = {}
    for child in _children(spark, base):
        if child.startswith("tag=") and is_complete(spark, f"{base}/{child}"):
            found.setdefault(child.removeprefix("tag=").split("-retry-")[0], f"{base}/{child}")
    return found


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(state_dir(df.sparkSession))
    return df.checkpoint()
