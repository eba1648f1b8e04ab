"""Stored pages from a folder of saved HTML files and the index that describes them.

The index has one row for each fetched page: the columns of a stored page without ``html``, and
``file``, the page's file below the folder (NULL when the fetch failed).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.sources import snapshots
from jobtrail.sources.tables import read_table, table_path

#: Columns of the index that describe a page, in the order of the stored pages table.
PAGE_FIELDS = {"page_id": "bigint", "run_id": "bigint", "kind": "string", "url": "string", "page_no": "int",
               "fetched_at": "timestamp"}


@F.pandas_udf(T.StringType())
def utf16_text(contents: pd.Series) -> pd.Series:
    """Text of UTF-16 files without their byte order mark; NULL for what is no valid UTF-16."""

    def text(content: bytes | None) -> str | None:
        if content is None:
            return None
        order = "utf-16-le" if content.startswith(b"\xff\xfe") else "utf-16-be"
        try:
            return content[2:].decode(order)
        except UnicodeDecodeError:
            return None

    return contents.map(text).astype(object)


def file_text(content: Column) -> Column:
    """The text of a file's bytes, or NULL where they are damaged.

    A byte order mark decides between UTF-8 and UTF-16 and isn't part of the text; without one a
    file is UTF-8, whatever the page says.  Only UTF-16 files leave the JVM.
    """
    mark = F.hex(F.substring(content, 1, 3))
    wide = mark.startswith("FFFE") | mark.startswith("FEFF")
    body = F.when(mark == "EFBBBF", F.substring(content, 4, 2**31 - 1)).otherwise(content)
    return F.when(wide, utf16_text(F.when(wide, content))).otherwise(F.try_validate_utf8(body.cast("string")))


def saved_files(index: DataFrame, folder: str) -> DataFrame:
    """The files below ``folder``: ``file`` is the name from there, with ``path`` and ``content``.

    Spark's scans pass over files without a single byte.  Files that the index names and the scan lacks
    are therefore looked up by name; they are few unless most of the folder is missing.
    """
    spark = index.sparkSession
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    start = len(snapshots.full_path(spark, folder).rstrip("/")) + 2
    filled = found.select(F.substring("path", start, 2**31 - 1).alias("file"), "path", "content")
    unread = index.where("file is not null").select("file").distinct().join(filled.select("file"), "file", "left_anti")
    paths = ((name, f"{folder.rstrip('/')}/{name}") for (name,) in unread.toLocalIterator())
    empty = [(name, path, b"") for name, path in paths if snapshots.exists(spark, path) and not snapshots.is_dir(spark, path)]
    return filled.unionByName(spark.createDataFrame(empty, "file string, path string, content binary"))


def read_page_files(index: DataFrame, files: DataFrame) -> DataFrame:
    """The index's pages with the text of their files as ``html``; one row for each row of the index.

    ``html`` is NULL where no file is named, and where the file is missing or damaged.
    """
    named = index.select(*[F.col(c).cast(kind).alias(c) for c, kind in PAGE_FIELDS.items()], "file")
    texts = files.select("file", file_text(F.col("content")).alias("html"))
    return named.join(texts, "file", "left").select(*PAGE_FIELDS, "html")


def file_rejects(index: DataFrame, files: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Files that gave no page, each with its reason and, as ``detail``, its path.

    ``missing_file`` and ``damaged_file`` are named by the index; an ``unnamed_file`` isn't.
    ``pages`` are the pages read from the files.  Only names of files are read here, not their contents.
    """
    named = index.where("file is not null")
    without = pages.where("html is null").select(*[F.col(c).alias(f"_{c}") for c in PAGE_FIELDS]).distinct()
    same = [F.col(c).cast(kind).eqNullSafe(F.col(f"_{c}")) for c, kind in PAGE_FIELDS.items()]
    failed = named.select("file", *PAGE_FIELDS).join(without, same, "left_semi") \
        .join(files.select("file", "path"), "file", "left").select(
            F.when(F.col("path").isNull(), "missing_file").otherwise("damaged_file").alias("reason"),
            F.col("url").alias("key"), F.col("run_id").cast("bigint").alias("run_id"),
            F.coalesce("path", F.concat(F.lit(folder.rstrip("/") + "/"), "file")).alias("detail"))
    unnamed = files.select("file", "path").join(named.select("file"), "file", "left_anti").select(
        F.lit("unnamed_file").alias("reason"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("bigint").alias("run_id"), F.col("path").alias("detail"))
    return failed.unionByName(unnamed)


def import_page_files(index: DataFrame, folder: str, tables: str, label: str = "files") -> DataFrame:
    """Write the saved pages as the table ``crawl_pages`` of the folder ``tables``, and return it.

    Every page job can then read that folder.  Files without a page go to its rejects.  An existing
    table is never overwritten.
    """
    spark = index.sparkSession
    files = saved_files(index, folder)
    read_page_files(index, files).write.parquet(table_path(tables, "crawl_pages"))
    pages = read_table(spark, tables, "crawl_pages")
    snapshots.write_snapshot(file_rejects(index, files, pages, folder), tables, "rejects", label, partition_by=["reason"])
    return pages
