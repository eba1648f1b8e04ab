"""Table loading shared by the job entry points: each takes the folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators.postings import first_postings, latest_postings
from jobtrail.sources.history import load_posting_history
from jobtrail.sources.snapshots import exists, latest_snapshot
from jobtrail.sources.tables import read_table, table_path


def stored_postings(spark: SparkSession, tables: str) -> DataFrame:
    """``posting_history`` exactly as stored (text columns)."""
    return read_table(spark, tables, "posting_history")


def history(spark: SparkSession, tables: str) -> DataFrame:
    """``posting_history`` validated and typed."""
    return load_posting_history(stored_postings(spark, tables))


def current_history(spark: SparkSession, tables: str, state: str) -> DataFrame:
    """What the last complete merge left under ``state``; the stored table before the first one."""
    written = latest_snapshot(spark, state, "posting_history")
    return history(spark, tables) if written is None else spark.read.parquet(written)


def previous_urls(spark: SparkSession, tables: str, state: str, name: str) -> DataFrame:
    """URLs that the last run of a job left under ``state``, before its first run the stored
    ``notified_urls``, and none where that table is missing too."""
    written = latest_snapshot(spark, state, name)
    if written is not None:
        return spark.read.parquet(written).select("url")
    if not exists(spark, table_path(tables, "notified_urls")):
        return spark.createDataFrame([], "url string")
    return read_table(spark, tables, "notified_urls").select("url")


def current_geocodes(spark: SparkSession, tables: str, state: str) -> DataFrame:
    """The geocode cache as the last run under ``state`` extended it; before that the stored one."""
    written = latest_snapshot(spark, state, "geocode_cache")
    return read_table(spark, tables, "geocode_cache") if written is None else spark.read.parquet(written)


def latest(spark: SparkSession, tables: str) -> DataFrame:
    return latest_postings(history(spark, tables))


def first(spark: SparkSession, tables: str) -> DataFrame:
    return first_postings(history(spark, tables))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)
