"""A keyed table in buckets, of which a merge writes only those that it changes.

Rows lie in buckets by a hash of their key.  Each merge writes the buckets that it touched to a
new folder, and then a manifest that names the folder of every bucket.  Nothing is overwritten:
a reader sees the table of one manifest, and a merge that stops before its manifest leaves the
table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.sources import snapshots

#: Buckets of a new table.  One holds a small share of the rows, and large ones are written by several tasks.
BUCKETS = 256
MANIFEST = "bucket int, folder string, n_rows bigint, last_seq bigint, never_seen bigint"


@dataclass(frozen=True)
class BucketedHistory:
    """The posting history as one manifest describes it: a row of ``MANIFEST`` for each bucket with rows."""

    spark: SparkSession
    schema: T.StructType
    manifest: dict[int, tuple]
    buckets: int = BUCKETS

    def bucket(self, url: str = "url") -> Column:
        return F.pmod(F.xxhash64(url), F.lit(self.buckets)).cast("int")

    def last_seq(self) -> int:
        """The highest ``seq`` of the table; the manifest tells, no row is read."""
        return max((last for *_, last, _ in self.manifest.values() if last is not None), default=0)

    def touched(self, urls: DataFrame) -> set[int]:
        """Buckets that a merge of these URLs changes: their own, and those with rows that were never seen."""
        own = {r[0] for r in urls.where("url is not null").select(self.bucket()).distinct().collect()}
        return own | {bucket for bucket, *_, never_seen in self.manifest.values() if never_seen}

    def rows(self, only: set[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets; other buckets are not read."""
        folders = [f"{folder}/bucket={bucket}" for bucket, folder, *_ in self.manifest.values()
                   if only is None or bucket in only]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else \
            self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, changed: set[int], root: str, name: str, tag: str) -> BucketedHistory:
        """The table with ``rows`` as the whole content of the ``changed`` buckets, written under ``tag``."""
        placed = rows.select(*self.schema.names, self.bucket().alias("bucket")).hint("rebalance", "bucket")
        folder = snapshots.write_snapshot(placed, root, f"{name}_rows", "merge", partition_by=["bucket"])
        described = self.spark.read.schema(placed.schema).parquet(folder).groupBy("bucket").agg(
            F.count("*"), F.max("seq"), F.count_if(F.col("last_seen").isNull())).collect()
        manifest = {bucket: row for bucket, row in self.manifest.items() if bucket not in changed}
        manifest |= {bucket: (bucket, folder, *numbers) for bucket, *numbers in described}
        listed = self.spark.createDataFrame(list(manifest.values()), MANIFEST).withColumn("buckets", F.lit(self.buckets))
        snapshots.write_snapshot(listed.coalesce(1), root, name, "merge", tag=tag)
        return BucketedHistory(self.spark, self.schema, manifest, self.buckets)


def read_manifest(spark: SparkSession, path: str, schema: T.StructType) -> BucketedHistory:
    """The table that a written manifest describes."""
    rows = spark.read.parquet(path).collect()
    return BucketedHistory(spark, schema, {r["bucket"]: tuple(r)[:-1] for r in rows}, rows[0]["buckets"] if rows else BUCKETS)


def bucketed(history: DataFrame, root: str, name: str, tag: str, buckets: int = BUCKETS) -> BucketedHistory:
    """Write a history (one row per URL) into buckets for the first time."""
    empty = BucketedHistory(history.sparkSession, history.schema, {}, buckets)
    return empty.replace(history, set(range(buckets)), root, name, tag)
