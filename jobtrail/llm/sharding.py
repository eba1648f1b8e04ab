"""Reproducible shuffle of a corpus into equally long shards.

Rows get their number in ``doc_id`` order.  A keyed permutation of those numbers, built from
Feistel rounds over the next even number of bits and walked until it falls inside the
table, gives each row its place; place modulo and divided by the number of shards are the
shard and the slot.  Nothing but the row number, the row count and the seed decides, so any
row's place can be computed, and undone, without the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import checkpointed

ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of ``values`` under ``key`` (multiply and fold)."""
    x = (values ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _round_keys(seed: int) -> list[int]:
    keys = np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    return [int(k) for k in _mixed(keys, seed & (2**64 - 1))]


def _half_bits(n: int) -> int:
    return max(1, ((n - 1).bit_length() + 1) // 2)


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The places of row ``numbers`` (0 to n - 1) in the shuffled order of ``n`` rows."""
    half = np.uint64(_half_bits(n))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def unpermute(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The row numbers that ``permute`` sends to ``places``."""
    half = np.uint64(_half_bits(n))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)[::-1]
    out = np.asarray(places, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right ^ (_mixed(left, key) & mask), left
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """``rows`` with their number from 0 in ``order``, and how many there are.

    The rows are range-partitioned and sorted once and written to the checkpoint folder; a
    row's number is its position in its partition plus the rows of earlier partitions.  Only
    one count for each partition reaches the driver.  Rows equal in ``order`` are told apart
    by where they are stored, so a value that many rows share is spread as well.
    """
    keys = [*order, "_tie"]
    ordered = checkpointed(rows.withColumn("_tie", F.monotonically_increasing_id())
                           .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie"))
    placed = ordered.withColumns({"_part": F.spark_partition_id(),
                                  "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    counts = sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.count("*").alias("n")).collect())
    before, total = [], 0
    for part, n in counts:
        before.append((part, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(before, "_part int, _before bigint")
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_at") + F.col("_before"))
    return numbered.drop("_part", "_at", "_before"), total


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 2025) -> DataFrame:
    """Each row's ``row_number``, ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Shards hold equally many rows, give or take one.  Also returned: ``doc_id``, ``size``
    (UTF-8 bytes of the text plus 8) and ``text_crc32``; a null text counts as no bytes.
    Rows with a null or repeated ``doc_id`` are rows like any other; an empty table gives an
    empty result.  Texts themselves are never shuffled.
    """
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                         (F.octet_length(raw) + F.lit(8)).cast("bigint").alias("size"),
                         F.crc32(raw).alias("text_crc32"))
    numbered, total = number_rows(narrow, ["doc_id", "size", "text_crc32"])

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select("doc_id", "size", "text_crc32", "row_number",
                         (F.col("_place") % shards).cast("int").alias("shard"),
                         F.expr(f"_place div {shards}").alias("slot"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = shuffled_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
