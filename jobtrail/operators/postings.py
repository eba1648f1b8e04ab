"""Row selection over the stored postings: first and last row per URL, duplicates, filters.

"First" and "last" follow the stored ``seq``.  Both are computed as aggregates of a
struct led by ``seq``, so Spark combines map-side before the shuffle and a URL that
repeats millions of times costs one row per map task, not one giant window group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.deadlines import add_due_date, is_expired
from jobtrail.operators.ranking import number_in_order, seq_bucket


def _pick_per_key(df: DataFrame, key: str, order: str, pick) -> DataFrame:
    rest = [c for c in df.columns if c not in (key, order)]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row"))
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def keep_last(df: DataFrame, key: str = "url", order: str = "seq") -> DataFrame:
    """The whole row with the highest ``order`` per non-NULL ``key``."""
    return _pick_per_key(df, key, order, F.max)


def keep_first(df: DataFrame, key: str = "url", order: str = "seq") -> DataFrame:
    """The whole row with the lowest ``order`` per non-NULL ``key``."""
    return _pick_per_key(df, key, order, F.min)


def latest_postings(typed: DataFrame) -> DataFrame:
    """Last stored row of each URL, as the merge keeps it."""
    return keep_last(typed, "url", "seq")


def drop_unlocated(typed: DataFrame) -> DataFrame:
    """Rows with a known raw location."""
    return typed.where(F.col("location").isNotNull())


def first_postings(typed: DataFrame) -> DataFrame:
    """First stored row of each URL among located rows, as the map job keeps it."""
    return keep_first(drop_unlocated(typed), "url", "seq")


def duplicate_report(typed: DataFrame, width: int = 1_000_000) -> DataFrame:
    """Every row of each URL stored more than once, with its count and rank by seq."""
    rows = typed.where(F.col("url").isNotNull())
    counts = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    repeated = rows.join(counts, "url", "inner")
    ranked = number_in_order(repeated, ["seq"], seq_bucket("seq", width), partition=["url"], name="rank")
    return ranked.select("seq", "url", "n_rows", F.col("rank").cast("int").alias("rank"), "title", "due_text", "last_seen")


def repeated_rows(typed: DataFrame) -> DataFrame:
    """Located rows whose URL already occurs at a lower seq among located rows."""
    located = drop_unlocated(typed).where(F.col("url").isNotNull())
    first = located.groupBy("url").agg(F.min("seq").alias("_first"))
    return located.join(first, "url").where(F.col("seq") > F.col("_first")).drop("_first")


def missing_due_dates(latest: DataFrame) -> DataFrame:
    """The backfill work list: URLs whose closing text is still missing."""
    return latest.where(F.col("due_text").isNull()).select(
        "url", "seq", F.col("incentives").isNull().alias("incentives_missing")
    )


def with_due_date(typed: DataFrame, as_of: str) -> DataFrame:
    """Add ``due_date`` (day-first) and ``is_expired`` against ``as_of``."""
    return add_due_date(typed).withColumn(
        "is_expired", is_expired(F.col("due_date"), as_of)
    )


def stale_postings(latest: DataFrame, as_of: str, days: int = 60) -> DataFrame:
    """URLs whose last sighting is more than ``days`` days before ``as_of``."""
    unseen = F.datediff(F.lit(as_of).cast("date"), F.col("last_seen"))
    return latest.where(unseen > days).select("url", "last_seen", unseen.cast("int").alias("days_unseen"))


def is_stale(last_seen: str, as_of: str, days: int = 60):
    """Column: unseen for more than ``days`` days; an unknown date is never stale."""
    return F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col(last_seen)) > days, F.lit(False))
