"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of all ids that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, each: int) -> DataFrame:
    """About ``each`` rows of every value of ``label`` (all of them where there are fewer), by a hash of the id.

    Only one count for each label reaches the driver.  Rows without label or id are left out.
    """
    usable = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    counts = usable.groupBy(label).agg(F.count("*").alias("n")).collect()
    if not counts:
        return usable.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], min(1.0, each / r["n"]))])
    drawn = (F.xxhash64("doc_id", F.lit(11)) % 1_000_000 + 1_000_000) / 2_000_000
    return usable.where(drawn < share[F.col(label)]).limit(2 * each * len(counts))
