"""Disagreements between the stored postings and what was sighted on the board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_history(typed: DataFrame, sightings: DataFrame) -> DataFrame:
    """``url, issue, stored_on, sighted_on``: one row for each disagreement about a URL.

    Both sources are tagged, put together and grouped by URL once, with partial sums in each task:
    the last stored row meets the first and last sighting there.  Issues are ``not_stored``,
    ``never_sighted``, ``scraped_late``, ``last_seen_behind`` and ``last_seen_ahead``.
    """
    stored = typed.select("url", F.struct("seq", "scraped_date", "last_seen").alias("row"))
    seen = sightings.select("url", F.to_date("seen_at").alias("day"))
    both = stored.unionByName(seen, allowMissingColumns=True).where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max("row").alias("row"), F.min("day").alias("first"), F.max("day").alias("last"))
    scraped, last_seen, first, last = (F.col(c) for c in ("row.scraped_date", "row.last_seen", "first", "last"))
    none = F.lit(None).cast("date")

    def issue(name: str, found, stored_on, sighted_on):
        return F.when(found, F.struct(F.lit(name).alias("issue"), stored_on.alias("stored_on"),
                                      sighted_on.alias("sighted_on")))

    in_both = F.col("row").isNotNull() & first.isNotNull()
    issues = F.array_compact(F.array(
        issue("not_stored", F.col("row").isNull(), none, first),
        issue("never_sighted", first.isNull(), last_seen, none),
        issue("scraped_late", in_both & (scraped.isNull() | (scraped > first)), scraped, first),
        issue("last_seen_behind", in_both & (last_seen.isNull() | (last_seen < last)), last_seen, last),
        issue("last_seen_ahead", in_both & (last_seen > last), last_seen, last)))
    return both.select("url", F.inline(issues))
