"""Which detail pages the crawler has to fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_detail_fetches(listed: DataFrame, latest: DataFrame, details: DataFrame) -> DataFrame:
    """Postings without a stored detail page that are ``new`` or have no closing text (``no_due_date``).

    ``listed`` has a row (``url, listed_on``) for each time that the board showed a posting, ``latest`` the
    stored postings, one row each, and ``details`` the stored detail pages.  All three meet in one
    aggregate by URL, so that a posting listed on every page costs no more than others.
    """
    no = F.lit(False)
    seen = listed.select("url", "listed_on", no.alias("stored"), no.alias("undated"), F.lit(0).alias("failed"), no.alias("fetched"))
    kept = latest.select("url", F.lit(None).cast("date").alias("listed_on"), F.lit(True).alias("stored"),
                         F.col("due_text").isNull().alias("undated"), F.lit(0).alias("failed"), no.alias("fetched"))
    pages = details.select("url", F.lit(None).cast("date").alias("listed_on"), no.alias("stored"), no.alias("undated"),
                           F.col("html").isNull().cast("int").alias("failed"), F.col("html").isNotNull().alias("fetched"))
    per_url = seen.unionByName(kept).unionByName(pages).where("url is not null").groupBy("url").agg(
        F.max("listed_on").alias("last_listed"), F.max("stored").alias("stored"), F.max("undated").alias("undated"),
        F.sum("failed").alias("n_failed"), F.max("fetched").alias("fetched"))
    reason = F.when(F.col("undated"), "no_due_date").when(~F.col("stored") & F.col("last_listed").isNotNull(), "new")
    return per_url.where(~F.col("fetched")).select("url", reason.alias("reason"), "last_listed", "n_failed") \
        .where("reason is not null")
