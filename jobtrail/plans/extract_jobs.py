"""Jobs over stored crawl pages: listings, coverage, page text, closing dates, incentives,
and the ingest and backfill runs that feed the posting history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import DEFAULT_AS_OF
from jobtrail.operators import extract as X
from jobtrail.operators import history as Hy
from jobtrail.operators.fetches import plan_detail_fetches
from jobtrail.operators.postings import keep_last
from jobtrail.operators.sightings import first_sighting
from jobtrail.plans.common import current_history, history, latest, table
from jobtrail.plans.history_jobs import all_sightings
from jobtrail.session import run_dir
from jobtrail.sources import snapshots
from jobtrail.sources.history import POSTING_COLUMNS


def pages(spark: SparkSession, tables: str, run_id: int | None = None) -> DataFrame:
    p = table(spark, tables, "crawl_pages")
    return p if run_id is None else p.where(F.col("run_id") == F.lit(run_id))


def extract_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_listings(X.result_pages(pages(spark, tables)))


def page_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.page_counts(X.result_pages(pages(spark, tables)))


def crawl_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.crawl_coverage(X.result_pages(pages(spark, tables)), table(spark, tables, "crawl_runs"))


def extract_page_text_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.detail_pages(pages(spark, tables)).select(
        "page_id", "url", "raw_text", "description", "italic_text", "parse_failed"
    )


def extract_page_text_run(spark: SparkSession, tables: str, label: str = DEFAULT_AS_OF,
                          state: str | None = None) -> DataFrame:
    """Page text, with pages that failed to parse written to the rejects (reason failed_page)."""
    d = X.detail_pages(pages(spark, tables))
    rejects = d.where(F.col("parse_failed")).select(
        F.lit("failed_page").alias("reason"), F.col("url").alias("key"), "run_id",
        F.col("page_id").cast("string").alias("detail"),
    )
    snapshots.write_snapshot(rejects, run_dir(spark, state), "rejects", label, partition_by=["reason"])
    return d.select("page_id", "url", "raw_text", "description", "italic_text", "parse_failed")


def normalize_text_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.detail_pages(pages(spark, tables)).select("page_id", "page_text")


def date_candidates_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.date_candidates(X.detail_pages(pages(spark, tables))).select(
        "page_id", "url", "pattern_no", "k", "start", "text", "context"
    )


def select_due_date_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.select_due_date(X.detail_pages(pages(spark, tables)))


def scheme_mentions_job(spark: SparkSession, tables: str, scheme: str = X.DEFAULT_SCHEME) -> DataFrame:
    m = X.incentive_mentions(X.detail_pages(pages(spark, tables)), scheme)
    desc = m.select("page_id", "url", F.lit("description").alias("source"), F.explode("scheme_matches").alias("mention"))
    ital = m.select("page_id", "url", F.lit("italic").alias("source"), F.explode("italic_matches").alias("mention"))
    return desc.unionByName(ital)


def benefit_mentions_job(spark: SparkSession, tables: str) -> DataFrame:
    m = X.incentive_mentions(X.detail_pages(pages(spark, tables)))
    return m.select("page_id", "url", F.posexplode("benefit_matches").alias("k", "mention"))


def summarize_incentives_job(spark: SparkSession, tables: str, scheme: str = X.DEFAULT_SCHEME) -> DataFrame:
    s = X.summarize_incentives(X.incentive_mentions(X.detail_pages(pages(spark, tables)), scheme))
    return s.select("page_id", "url", "incentives", F.size("snippets").alias("n_snippets"))


def unmatched_mentions_job(spark: SparkSession, tables: str, scheme: str = X.DEFAULT_SCHEME) -> DataFrame:
    s = X.summarize_incentives(X.incentive_mentions(X.detail_pages(pages(spark, tables)), scheme))
    return X.unmatched_mentions(s, scheme)


def extraction_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.extraction_audit(X.detail_pages(pages(spark, tables)))


def page_details(spark: SparkSession, tables: str, run_id: int | None = None,
                 needed: DataFrame | None = None) -> DataFrame:
    """Per detail-page URL: closing text and incentives of the latest fetch that succeeded.

    Only pages of the URLs in ``needed`` are parsed, if it is given.
    """
    stored = pages(spark, tables, run_id).where("kind = 'detail' and html is not null")
    if needed is not None:
        stored = stored.join(needed.select("url"), "url", "left_semi")
    fetched = X.detail_pages(stored)
    ext = X.page_extraction(fetched.where(~F.col("parse_failed")))
    return keep_last(ext.select("url", "fetched_at", "page_id", "due_text", "incentives"), "url", "fetched_at")


def new_listings(spark: SparkSession, tables: str, run_id: int | None = None,
                 stored: DataFrame | None = None) -> DataFrame:
    """First listing of each URL on the stored result pages that the history lacks."""
    lst = X.extract_listings(X.result_pages(pages(spark, tables, run_id))).where(F.col("url").isNotNull())
    order = lst.select(
        "url", F.struct("run_id", "page_no", "pos", "page_id").alias("seen_at"),
        F.col("page_id").alias("sighting_id"), "title", "location", "run_id",
    )
    fresh = order.join((history(spark, tables) if stored is None else stored).select("url").where(F.col("url").isNotNull()), "url", "left_anti")
    return first_sighting(fresh)


def build_postings_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                       run_id: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """New listings with their extracted details, stamped with ``as_of``; details may be NULL."""
    lst = new_listings(spark, tables, run_id, stored)
    det = page_details(spark, tables, run_id, lst).select("url", "due_text", "incentives")
    day = F.lit(as_of).cast("date")
    return lst.join(det, "url", "left").select(
        "title", "location", "incentives", "due_text", "url", day.alias("scraped_date"), day.alias("last_seen"),
        F.col("seen_at.run_id").alias("run_id"), F.col("seen_at.page_no").alias("page_no"),
        F.col("seen_at.pos").alias("pos"),
    )


def plan_detail_fetches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detail pages to fetch next, for postings sighted, fed or listed on stored result pages, and undated ones."""
    stored = pages(spark, tables)
    fetched = stored.select("page_id", F.to_date("fetched_at").alias("listed_on"))
    on_pages = X.extract_listings(X.result_pages(stored)).select("page_id", "url").join(fetched, "page_id")
    listed = all_sightings(spark, tables).select("url", F.to_date("seen_at").alias("listed_on")) \
        .unionByName(on_pages.select("url", "listed_on"))
    return plan_detail_fetches(listed, latest(spark, tables), stored.where("kind = 'detail'"))


def _latest_run(spark: SparkSession, tables: str) -> int | None:
    row = pages(spark, tables).agg(F.max("run_id")).first()
    return None if row is None else row[0]


def ingest_run_job(spark: SparkSession, tables: str, run_id: int | None = None, as_of: str = DEFAULT_AS_OF,
                   prune: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """The history after ingesting one run's stored pages (default: the latest stored run).

    New postings get their extracted closing text and incentives and ``seq`` numbers
    after the history's, in page order; postings listed on the run's pages are refreshed.
    ``stored`` is the history to merge into, by default the stored table.  Pruning applies
    only when the run has stored pages and none of its expected pages is missing.
    """
    rid = _latest_run(spark, tables) if run_id is None else run_id
    latest_rows = keep_last(history(spark, tables) if stored is None else stored, "url", "seq")
    result = X.result_pages(pages(spark, tables, rid))
    if prune:
        cov = X.crawl_coverage(result, table(spark, tables, "crawl_runs"))
        prune = Hy.all_pages_stored(cov, spark.createDataFrame([(rid,)], "run_id bigint"))
    return merge_run(spark, tables, rid, latest_rows, X.extract_listings(result), as_of, prune)


def merge_run(spark: SparkSession, tables: str, run_id: int | None, stored: DataFrame, listings: DataFrame,
              as_of: str, prune: bool = False) -> DataFrame:
    """``stored`` merged with one run's ``listings``; of its detail pages only those of new postings are parsed."""
    new = listings.where("url is not null").join(stored.select("url"), "url", "left_anti")
    return Hy.merge_listings(stored, listings, page_details(spark, tables, run_id, new), as_of, prune)


def ingest_run(spark: SparkSession, tables: str, run_id: int | None = None, as_of: str = DEFAULT_AS_OF,
               prune: bool = False, state: str | None = None) -> DataFrame:
    """Ingest one run into the history that the last run left, and write it as a new snapshot."""
    root = run_dir(spark, state)
    merged = ingest_run_job(spark, tables, run_id, as_of, prune, current_history(spark, tables, root))
    path = snapshots.write_snapshot(merged, root, "posting_history", as_of)
    return spark.read.parquet(path)


def backfill_due_dates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Latest history rows with missing closing text (and then missing incentives) filled
    from the stored detail pages; rows that already have a closing text are unchanged."""
    stored = latest(spark, tables)
    return Hy.backfill_details(stored, page_details(spark, tables, needed=stored.where("due_text is null")))
