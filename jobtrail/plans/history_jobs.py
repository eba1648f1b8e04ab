"""Jobs over crawl sightings and the posting history: cleaning, merges and snapshots.

Each function takes a session and the folder of stored tables.  ``*_run`` variants also
write their result as a new snapshot under a state folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import DEFAULT_AS_OF
from jobtrail.operators import history as H
from jobtrail.operators import sightings as S
from jobtrail.operators.extract import crawl_coverage, result_pages
from jobtrail.operators.postings import latest_postings
from jobtrail.plans.common import current_history, history, latest, stored_postings, table
from jobtrail.session import run_dir
from jobtrail.sources import snapshots


def sightings(spark: SparkSession, tables: str, dedup: bool = True) -> DataFrame:
    """Clean sightings; ``dedup=False`` keeps exact copies for jobs whose aggregates ignore them."""
    return S.clean_sightings(table(spark, tables, "listing_sightings"), dedup=dedup)


def all_sightings(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned sightings of the crawl and of the board's feed, exact repeats included; ``fed`` marks those of the feed."""
    fed = S.clean_sightings(table(spark, tables, "feed_sightings"), dedup=False).withColumn("fed", F.lit(True))
    return sightings(spark, tables, dedup=False).withColumn("fed", F.lit(False)).unionByName(fed)


def completed_sightings(spark: SparkSession, tables: str) -> DataFrame:
    return S.completed_runs(sightings(spark, tables, dedup=False), table(spark, tables, "crawl_runs"))


def clean_sightings_job(spark: SparkSession, tables: str) -> DataFrame:
    return sightings(spark, tables)


def unseen_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    return S.unseen_listings(sightings(spark, tables, dedup=False), history(spark, tables).select("url"))


def posting_lifecycle_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    return S.posting_lifecycle(sightings(spark, tables, dedup=False), as_of, days)


def daily_active_postings_job(spark: SparkSession, tables: str) -> DataFrame:
    return S.daily_active_postings(sightings(spark, tables, dedup=False))


def listing_lifetime_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return S.listing_lifetime_quantiles(sightings(spark, tables, dedup=False))


def approx_daily_reach_job(spark: SparkSession, tables: str) -> DataFrame:
    return S.approx_daily_reach(sightings(spark, tables))


def touch_last_seen_job(spark: SparkSession, tables: str, run_id: int | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.touch_last_seen(history(spark, tables), S.run_urls(sightings(spark, tables, dedup=False), run_id,
                                                                 table(spark, tables, "listing_sightings")), as_of)


def prune_unlisted_job(spark: SparkSession, tables: str, run_id: int | None = None) -> DataFrame:
    listed = S.run_urls(sightings(spark, tables, dedup=False), run_id, table(spark, tables, "listing_sightings"))
    return H.prune_unlisted(latest(spark, tables), listed)


def upsert_postings_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, prune: bool = False,
                        stored: DataFrame | None = None) -> DataFrame:
    """The merged history (one row per URL) from completed runs' sightings.

    ``stored`` is the history to merge into, by default the stored table.  Unlisted postings
    are pruned only if every expected result page of every merged run is stored; a merge
    without runs or with missing pages keeps them all.
    """
    seen = completed_sightings(spark, tables)
    if prune:
        coverage = crawl_coverage(result_pages(table(spark, tables, "crawl_pages")), table(spark, tables, "crawl_runs"))
        prune = H.all_pages_stored(coverage, seen)
    return H.upsert_postings(history(spark, tables) if stored is None else stored, seen, as_of, prune)


def upsert_postings_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, prune: bool = False,
                        state: str | None = None) -> DataFrame:
    """Merge into the history that the last run left, and write the result as a new snapshot.

    The snapshot is written under a fresh name and marked complete only after the write
    succeeds, so a failed merge leaves the last complete snapshot as the current one.  Rows
    added, removed and in total are written beside it.
    """
    root = run_dir(spark, state)
    before = current_history(spark, tables, root)
    merged = upsert_postings_job(spark, tables, as_of, prune, before)
    written = spark.read.parquet(snapshots.write_snapshot(merged, root, "posting_history", as_of))
    snapshots.write_snapshot(H.merge_metrics(latest_postings(before), written), root, "merge_metrics", as_of)
    return written


def merge_metrics_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, prune: bool = False) -> DataFrame:
    return H.merge_metrics(latest(spark, tables), upsert_postings_job(spark, tables, as_of, prune))


def snapshot_urls_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.snapshot_urls(history(spark, tables), as_of)


def snapshot_urls_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                      state: str | None = None) -> DataFrame:
    """Write this run's URL set as a new snapshot for the next run's new-posting test."""
    path = snapshots.write_snapshot(snapshot_urls_job(spark, tables, as_of), run_dir(spark, state), "urls", as_of)
    return spark.read.parquet(path)


def known_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    return H.known_urls(
        history(spark, tables).select("url"),
        sightings(spark, tables, dedup=False).select("url"),
        table(spark, tables, "notified_urls").select("url"),
    )


def dataset_fingerprint_job(spark: SparkSession, tables: str) -> DataFrame:
    return H.dataset_fingerprint(stored_postings(spark, tables))


def flag_new_job(spark: SparkSession, tables: str) -> DataFrame:
    return H.flag_new(history(spark, tables), table(spark, tables, "notified_urls"))


def new_postings_job(spark: SparkSession, tables: str) -> DataFrame:
    return H.new_postings(latest(spark, tables), table(spark, tables, "notified_urls"))
