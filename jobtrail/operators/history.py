"""Keeping the posting history: merge sightings, refresh last_seen, prune, fingerprint.

The merge is one plan: keep the last stored row per URL, refresh ``last_seen`` of
listed URLs by a join to the distinct listed URLs, and append URLs seen for the first
time with fresh ``seq`` numbers.  Running it twice on the same inputs gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import is_blank
from jobtrail.operators.postings import keep_last
from jobtrail.operators.ranking import day_bucket, number_in_order
from jobtrail.operators.sightings import first_sighting, sighted_wordings
from jobtrail.sources.history import POSTING_COLUMNS
from jobtrail.sources.tables import POSTING_TEXT_COLUMNS

#: Separator between fields when hashing a posting row (the ASCII unit separator).
FIELD_SEPARATOR = "\u001f"


def refreshed_last_seen(last_seen: F.Column, listed: F.Column, as_of: str) -> F.Column:
    """``as_of`` for listed rows and rows never seen; a refresh never moves the date back."""
    day = F.lit(as_of).cast("date")
    want = listed | last_seen.isNull()
    return F.when(want & (last_seen.isNull() | (last_seen < day)), day).otherwise(last_seen)


def touch_last_seen(typed: DataFrame, listed_urls: DataFrame, as_of: str) -> DataFrame:
    """Every history row with its refreshed ``last_seen`` and whether it changed."""
    listed = listed_urls.select("url").distinct().withColumn("_listed", F.lit(True))
    joined = typed.join(listed, "url", "left")
    new = refreshed_last_seen(F.col("last_seen"), F.coalesce(F.col("_listed"), F.lit(False)), as_of)
    return joined.select(
        "seq", "url", new.alias("last_seen"),
        (~F.col("last_seen").eqNullSafe(new)).alias("touched"),
    )


def all_pages_stored(coverage: DataFrame, runs: DataFrame) -> bool:
    """Whether there are ``runs`` and every expected result page of each of them is stored.

    ``coverage`` comes from the crawl coverage job.  Runs that it lacks have no stored page.
    """
    stored = coverage.groupBy("run_id").agg(F.bool_and("run_complete").alias("_stored"))
    judged = runs.select("run_id").distinct().join(stored, "run_id", "left").agg(
        F.bool_and(F.coalesce("_stored", F.lit(False))).alias("all"))
    return bool(judged.first()["all"])


def prune_unlisted(latest: DataFrame, listed_urls: DataFrame) -> DataFrame:
    """Stored postings whose URL was listed (a semi join: no columns change)."""
    return latest.join(listed_urls.select("url"), "url", "left_semi").select(*POSTING_COLUMNS)


def max_seq(typed: DataFrame) -> int:
    """The highest stored ``seq`` (0 for an empty table): one number read back to the driver."""
    return int(typed.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0])


def number_new_rows(firsts: DataFrame, base_seq: int, as_of: str) -> DataFrame:
    """Posting rows for first sightings (``url, seen_at, sighting_id, title, location``),
    numbered after ``base_seq`` in the order of those sightings.

    Numbering is done per day bucket with offsets, so no single task sees all new URLs.
    """
    numbered = number_in_order(firsts, ["seen_at", "sighting_id"], day_bucket("seen_at"), name="_n")
    day = F.lit(as_of).cast("date")
    return numbered.select(
        (F.lit(base_seq).cast("bigint") + F.col("_n")).cast("bigint").alias("seq"),
        "title", "location",
        F.lit(None).cast("string").alias("incentives"),
        F.lit(None).cast("string").alias("due_text"),
        "url",
        day.alias("scraped_date"),
        day.alias("last_seen"),
    )


def upsert_postings(typed: DataFrame, sightings: DataFrame, as_of: str, prune: bool = False,
                    last_seq: int | None = None) -> DataFrame:
    """Merge sightings into the typed history: one row per URL, newest stored row kept.

    ``sightings`` are clean sightings of completed runs (exact copies do no harm).  Listed
    and never-seen URLs get ``last_seen = as_of``; new URLs are appended; with ``prune``
    only listed URLs remain.  The sightings are aggregated once per URL (partially in
    each task, so the pinned posting costs one row per task); that one table gives both
    the listed flag and the first sighting of new URLs.  ``last_seq`` is the highest ``seq``
    so far, where ``typed`` is only a part of the history.
    """
    latest = keep_last(typed, "url", "seq")
    per_url = first_sighting(sighted_wordings(
        sightings.where(F.col("url").isNotNull()).select("url", "seen_at", "sighting_id", "title", "location")
    ))
    flagged = latest.join(per_url.select("url", F.lit(True).alias("_listed")), "url", "left")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    kept = flagged.where(is_listed) if prune else flagged
    kept = kept.withColumn("last_seen", refreshed_last_seen(F.col("last_seen"), is_listed, as_of))
    # an anti join would be moved below the aggregate, where every single sighting is shuffled and sorted for it
    known = latest.select("url", F.lit(True).alias("_known"))
    fresh = per_url.join(known, "url", "left").where(F.col("_known").isNull()).drop("_known")
    added = number_new_rows(fresh, max_seq(typed) if last_seq is None else last_seq, as_of)
    return kept.select(*POSTING_COLUMNS).unionByName(added.select(*POSTING_COLUMNS))


def merge_listings(stored: DataFrame, listings: DataFrame, details: DataFrame, as_of: str,
                   prune: bool = False) -> DataFrame:
    """The history after one crawl run: ``stored`` (one row per URL) and the postings that its pages list.

    ``listings`` are the run's extracted listings, ``details`` the closing text and incentives found
    for each URL.  New postings are numbered after the stored ones, in page order.  Listed
    postings, and those never seen, get ``last_seen = as_of`` unless theirs is later.  With
    ``prune`` only listed ones remain.  Doing it twice changes nothing.
    """
    listed = listings.where(F.col("url").isNotNull())
    place = F.struct("page_no", "pos", "page_id")
    first = listed.groupBy("url").agg(F.min(F.struct(place.alias("at"), "title", "location")).alias("_first"))
    flagged = stored.join(first.select("url", F.lit(True).alias("_listed")), "url", "left")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    kept = (flagged.where(is_listed) if prune else flagged).withColumn(
        "last_seen", refreshed_last_seen(F.col("last_seen"), is_listed, as_of))
    fresh = first.join(stored.select("url"), "url", "left_anti").select("url", "_first.at.*", "_first.title",
                                                                        "_first.location")
    numbered = number_in_order(fresh, ["page_no", "pos", "page_id", "url"], F.col("page_no"), name="_n")
    day = F.lit(as_of).cast("date")
    added = numbered.join(details.select("url", "due_text", "incentives"), "url", "left").select(
        (F.lit(max_seq(stored)).cast("bigint") + F.col("_n")).cast("bigint").alias("seq"), "title", "location",
        "incentives", "due_text", "url", day.alias("scraped_date"), day.alias("last_seen"))
    return kept.select(*POSTING_COLUMNS).unionByName(added)


def merge_metrics(before_latest: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added, removed and refreshed by a merge (one full outer join on ``url``)."""
    b = before_latest.select("url", F.col("last_seen").alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select("url", F.col("last_seen").alias("_a"), F.lit(True).alias("_in_a"))
    both = b.join(a, "url", "full_outer")
    in_b, in_a = F.coalesce("_in_b", F.lit(False)), F.coalesce("_in_a", F.lit(False))
    return both.agg(
        F.count_if(in_b).alias("n_before"),
        F.count_if(in_a).alias("n_after"),
        F.count_if(in_a & ~in_b).alias("n_added"),
        F.count_if(in_b & ~in_a).alias("n_removed"),
        F.count_if(in_a & in_b & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("n_refreshed"),
    )


def snapshot_urls(typed: DataFrame, as_of: str) -> DataFrame:
    """Every distinct stored URL, located or not, stamped with the snapshot day."""
    return typed.where(F.col("url").isNotNull()).select("url").distinct().withColumn(
        "snapshot_on", F.lit(as_of).cast("date")
    )


def known_urls(history_urls: DataFrame, sighted_urls: DataFrame, notified_urls: DataFrame) -> DataFrame:
    """Distinct union of every URL stored, sighted or notified, with where it occurs.

    Each source is tagged and the union is grouped once, with partial aggregation.
    """
    tagged = (
        history_urls.select("url", F.lit(1).alias("h"), F.lit(0).alias("s"), F.lit(0).alias("n"))
        .unionByName(sighted_urls.select("url", F.lit(0).alias("h"), F.lit(1).alias("s"), F.lit(0).alias("n")))
        .unionByName(notified_urls.select("url", F.lit(0).alias("h"), F.lit(0).alias("s"), F.lit(1).alias("n")))
    )
    return (
        tagged.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg((F.max("h") == 1).alias("in_history"), (F.max("s") == 1).alias("in_sightings"),
             (F.max("n") == 1).alias("in_notified"))
    )


def dataset_fingerprint(stored: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of the seven text columns.

    Each row's MD5 (fields joined by U+001F, NULL as empty) contributes its first 15 hex
    digits (60 bits) to a DECIMAL(38,0) sum, which cannot overflow below 2**67 rows.
    """
    joined = F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(F.col(c), F.lit("")) for c in POSTING_TEXT_COLUMNS])
    head = F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("decimal(38,0)")
    return stored.select(head.alias("_h")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_h"), F.lit(0).cast("decimal(38,0)")).cast("string").alias("checksum"),
    )


def flag_new(typed: DataFrame, previous_urls: DataFrame) -> DataFrame:
    """Every row, ``is_new`` when its URL is NULL or absent from the previous snapshot."""
    prev = previous_urls.select("url").distinct().withColumn("_known", F.lit(True))
    return typed.join(prev, "url", "left").select(
        "seq", "url", F.col("_known").isNull().alias("is_new")
    )


def new_postings(latest: DataFrame, previous_urls: DataFrame) -> DataFrame:
    """Latest rows with a present, non-blank URL absent from the previous snapshot."""
    present = latest.where(~is_blank(F.col("url")))
    return present.join(previous_urls.select("url"), "url", "left_anti").select(*POSTING_COLUMNS)


def backfill_details(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Fill missing closing text, and on those rows missing incentives, from fresh details.

    ``details`` has ``url, due_text, incentives`` extracted from newly fetched pages; the
    latest fetch per URL wins.  Rows that already have a closing text are unchanged.
    """
    fresh = keep_last(details.select("url", "fetched_at", "due_text", "incentives"), "url", "fetched_at")
    d = fresh.select("url", F.col("due_text").alias("_due"), F.col("incentives").alias("_inc"))
    joined = latest.join(d, "url", "left")
    missing = F.col("due_text").isNull()
    return joined.select(
        "seq", "title", "location",
        F.when(missing & F.col("incentives").isNull(), F.col("_inc")).otherwise(F.col("incentives")).alias("incentives"),
        F.when(missing, F.col("_due")).otherwise(F.col("due_text")).alias("due_text"),
        "url", "scraped_date", "last_seen",
    )
