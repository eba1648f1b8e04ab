"""Operators over crawl sightings: one row per listing seen on a result page.

The pinned posting is listed on every result page, so it is a hot key on ``url``.  All
per-URL work here is a grouped aggregate (partial in each map task, then merged), never
a window over ``url`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail import DEFAULT_ORIGIN
from jobtrail.functions.places import DEFAULT_CITY, display_place
from jobtrail.functions.text import is_blank, strip

#: Link texts that are page furniture, not postings (compared trimmed, any case).
JUNK_TITLES = ["", "n/a", "filter results"]

SIGHTING_COLUMNS = ["sighting_id", "run_id", "seen_at", "page_no", "pos", "listing_id", "url", "title", "location"]


def is_junk_title(title) -> F.Column:
    return title.isNull() | F.lower(strip(title)).isin(*JUNK_TITLES)


def absolute_url(link, origin: str = DEFAULT_ORIGIN) -> F.Column:
    """Prefix ``origin`` to a non-empty link that does not start with ``http``."""
    return F.when(is_blank(link), F.lit(None).cast("string")).when(
        ~link.startswith("http"), F.concat(F.lit(origin.rstrip("/")), link)
    ).otherwise(link)


def clean_sightings(raw: DataFrame, origin: str = DEFAULT_ORIGIN, dedup: bool = True) -> DataFrame:
    """Drop junk titles, missing links and exact repeats; make links absolute.

    Repeats share a ``sighting_id``, so deduplication is one shuffle on that id; jobs
    whose aggregates ignore exact copies (minimum, maximum, distinct counts, semi and
    anti joins) pass ``dedup=False`` and save that shuffle.  A late re-delivery has its
    own id and stays a sighting.
    """
    kept = raw.where(~is_blank(F.col("url")) & ~is_junk_title(F.col("title")))
    if dedup:
        # repeats are few, so tasks that sorted their input to drop them before the shuffle would gain nothing
        kept = kept.repartition("sighting_id").dropDuplicates(["sighting_id"])
    return kept.select(
        "sighting_id", "run_id", "seen_at", "page_no", "pos", "listing_id",
        absolute_url(F.col("url"), origin).alias("url"), "title", "location",
    )


def completed_runs(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Sightings of runs that finished (a run without ``finished_at`` aborted)."""
    done = runs.where(F.col("finished_at").isNotNull()).select("run_id")
    return sightings.join(done, "run_id", "left_semi")


def sighted_wordings(sightings: DataFrame) -> DataFrame:
    """Per URL and wording, its earliest sighting by ``seen_at`` then ``sighting_id``, and ``last_at``, the latest ``seen_at``.

    Other columns than text are those of the earliest sighting.  A task keeps one small row for each wording, since
    the order of sightings is a single number; for the minimum of a struct Spark would sort all the task's rows.
    """
    texts = [f.name for f in sightings.schema if f.dataType.typeName() == "string"]
    others = [c for c in sightings.columns if c not in texts]
    # room for every BIGINT id between two microseconds; missing times and ids come first, as in a sort
    micros = F.coalesce(F.unix_micros("seen_at"), F.lit(-(10**17))).cast("decimal(18,0)")
    number = F.coalesce("sighting_id", F.lit(-(2**63))).cast("decimal(19,0)")
    order = micros * F.lit(str(2 * 10**19)).cast("decimal(20,0)") + number
    return sightings.groupBy(*texts).agg(*[F.min_by(c, order).alias(c) for c in others], F.max("seen_at").alias("last_at"))


def first_sighting(sightings: DataFrame) -> DataFrame:
    """Per URL, the earliest sighting by ``seen_at`` then ``sighting_id``, as a whole row."""
    others = [c for c in sightings.columns if c not in ("url", "seen_at", "sighting_id")]
    first = sightings.groupBy("url").agg(
        F.min(F.struct("seen_at", "sighting_id", *others)).alias("_f")
    )
    return first.select("url", *[F.col(f"_f.{c}").alias(c) for c in ("seen_at", "sighting_id", *others)])


def unseen_listings(sightings: DataFrame, history_urls: DataFrame) -> DataFrame:
    """First sighting of each URL absent from the stored history (the detail pages to fetch).

    The anti join runs before the per-URL aggregate, so known postings (most of the
    sightings, the pinned one included) never reach the shuffle on ``url``.
    """
    fresh = sightings.join(history_urls.select("url").where(F.col("url").isNotNull()), "url", "left_anti")
    wordings = sighted_wordings(fresh.select("url", "sighting_id", "run_id", "seen_at", "title", "location"))
    return first_sighting(wordings).select("url", "sighting_id", "run_id", "seen_at", "title", "location")


def posting_lifecycle(sightings: DataFrame, as_of: str, days: int = 60, active_days: int = 7) -> DataFrame:
    """Per URL: first and last sighting, runs and sightings, and its state as of a day.

    Distinct counts are built by grouping in steps (sighting, then run, then URL), each
    partially aggregated, instead of two distinct aggregates that would copy every row.
    """
    per_sighting = sightings.groupBy("url", "sighting_id").agg(
        F.min("seen_at").alias("_t0"), F.max("seen_at").alias("_t1"), F.min("run_id").alias("run_id")
    )
    per_run = per_sighting.groupBy("url", "run_id").agg(
        F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1"), F.count(F.lit(1)).alias("_n")
    )
    per_url = per_run.groupBy("url").agg(
        F.min("_t0").alias("first_seen"),
        F.max("_t1").alias("last_seen"),
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("_n").alias("n_sightings"),
    )
    gap = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_seen"))
    state = F.when(gap <= active_days, "active").when(gap <= days, "quiet").otherwise("gone")
    return per_url.withColumn("state", state)


def daily_active_postings(sightings: DataFrame) -> DataFrame:
    """Per UTC day: distinct URLs listed, those listed for the first time, and sightings.

    A day's sightings of a URL are counted in order, copies next to each other, so no task keeps a table of all ids.
    """
    dated = sightings.select("url", "sighting_id", F.to_date("seen_at").alias("day"))
    in_order = Window.partitionBy("day", "url").orderBy("sighting_id")
    placed = dated.select("day", "sighting_id", F.row_number().over(in_order).alias("_n"),
                          F.lag("sighting_id").over(in_order).alias("_before"))
    starts = F.col("_n") == 1
    listed = placed.groupBy("day").agg(
        F.count_if(starts).alias("n_listed"),
        F.count_if(starts | ~F.col("sighting_id").eqNullSafe(F.col("_before"))).alias("n_sightings"))
    firsts = (
        dated.groupBy("url").agg(F.min("day").alias("_first"))
        .groupBy(F.col("_first").alias("day")).agg(F.count(F.lit(1)).alias("n_first"))
    )
    return (
        listed.join(firsts, "day", "left")
        .select("day", "n_listed", F.coalesce("n_first", F.lit(0)).alias("n_first"), "n_sightings")
    )


def listing_lifetime_quantiles(sightings: DataFrame, default_city: str = DEFAULT_CITY,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days listed per dashboard location of the first sighting.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot location costs no
    more memory than any other; ``accuracy`` 10000 gives a rank error of 0.01%.
    """
    per_url = sightings.groupBy("url").agg(
        F.min(F.struct("seen_at", "sighting_id", "location")).alias("_f"),
        F.max("seen_at").alias("_last"),
    )
    lifetimes = per_url.select(
        display_place(F.col("_f.location"), default_city).alias("display_place"),
        F.datediff(F.to_date("_last"), F.to_date("_f.seen_at")).alias("lifetime_days"),
    )
    q = F.percentile_approx("lifetime_days", [0.25, 0.5, 0.75], accuracy)
    return (
        lifetimes.groupBy("display_place")
        .agg(F.count(F.lit(1)).alias("n_postings"), q.alias("_q"))
        .select(
            "display_place", "n_postings",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def approx_daily_reach(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: exact sightings and a HyperLogLog++ count of distinct URLs."""
    return sightings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.approx_count_distinct("url", rsd).alias("approx_urls"),
    )


def run_urls(sightings: DataFrame, run_id: int | None = None, runs_from: DataFrame | None = None) -> DataFrame:
    """Distinct URLs listed in one run; by default the highest run in ``runs_from``
    (the raw sightings table), else in ``sightings``.

    The default run is found by an aggregate and joined back on ``run_id`` (a one-row
    table), so nothing is collected to the driver.
    """
    if run_id is None:
        source = sightings if runs_from is None else runs_from
        latest_run = source.agg(F.max("run_id").alias("run_id"))
        chosen = sightings.join(F.broadcast(latest_run), "run_id", "left_semi")
    else:
        chosen = sightings.where(F.col("run_id") == F.lit(run_id))
    return chosen.select("url").distinct()
