"""The wordings a posting had on the board over time.

The pinned posting is on every result page, so no step orders all sightings of a posting in one
task.  They are cut into weeks; each week's unbroken runs of one wording are found on their own, and
joined across Sunday midnight by a table that holds one row for each posting and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.incentives import has_incentives


def _runs_of_weeks(sightings: DataFrame) -> DataFrame:
    """Unbroken runs of one title and location within each posting's week, numbered from 1 a week.

    Exact repeats of a sighting stand next to each other and count once.
    """
    in_order = Window.partitionBy("url", "_week").orderBy("seen_at", "sighting_id", "fed")
    wording, itself = F.struct("title", "location"), F.struct("seen_at", "sighting_id", "fed")
    changed = (~wording.eqNullSafe(F.lag(wording).over(in_order))).cast("long")
    counts = (~itself.eqNullSafe(F.lag(itself).over(in_order))).cast("long")
    # both uses of the runs need the same rows, so that Spark shuffles the sightings once for them
    dated = sightings.where("url is not null and seen_at is not null").select(
        "url", "sighting_id", "fed", "seen_at", "title", "location", F.trunc("seen_at", "week").alias("_week")
    ).where("_week is not null")
    return dated.withColumn("_changed", changed).withColumn("_counts", counts) \
        .withColumn("_run", F.sum("_changed").over(in_order)) \
        .groupBy("url", "_week", "_run", "title", "location") \
        .agg(F.min("seen_at").alias("valid_from"), F.sum("_counts").alias("n_sightings"))


def posting_versions(sightings: DataFrame) -> DataFrame:
    """One row for each posting and wording that it kept without a break, numbered from 1.

    ``sightings`` are cleaned ones; ``fed`` tells the feed's from the crawl's, which may use the same ids.
    A wording that returns is a new version; NULL equals NULL.  ``valid_to`` is the start of the next
    version, NULL for the last one.  ``incentives_added`` marks titles that offer incentives where the
    version before didn't.
    """
    runs = _runs_of_weeks(sightings)
    wording = F.struct("title", "location")
    weeks = runs.groupBy("url", "_week").agg(
        F.max("_run").alias("_runs"), F.min_by(wording, "_run").alias("_first"), F.max_by(wording, "_run").alias("_last"))
    by_week = Window.partitionBy("url").orderBy("_week")
    goes_on = F.col("_first").eqNullSafe(F.lag("_last").over(by_week)).cast("long")
    weeks = weeks.select("url", "_week", "_runs", goes_on.alias("_goes_on"))
    before = F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(by_week.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    shifts = weeks.select("url", "_week", (before - F.col("_goes_on")).alias("_shift"))
    versions = runs.join(shifts, ["url", "_week"]).groupBy(
        "url", (F.col("_shift") + F.col("_run")).alias("version"), "title", "location"
    ).agg(F.min("valid_from").alias("valid_from"), F.sum("n_sightings").alias("n_sightings"))

    # each version tells its neighbours what they need to know of it
    offers = has_incentives(F.col("title"), F.lit(None).cast("string"), "title")
    itself = F.struct("title", "location", "valid_from", "n_sightings", offers.alias("offers"))
    nothing = F.lit(None)
    told = versions.select("url", F.explode(F.array(
        F.struct(F.col("version").alias("version"), itself.alias("itself"), nothing.cast("timestamp").alias("valid_to"),
                 nothing.cast("boolean").alias("offered")),
        F.struct((F.col("version") - 1).alias("version"), F.when(F.lit(False), itself).alias("itself"),
                 F.col("valid_from").alias("valid_to"), nothing.cast("boolean").alias("offered")),
        F.struct((F.col("version") + 1).alias("version"), F.when(F.lit(False), itself).alias("itself"),
                 nothing.cast("timestamp").alias("valid_to"), offers.alias("offered")),
    )).alias("_t")).select("url", "_t.*")
    joined = told.groupBy("url", "version").agg(
        F.max("itself").alias("_v"), F.max("valid_to").alias("valid_to"), F.max("offered").alias("_offered"))
    return joined.where(F.col("_v").isNotNull()).select(
        "url", F.col("version").cast("int").alias("version"), "_v.title", "_v.location", "_v.valid_from", "valid_to",
        "_v.n_sightings", (F.col("_v.offers") & ~F.coalesce("_offered", F.lit(True))).alias("incentives_added"))
