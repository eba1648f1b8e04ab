"""Dashboard counts: open postings per location, roles, incentives and deadlines.

Each report is one grouped count; Spark aggregates partially in every map task, so the
default city (a hot label) costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.deadlines import ACTIVE, OPEN_UNTIL_FILLED, add_due_date, add_due_status
from jobtrail.functions.incentives import has_incentives
from jobtrail.functions.places import DEFAULT_CITY, clean_place, display_place
from jobtrail.operators.postings import is_stale

#: Ordered (label, expression) title rules for role counts; the first match wins.
DEFAULT_POSITION_RULES = [
    ("Midwife", "midwi"),
    ("Nurse Practitioner", "practitioner"),
    ("Educator", "educator"),
    ("Manager", "manager"),
    ("Registered Nurse", "registered nurse"),
    ("Enrolled Nurse", "enrolled nurse"),
]

OPEN_STATUSES = (ACTIVE, OPEN_UNTIL_FILLED)


def active_by_location(stored: DataFrame, as_of: str, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Open postings (Active or Open Until Filled) per dashboard label, every stored row counted."""
    return (
        add_due_status(stored.select("due_text", "location"), as_of)
        .select(
            F.col("status").isin(*OPEN_STATUSES).alias("is_open"),
            display_place(F.col("location"), default_city).alias("display_place"),
        )
        .groupBy("display_place")
        .agg(F.count_if("is_open").alias("n_postings"))
        .where(F.col("n_postings") > 0)
    )


def position_type(title, rules: Sequence[tuple[str, str]] = DEFAULT_POSITION_RULES):
    """Label of the first rule whose expression matches the title (any case), else Other."""
    out = F.lit("Other")
    for label, pattern in reversed(list(rules)):
        out = F.when(F.coalesce(title.rlike("(?i)" + pattern), F.lit(False)), F.lit(label)).otherwise(out)
    return out


def counts_by_position_type(latest: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_POSITION_RULES) -> DataFrame:
    return (
        latest.select(position_type(F.col("title"), rules).alias("position_type"))
        .groupBy("position_type")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def counts_by_incentive(latest: DataFrame) -> DataFrame:
    return (
        latest.select(has_incentives(F.col("title"), F.col("incentives"), "alert").alias("has_incentives"))
        .groupBy("has_incentives")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def counts_by_due_date(latest: DataFrame, as_of: str) -> DataFrame:
    return (
        add_due_date(add_due_status(latest.select("due_text"), as_of))
        .groupBy("status", "due_date")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def expiring_soon(latest: DataFrame, as_of: str, days: int = 7, stale_days: int = 60,
                  default_city: str = DEFAULT_CITY) -> DataFrame:
    """Postings due between ``as_of`` and ``as_of + days`` that are still being listed."""
    day0 = F.lit(as_of).cast("date")
    return (
        add_due_date(latest)
        .where(F.col("due_date").between(day0, F.date_add(day0, days)) & ~is_stale("last_seen", as_of, stale_days))
        .select(
            "url",
            display_place(F.col("location"), default_city).alias("display_place"),
            "due_date",
            F.datediff(F.col("due_date"), day0).cast("int").alias("days_left"),
        )
    )


def incentive_share_by_place(first: DataFrame) -> DataFrame:
    """Per cleaned place: postings, postings with incentives (map profile) and their share."""
    return (
        first.select(
            clean_place(F.col("location")).alias("place"),
            has_incentives(F.col("title"), F.col("incentives"), "map").alias("inc"),
        )
        .where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.count_if("inc").alias("n_incentives"))
        .withColumn("share", F.col("n_incentives") / F.col("n_postings"))
    )


def vacancy_trends(sightings: DataFrame, as_of: str, active_days: int = 7, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Per dashboard location and month: postings that opened, that closed, and that stayed open.

    A posting opens in the month of its first sighting and closes in that of its last, unless it was
    seen within ``active_days`` before ``as_of``.  Later sightings are left out.  A location has a row
    for every month from its first opening to ``as_of``.
    """
    today = F.lit(as_of).cast("date")
    month = lambda day: F.trunc(day, "month").alias("month")
    postings = sightings.where(F.to_date("seen_at") <= today).groupBy("url").agg(
        F.min(F.struct("seen_at", "sighting_id", "location")).alias("first"), F.to_date(F.max("seen_at")).alias("last")
    ).select(display_place(F.col("first.location"), default_city).alias("display_place"),
             F.to_date("first.seen_at").alias("opened"), "last")
    opened = postings.select("display_place", month("opened"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = postings.where(F.datediff(today, "last") > active_days).select(
        "display_place", month("last"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = opened.unionByName(closed).groupBy("display_place", "month").agg(
        F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed"))
    so_far = Window.partitionBy("display_place").orderBy("month")
    following = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.trunc(today, "month"))
    n_open = F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far)
    spans = changes.select("*", n_open.alias("n_open"), following.alias("_until"))
    each = spans.select("*", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_month"))
    in_month = lambda n: F.when(F.col("_month") == F.col("month"), F.col(n)).otherwise(0).cast("bigint").alias(n)
    return each.select("display_place", F.col("_month").alias("month"), in_month("n_opened"), in_month("n_closed"), "n_open")


def incentive_offers(latest: DataFrame, as_of: str) -> DataFrame:
    """Per cleaned place: open postings, how many offer a sum, the median offer and the best one.

    A posting's offer is the largest dollar sum in its incentives.  Places without an offer are left out.
    """
    sums = F.transform(F.regexp_extract_all("incentives", F.lit(r"\$([0-9][0-9,]*(?:\.[0-9]+)?)")),
                       lambda s: F.replace(s, F.lit(","), F.lit("")).cast("double"))
    offers = add_due_status(latest.select("url", "location", "incentives", "due_text"), as_of).select(
        "url", F.col("status").isin(*OPEN_STATUSES).alias("is_open"), clean_place(F.col("location")).alias("place"),
        F.array_max(sums).alias("offer"))
    best = F.min(F.when(F.col("offer").isNotNull(), F.struct((-F.col("offer")).alias("minus"), "url")))
    return offers.where(F.col("is_open") & F.col("place").isNotNull()).groupBy("place").agg(
        F.count(F.lit(1)).alias("n_open"), F.count("offer").alias("n_offers"), F.median("offer").alias("median_offer"),
        F.max("offer").alias("top_offer"), best.alias("_best")
    ).where("n_offers > 0").select("place", "n_open", "n_offers", "median_offer", "top_offer", F.col("_best.url").alias("top_url"))
