"""Roles that are advertised again soon after their last advertisement closed.

Postings of one role and day share their predecessor.  All steps therefore work on role-days, of
which even the most common role has no more than the board has days: the latest close before
an opening is found among the closes of the same and the previous stretch of days, and the length of
a chain by pointers that double their reach each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.places import clean_place
from jobtrail.functions.text import same_words
from jobtrail.operators.sightings import sighted_wordings
from jobtrail.sources.snapshots import checkpointed


def advertised_roles(sightings: DataFrame) -> DataFrame:
    """``url, title, place, opened, closed`` of each posting, worded as in its earliest sighting."""
    seen = sightings.where(F.col("url").isNotNull()).select("url", "seen_at", "sighting_id", "title", "location")
    per_url = sighted_wordings(seen).groupBy("url").agg(
        F.min(F.struct("seen_at", "sighting_id", "title", "location")).alias("_f"), F.max("last_at").alias("_last"))
    return per_url.select(
        "url", same_words(F.col("_f.title")).alias("title"), same_words(clean_place(F.col("_f.location"))).alias("place"),
        F.to_date("_f.seen_at").alias("opened"), F.to_date("_last").alias("closed"))


def predecessors(postings: DataFrame, days: int) -> DataFrame:
    """For each role and opening day, the posting that closed last before it, at most ``days`` earlier."""
    role = ["title", "place"]
    stretch = lambda day: F.floor(F.unix_date(day) / days)
    closes = postings.groupBy(*role, "closed").agg(F.min(F.struct("url", "opened")).alias("_p")).withColumn(
        "_stretch", F.explode(F.array(stretch("closed"), stretch("closed") + 1)))
    opens = postings.select(*role, "opened").distinct().withColumn("_stretch", stretch("opened"))
    gap = F.datediff("opened", "closed")
    return opens.join(closes, [*role, "_stretch"]).where(gap.between(1, days)).groupBy(*role, "opened").agg(
        F.max_by(F.struct("_p.url", F.col("_p.opened").alias("opened"), gap.alias("gap")), "closed").alias("_p")
    ).select(*role, "opened", F.col("_p.url").alias("previous_url"), F.col("_p.opened").alias("previous_opened"),
             F.col("_p.gap").cast("int").alias("gap_days"))


def chain_lengths(links: DataFrame, key: list[str], at: str, to: str) -> DataFrame:
    """``key, at, steps``: how many links lead from each node to the start of its chain.

    ``links`` has one row for each node with a predecessor, named by ``key`` and ``at``; the
    predecessor has the same ``key`` and stands at ``to``.
    """
    state = checkpointed(links.select(*key, at, F.col(to).alias("_to"), F.lit(1).alias("steps")))
    while not state.where(F.col("_to").isNotNull()).isEmpty():
        ahead = state.select(*key, F.col(at).alias("_to"), F.col("_to").alias("_next"), F.col("steps").alias("_more"))
        state = checkpointed(state.join(ahead, [*key, "_to"], "left").select(
            *key, at, F.col("_next").alias("_to"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")))
    return state.select(*key, at, "steps")


def readvertised_roles(sightings: DataFrame, days: int = 90) -> DataFrame:
    """Postings that advertise a role again at most ``days`` days after it was last taken down.

    ``round`` counts the advertisements of the chain up to this one.  Postings without a place
    belong to no role; of several that closed on the same day the smallest URL is the predecessor.
    """
    postings = checkpointed(advertised_roles(sightings).where(F.col("place").isNotNull()))
    links = checkpointed(predecessors(postings, days))
    role = ["title", "place"]
    rounds = chain_lengths(links, role, "opened", "previous_opened")
    return postings.join(links, [*role, "opened"]).join(rounds, [*role, "opened"]).select(
        "url", "previous_url", "opened", "gap_days", (F.col("steps") + 1).cast("int").alias("round"))
