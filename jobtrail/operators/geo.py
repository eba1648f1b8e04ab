"""Geocoding and the map: resolve places, route postings, build sites, markers and cards.

Places are resolved once per distinct value, so the lookup tables meet a few thousand
keys however many postings there are.  Gazetteer answers are made unique per key before
joining, so a lookup can never multiply posting rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.deadlines import add_due_date
from jobtrail.functions.incentives import has_incentives
from jobtrail.functions.places import clean_place
from jobtrail.functions.text import html_escape, same_words, strip
from jobtrail.operators.ranking import number_in_order, seq_bucket

REGION_QUALIFIER = "Region"

#: Map outcomes in the order they are tested; the first that applies wins.
OUTCOMES = ["invalid_place", "no_coordinates", "stale", "expired", "mapped"]

#: Colours of a site: any new posting, else any incentive, else neither; incentive-layer markers.
SITE_COLOURS = ("red", "blue", "green")
INCENTIVE_LAYER_COLOUR = "orange"

#: Cluster sizes: small under 10 markers, medium under 100, else large.
CLUSTER_LIMITS = (10, 100)
DEFAULT_ZOOMS = (5, 7, 9, 11)


def with_place(df: DataFrame, compat: bool = False) -> DataFrame:
    return df.withColumn("place", clean_place(F.col("location"), compat))


def distinct_places(first: DataFrame) -> DataFrame:
    """Distinct non-NULL cleaned places with the number of postings naming each."""
    return (
        with_place(first).where(F.col("place").isNotNull())
        .groupBy("place").agg(F.count(F.lit(1)).alias("n_postings"))
    )


def _gazetteer_answers(gazetteer: DataFrame, qualifier: str | None) -> DataFrame:
    """One answer per normalised name for the bare (NULL) or the region qualifier."""
    cond = F.col("qualifier").isNull() if qualifier is None else (F.col("qualifier") == F.lit(qualifier))
    return (
        gazetteer.where(cond)
        .groupBy(F.lower(strip(F.col("name"))).alias("_key"))
        .agg(F.min(F.struct("lat", "lon")).alias("_c"))
    )


def geocode_places(places: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                   qualifier: str = REGION_QUALIFIER) -> DataFrame:
    """Coordinates for each place: the cache, else the qualified entry, else the bare one."""
    cached = cache.groupBy("place").agg(F.min(F.struct("lat", "lon")).alias("_cache"))
    region = _gazetteer_answers(gazetteer, qualifier).withColumnRenamed("_c", "_region")
    bare = _gazetteer_answers(gazetteer, None).withColumnRenamed("_c", "_bare")
    keyed = places.select("place").withColumn("_key", F.lower(strip(F.col("place"))))
    j = keyed.join(cached, "place", "left").join(region, "_key", "left").join(bare, "_key", "left")
    best = F.coalesce(F.col("_cache"), F.col("_region"), F.col("_bare"))
    source = (
        F.when(F.col("_cache").isNotNull(), "cache")
        .when(F.col("_region").isNotNull(), "region")
        .when(F.col("_bare").isNotNull(), "bare")
    )
    return j.select("place", best["lat"].alias("lat"), best["lon"].alias("lon"), source.alias("source"))


def extend_geocode_cache(cache: DataFrame, resolved: DataFrame, as_of: str) -> DataFrame:
    """The cache plus places newly resolved from the gazetteer; old entries never change."""
    return add_to_cache(cache, resolved.where(F.col("source").isin("region", "bare")), as_of)


def add_to_cache(cache: DataFrame, found: DataFrame, as_of: str) -> DataFrame:
    """The cache plus the places in ``found`` that it lacks."""
    fresh = (
        found.join(cache.select("place"), "place", "left_anti")
        .select("place", "lat", "lon", F.to_timestamp(F.lit(as_of)).alias("cached_at"))
    )
    return cache.select("place", "lat", "lon", "cached_at").unionByName(fresh)


def recover_unplaced(unplaced: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                     qualifier: str = REGION_QUALIFIER) -> DataFrame:
    """The known town that each place without coordinates starts with, and where that town is.

    ``unplaced`` has ``place`` and ``n_postings``.  The town is the longest run of whole words at
    the start of the place that the cache or the gazetteer knows; its coordinates are the cache's, else
    those of the qualified entry, else of the bare one.  NULL where no town is found.
    """
    answers = gazetteer.where(F.col("qualifier").isNull() | (F.col("qualifier") == qualifier)).select(
        same_words(F.col("name")).alias("town"), F.when(F.col("qualifier").isNull(), 3).otherwise(2).alias("rank"), "lat", "lon")
    known = cache.select(same_words(F.col("place")).alias("town"), F.lit(1).alias("rank"), "lat", "lon").unionByName(answers) \
        .where("town <> ''").groupBy("town").agg(F.min(F.struct("rank", "lat", "lon")).alias("at"))
    longest = known.agg(F.max(F.size(F.split("town", " ")))).first()[0] or 0
    words = F.slice(F.split(same_words(F.col("place")), " "), 1, longest)
    starts = F.transform(words, lambda _, i: F.array_join(F.slice(words, 1, i + 1), " "))
    found = unplaced.select("place", F.explode(starts).alias("town")).join(known, "town").groupBy("place").agg(
        F.max_by(F.struct("town", "at.lat", "at.lon"), F.length("town")).alias("best"))
    return unplaced.join(found, "place", "left").select("place", "n_postings", "best.town", "best.lat", "best.lon")


def attach_coordinates(first: DataFrame, cache: DataFrame) -> DataFrame:
    """Cleaned place and cache coordinates (exact place match only) for every row."""
    coords = cache.groupBy("place").agg(F.min(F.struct("lat", "lon")).alias("_c"))
    return with_place(first).join(coords, "place", "left").withColumn("lat", F.col("_c.lat")).withColumn(
        "lon", F.col("_c.lon")
    ).drop("_c")


def attach_prices(first: DataFrame, prices: DataFrame) -> DataFrame:
    """Each posting's locality median price, where its place names a known suburb."""
    p = prices.select(F.col("suburb").alias("_suburb"), "median_price", F.lit(True).alias("_hit"))
    placed = with_place(first).withColumn("_suburb", F.upper(strip(F.col("place"))))
    return placed.join(p, "_suburb", "left").select(
        "url", "place", "median_price", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched")
    )


def alert_reasons(is_new, has_inc) -> F.Column:
    """``New Job`` and ``Incentives Offered``, in that order, joined by ``, ``."""
    return F.concat_ws(", ", F.when(is_new, F.lit("New Job")), F.when(has_inc, F.lit("Incentives Offered")))


def flag_alerts(first: DataFrame, previous_urls: DataFrame) -> DataFrame:
    prev = previous_urls.select("url").distinct().withColumn("_known", F.lit(True))
    j = first.join(prev, "url", "left")
    is_new = F.col("_known").isNull()
    inc = has_incentives(F.col("title"), F.col("incentives"), "map")
    return j.select(
        "url", is_new.alias("is_new"), inc.alias("has_incentives"), (is_new | inc).alias("is_alert"),
        alert_reasons(is_new, inc).alias("reasons"),
    )


#: Columns of the first rows that popup cards show.
CARD_FIELDS = ("title", "location", "due_text")


def route_postings(first: DataFrame, resolved: DataFrame, previous_urls: DataFrame, as_of: str,
                   stale_days: int = 60, carry: Sequence[str] = ()) -> DataFrame:
    """One map outcome per posting: invalid place, no coordinates, stale, expired or mapped.

    The alert flags of :func:`flag_alerts` are computed on the same rows, so the postings
    are not read twice and joined back to themselves by URL.  A row without a URL gets
    no flags.  ``carry`` names further columns of ``first`` to keep on each row.
    """
    prev = previous_urls.select("url").distinct().withColumn("_known", F.lit(True))
    coords = resolved.select("place", "lat", "lon")
    rows = add_due_date(
        with_place(first).select(
            "url", "seq", "place", "last_seen", "due_text", "title", "incentives",
            *[F.col(c).alias(f"_carry_{c}") for c in carry],
        )
    )
    day = F.lit(as_of).cast("date")
    has_url = F.col("url").isNotNull()
    is_new = F.when(has_url, F.col("_known").isNull())
    inc = F.when(has_url, has_incentives(F.col("title"), F.col("incentives"), "map"))
    j = rows.join(prev, "url", "left").join(coords, "place", "left").select(
        "*", is_new.alias("is_new"), inc.alias("has_incentives"), (is_new | inc).alias("is_alert")
    )
    outcome = (
        F.when(F.col("place").isNull(), "invalid_place")
        .when(F.col("lat").isNull(), "no_coordinates")
        .when(F.coalesce(F.datediff(day, F.col("last_seen")) > stale_days, F.lit(False)), "stale")
        .when(F.coalesce(F.col("due_date") < day, F.lit(False)), "expired")
        .otherwise("mapped")
    )
    return j.select("url", "seq", "place", "lat", "lon", "is_new", "has_incentives", "is_alert",
                    outcome.alias("outcome"), *[F.col(f"_carry_{c}").alias(c) for c in carry])


def site_colour(any_new, any_inc) -> F.Column:
    red, blue, green = SITE_COLOURS
    return F.when(any_new, red).when(any_inc, blue).otherwise(green)


def site_summary(routed: DataFrame) -> DataFrame:
    """One site per exact coordinate pair of mapped postings."""
    mapped = routed.where(F.col("outcome") == "mapped")
    return mapped.groupBy("lat", "lon").agg(
        F.min(F.struct("seq", "place")).alias("_first"),
        F.count(F.lit(1)).alias("n_postings"),
        F.bool_or("is_new").alias("any_new"),
        F.bool_or("has_incentives").alias("any_incentives"),
        F.bool_or("is_alert").alias("any_alert"),
    ).select(
        "lat", "lon", F.col("_first.place").alias("place"), "n_postings", "any_new", "any_incentives",
        "any_alert", site_colour(F.col("any_new"), F.col("any_incentives")).alias("colour"),
    )


def marker_layers(routed: DataFrame, sites: DataFrame) -> DataFrame:
    """Layer ``all``: one marker per mapped posting; layer ``incentives``: those with incentives."""
    mapped = routed.where(F.col("outcome") == "mapped").select("url", "lat", "lon", "place", "has_incentives")
    s = sites.select("lat", "lon", F.col("n_postings").alias("site_count"), F.col("colour").alias("_site_colour"))
    j = mapped.join(s, ["lat", "lon"], "inner")
    layers = F.when(
        F.col("has_incentives"), F.array(F.lit("all"), F.lit("incentives"))
    ).otherwise(F.array(F.lit("all")))
    exploded = j.withColumn("layer", F.explode(layers))
    return exploded.select(
        "url", "layer", "lat", "lon", "site_count",
        F.when(F.col("layer") == "all", F.col("_site_colour")).otherwise(F.lit(INCENTIVE_LAYER_COLOUR)).alias("colour"),
        F.format_string("%s (%d jobs)", F.col("place"), F.col("site_count")).alias("tooltip"),
    )


def site_cards(routed: DataFrame, first: DataFrame | None = None, width: int = 1_000_000) -> DataFrame:
    """Numbered popup cards per site, display fields HTML-escaped, NULL shown as Unknown.

    The display fields come from ``routed`` when it carries :data:`CARD_FIELDS` (see
    ``carry`` of :func:`route_postings`), else from ``first`` by URL.  Cards are numbered
    with bucketed offsets, so a site holding a large share of all postings is still
    numbered across many tasks.
    """
    mapped = routed.where(F.col("outcome") == "mapped")
    if first is None:
        j = mapped.select("url", "lat", "lon", "is_new", "has_incentives", "seq", *CARD_FIELDS)
    else:
        j = mapped.select("url", "lat", "lon", "is_new", "has_incentives").join(
            first.select("url", "seq", *CARD_FIELDS), "url")
    numbered = number_in_order(j, ["seq"], seq_bucket("seq", width), partition=["lat", "lon"], name="card_no")

    def shown(c: str) -> F.Column:
        return F.coalesce(html_escape(F.col(c)), F.lit("Unknown"))

    return numbered.select(
        "url", "lat", "lon", F.col("card_no").cast("int").alias("card_no"), shown("title").alias("title_html"), shown("location").alias("location_html"),
        shown("due_text").alias("due_html"), alert_reasons(F.col("is_new"), F.col("has_incentives")).alias("reasons"),
    )


def tile_xy(lat, lon, zoom) -> tuple[F.Column, F.Column]:
    """Web Mercator tile column and row of a point at a zoom level."""
    n = F.pow(F.lit(2.0), zoom)
    x = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n)
    rad = F.radians(F.greatest(F.least(lat, F.lit(85.05112878)), F.lit(-85.05112878)))
    y = F.floor((F.lit(1.0) - F.log(F.tan(rad) + F.lit(1.0) / F.cos(rad)) / F.lit(math.pi)) / F.lit(2.0) * n)
    return x.cast("int"), y.cast("int")


def cluster_markers(markers: DataFrame, zooms: Sequence[int] = DEFAULT_ZOOMS) -> DataFrame:
    """Markers grouped per layer, zoom and map tile, with a size class per cluster."""
    z = markers.withColumn("zoom", F.explode(F.array(*[F.lit(int(v)) for v in zooms])))
    x, y = tile_xy(F.col("lat"), F.col("lon"), F.col("zoom"))
    small, medium = CLUSTER_LIMITS
    return (
        z.withColumn("tile_x", x).withColumn("tile_y", y)
        .groupBy("layer", "zoom", "tile_x", "tile_y")
        .agg(F.count(F.lit(1)).alias("n_markers"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
        .withColumn("size", F.when(F.col("n_markers") < small, "small")
                    .when(F.col("n_markers") < medium, "medium").otherwise("large"))
    )


def run_metrics(routed: DataFrame) -> DataFrame:
    """The map run's totals in one aggregate."""
    o = F.col("outcome")
    counted = o.isin("expired", "mapped")
    return routed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(o == "mapped", F.struct("lat", "lon"))).alias("n_sites"),
        F.count_if(o.isin("invalid_place", "no_coordinates")).alias("n_unplaced"),
        F.count_if(o.isin("stale", "expired")).alias("n_expired"),
        F.count_if(counted & F.col("is_alert")).alias("n_alerts"),
        F.count_if(counted & F.col("is_new")).alias("n_new"),
        F.count_if(counted & F.col("has_incentives")).alias("n_incentives"),
        F.count_if(o == "mapped").alias("n_markers"),
    )


def unplaced_rejects(routed: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Quarantine rows for postings that cannot be placed on the map.

    Their raw location comes from ``routed`` when it carries that column, else from ``first``.
    """
    bad = routed.where(F.col("outcome").isin("invalid_place", "no_coordinates"))
    if first is not None:
        bad = bad.select("url", "outcome").join(first.select("url", "location"), "url")
    return bad.select(
        F.col("outcome").alias("reason"), F.col("url").alias("key"), F.lit(None).cast("bigint").alias("run_id"),
        F.col("location").alias("detail"),
    )
