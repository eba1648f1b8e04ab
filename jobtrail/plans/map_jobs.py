"""The map job and its tables: geocoding, routing, sites, markers, cards and rejects.

``publish_map_run`` is the whole run: it validates the postings, routes them, writes the
site, marker, card and reject tables, extends the geocode cache and stores the URL
snapshot.  The other functions return one of its tables without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import DEFAULT_AS_OF
from jobtrail.operators import geo as G
from jobtrail.operators import history as H
from jobtrail.operators.postings import first_postings, repeated_rows
from jobtrail.plans.common import current_geocodes, first, history, previous_urls, stored_postings, table
from jobtrail.session import run_dir
from jobtrail.sources import snapshots
from jobtrail.sources.history import load_posting_history, rows_without_url
from jobtrail.sources.tables import POSTING_TEXT_COLUMNS


def resolved_places(spark: SparkSession, tables: str, first_rows: DataFrame | None = None,
                    cache: DataFrame | None = None) -> DataFrame:
    f = first(spark, tables) if first_rows is None else first_rows
    return G.geocode_places(G.distinct_places(f), table(spark, tables, "geocode_cache") if cache is None else cache,
                            table(spark, tables, "gazetteer_places"))


def routed(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = first(spark, tables)
    return G.route_postings(f, resolved_places(spark, tables, f), table(spark, tables, "notified_urls"), as_of)


def distinct_places_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.distinct_places(first(spark, tables))


def geocode_places_job(spark: SparkSession, tables: str) -> DataFrame:
    return resolved_places(spark, tables)


def extend_geocode_cache_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                             state: str | None = None) -> DataFrame:
    """Extend the cache that the last run left, write it as a new snapshot and return it."""
    root = run_dir(spark, state)
    cache = current_geocodes(spark, tables, root)
    extended = G.extend_geocode_cache(cache, resolved_places(spark, tables, cache=cache), as_of)
    return spark.read.parquet(snapshots.write_snapshot(extended, root, "geocode_cache", as_of))


def recover_unplaced_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                         state: str | None = None) -> DataFrame:
    """Find the towns of places that the geocoder missed, and add them to the cache that the next map reads."""
    root = run_dir(spark, state)
    cache, gazetteer = current_geocodes(spark, tables, root), table(spark, tables, "gazetteer_places")
    places = G.distinct_places(first(spark, tables))
    missed = G.geocode_places(places, cache, gazetteer).where("source is null").select("place")
    found = G.recover_unplaced(places.join(missed, "place", "left_semi"), cache, gazetteer)
    written = spark.read.parquet(snapshots.write_snapshot(found, root, "recovered_places", as_of))
    snapshots.write_snapshot(G.add_to_cache(cache, written.where("lat is not null"), as_of), root, "geocode_cache", as_of)
    return written


def attach_prices_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.attach_prices(first(spark, tables), table(spark, tables, "locality_prices"))


def flag_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.flag_alerts(first(spark, tables), table(spark, tables, "notified_urls"))


def site_summary_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return G.site_summary(routed(spark, tables, as_of))


def marker_layers_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = routed(spark, tables, as_of)
    return G.marker_layers(r, G.site_summary(r))


def site_cards_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = first(spark, tables)
    r = G.route_postings(f, resolved_places(spark, tables, f), table(spark, tables, "notified_urls"), as_of,
                         carry=G.CARD_FIELDS)
    return G.site_cards(r)


def cluster_markers_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return G.cluster_markers(marker_layers_job(spark, tables, as_of))


def run_metrics_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return G.run_metrics(routed(spark, tables, as_of))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Quarantine rows for stored pages whose fetch failed (NULL html)."""
    return pages.where(F.col("html").isNull()).select(
        F.lit("failed_page").alias("reason"), F.col("url").alias("key"), "run_id",
        F.col("page_id").cast("string").alias("detail"),
    )


def quarantine_rejects_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failed pages, repeated stored rows and postings that cannot be placed on the map."""
    typed = history(spark, tables)
    f = first_postings(typed)
    unplaced = G.unplaced_rejects(G.route_postings(f, resolved_places(spark, tables, f),
                                                   table(spark, tables, "notified_urls"), as_of), f)
    return failed_pages(table(spark, tables, "crawl_pages")).unionByName(duplicate_rejects(typed)).unionByName(unplaced)


def write_rejects(rejects: DataFrame, root: str, label: str) -> str:
    """Write rejects partitioned by reason as a new snapshot folder."""
    return snapshots.write_snapshot(rejects, root, "rejects", label, partition_by=["reason"])


def quarantine_rejects_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                           state: str | None = None) -> DataFrame:
    """Write the rejects partitioned by reason and return them."""
    found = quarantine_rejects_job(spark, tables, as_of)
    path = write_rejects(found, run_dir(spark, state), as_of)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


def load_postings_run(spark: SparkSession, tables: str, label: str = DEFAULT_AS_OF,
                      state: str | None = None) -> DataFrame:
    """The typed postings, with those that have no URL written to the rejects (reason ``no_url``)."""
    typed = history(spark, tables)
    write_rejects(rows_without_url(typed), run_dir(spark, state), label)
    return typed


def export_postings(first_rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Cleaned first postings with nullable cache coordinates, in export column order."""
    return G.attach_coordinates(first_rows, cache).select(*POSTING_TEXT_COLUMNS, "lat", "lon")


def export_postings_json_job(spark: SparkSession, tables: str) -> DataFrame:
    return export_postings(first(spark, tables), table(spark, tables, "geocode_cache"))


def export_postings_json_run(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Write the export as JSON lines with null fields kept, and return it."""
    out = export_postings_json_job(spark, tables)
    path = snapshots.write_snapshot(out, run_dir(spark, state), "postings_json", "export", fmt="json")
    return spark.read.schema(out.schema).json(path)


def duplicate_rejects(typed: DataFrame) -> DataFrame:
    """Quarantine rows for located postings whose URL was stored before."""
    return repeated_rows(typed).select(
        F.lit("duplicate").alias("reason"), F.col("url").alias("key"), F.lit(None).cast("bigint").alias("run_id"),
        F.col("seq").cast("string").alias("detail"))


def publish_map(typed: DataFrame, cache: DataFrame, gazetteer: DataFrame, previous: DataFrame, pages: DataFrame,
                root: str, as_of: str, tag: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Route the postings and write every map table under ``root``; returns the routed rows and the markers.

    Places are resolved and postings routed once each; all other tables are derived from the two
    written ones.  ``pages`` are the stored pages, of which failed ones go to the rejects.  With
    ``tag`` a table that an earlier try completed is kept as it is.
    """
    spark = typed.sparkSession

    def written(df: DataFrame, name: str, **how) -> DataFrame:
        return spark.read.schema(df.schema).parquet(snapshots.write_snapshot(df, root, name, as_of, tag, **how))

    f = first_postings(typed)
    resolved = written(G.geocode_places(G.distinct_places(f), cache, gazetteer), "map/places")
    r = written(G.route_postings(f, resolved, previous, as_of, carry=G.CARD_FIELDS), "map/routed")
    sites = written(G.site_summary(r), "map/site_summary")
    markers = written(G.marker_layers(r, sites), "map/marker_layers")
    written(G.site_cards(r), "map/site_cards")
    rejects = G.unplaced_rejects(r).unionByName(duplicate_rejects(typed)).unionByName(rows_without_url(typed))
    written(rejects.unionByName(failed_pages(pages)), "rejects", partition_by=["reason"])
    written(G.extend_geocode_cache(cache, resolved, as_of), "geocode_cache")
    return r.drop(*G.CARD_FIELDS), markers


def publish_map_run(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                    state: str | None = None) -> DataFrame:
    """The whole map run, writing every table it publishes; returns the routed postings.

    Columns are validated before any row is read (a missing column raises).  New postings are those
    that the last map run under ``state`` did not store; the alert run keeps a URL set of its own,
    so neither hides postings from the other.
    """
    root = run_dir(spark, state)
    typed = load_posting_history(stored_postings(spark, tables))
    r, _ = publish_map(typed, current_geocodes(spark, tables, root), table(spark, tables, "gazetteer_places"),
                       previous_urls(spark, tables, root, "map_urls"), table(spark, tables, "crawl_pages"), root, as_of)
    snapshots.write_snapshot(H.snapshot_urls(typed, as_of), root, "map_urls", as_of)
    return r
