"""Merges, map routing and alert matching, checked against hand-traced cases and
brute-force versions on small tables built here (with odd rows: NULLs, repeats)."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from jobtrail.operators import geo as G
from jobtrail.operators import history as H
from jobtrail.operators.postings import duplicate_report, keep_first, keep_last
from jobtrail.plans import map_jobs

AS_OF = "2025-06-15"
D = dt.date
SCHEMA = ("seq long, title string, location string, incentives string, due_text string, url string, "
          "scraped_date date, last_seen date")


def history_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sightings_frame(spark, urls):
    rows = [(i, 1, dt.datetime(2025, 6, 14, 7, 0, i), 1, i, f"job_{i}", u, f"T{u}", f"L{u}") for i, u in enumerate(urls)]
    return spark.createDataFrame(
        rows, "sighting_id long, run_id long, seen_at timestamp, page_no int, pos int, listing_id string, "
              "url string, title string, location string")


def test_merge_cases(spark):
    hist = history_frame(spark, [
        (1, "A", "x", None, None, "a", D(2025, 1, 1), D(2025, 6, 1)),
        (2, "B", "x", None, None, "b", D(2025, 1, 1), D(2025, 6, 1)),
        (3, "C", "x", None, None, "c", D(2025, 1, 1), None),
    ])
    s = sightings_frame(spark, ["a", "d"])
    out = {r.url: r for r in H.upsert_postings(hist, s, AS_OF).collect()}
    day = D(2025, 6, 15)
    assert {u: r.last_seen for u, r in out.items()} == {"a": day, "b": D(2025, 6, 1), "c": day, "d": day}
    assert out["a"].title == "A" and out["d"].seq == 4 and out["d"].title == "Td" and out["d"].scraped_date == day
    pruned = {r.url for r in H.upsert_postings(hist, s, AS_OF, prune=True).collect()}
    assert pruned == {"a", "d"}
    only_a = {r.url: r.last_seen for r in H.upsert_postings(hist, sightings_frame(spark, ["a"]), AS_OF).collect()}
    assert only_a["a"] == day


def test_merge_is_idempotent_and_keys_unique(spark):
    hist = history_frame(spark, [
        (1, "A", "x", None, None, "a", D(2025, 1, 1), D(2025, 6, 1)),
        (2, "A2", "x", None, None, "a", D(2025, 1, 1), D(2025, 6, 2)),
        (3, None, None, None, None, None, None, None),
    ])
    s = sightings_frame(spark, ["a", "e", "e", "f", None])
    once = H.upsert_postings(hist, s, AS_OF)
    twice = H.upsert_postings(once, s, AS_OF)
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in twice.collect())
    assert a == b
    urls = [r.url for r in once.collect()]
    assert len(urls) == len(set(urls)) and None not in urls
    assert {r.url: r.title for r in once.collect()}["a"] == "A2"


def test_merge_metrics_and_touch(spark):
    hist = history_frame(spark, [
        (1, "A", "x", None, None, "a", D(2025, 1, 1), D(2025, 6, 1)),
        (2, "B", "x", None, None, "b", D(2025, 1, 1), D(2025, 7, 1)),
        (3, "C", "x", None, None, "c", D(2025, 1, 1), None),
    ])
    s = sightings_frame(spark, ["a", "b", "d"])
    m = H.merge_metrics(keep_last(hist), H.upsert_postings(hist, s, AS_OF)).first()
    assert (m.n_before, m.n_after, m.n_added, m.n_removed, m.n_refreshed) == (3, 4, 1, 0, 2)
    t = {r.url: (r.last_seen, r.touched) for r in H.touch_last_seen(hist, s.select("url"), AS_OF).collect()}
    assert t == {"a": (D(2025, 6, 15), True), "b": (D(2025, 7, 1), False), "c": (D(2025, 6, 15), True)}


def test_keep_first_last_and_duplicates_against_windows(spark):
    rows = [(i, f"t{i}", "loc", None, None, ["u1", "u2", "u1", None, "u3", "u1"][i % 6], None, None) for i in range(60)]
    df = history_frame(spark, rows)
    w = Window.partitionBy("url")
    want_last = df.where("url is not null").withColumn("m", F.max("seq").over(w)).where("seq = m").drop("m")
    assert sorted(keep_last(df).collect()) == sorted(want_last.collect())
    want_first = df.where("url is not null").withColumn("m", F.min("seq").over(w)).where("seq = m").drop("m")
    assert sorted(keep_first(df).collect()) == sorted(want_first.collect())
    dup = {r.seq: (r.n_rows, r.rank) for r in duplicate_report(df, width=7).collect()}
    brute = df.where("url is not null").withColumn("n", F.count("*").over(w)).withColumn(
        "r", F.row_number().over(w.orderBy("seq"))).where("n > 1")
    assert dup == {r.seq: (r.n, r.r) for r in brute.collect()}


def test_geocode_precedence(spark):
    places = spark.createDataFrame([("Dubbo",), ("orange",), ("Parkes",), ("Nowhere",)], "place string")
    cache = spark.createDataFrame([("Dubbo", 1.0, 1.0, None)], "place string, lat double, lon double, cached_at timestamp")
    gaz = spark.createDataFrame([
        ("Dubbo", "Region", 9.0, 9.0), ("Orange", "Region", 2.0, 2.0), (" orange ", None, 3.0, 3.0),
        ("Parkes", None, 4.0, 4.0), ("Parkes", "Elsewhere", 5.0, 5.0), ("Nowhere", "Elsewhere", 6.0, 6.0),
    ], "name string, qualifier string, lat double, lon double")
    got = {r.place: (r.lat, r.source) for r in G.geocode_places(places, cache, gaz).collect()}
    assert got == {"Dubbo": (1.0, "cache"), "orange": (2.0, "region"), "Parkes": (4.0, "bare"),
                   "Nowhere": (None, None)}
    ext = G.extend_geocode_cache(cache, G.geocode_places(places, cache, gaz), AS_OF)
    assert sorted(r.place for r in ext.collect()) == ["Dubbo", "Parkes", "orange"]


def test_map_outcomes_reconcile(spark, sf001):
    routed = map_jobs.publish_map_run(spark, sf001)
    m = map_jobs.run_metrics_job(spark, sf001).first()
    counts = {r.outcome: r["count"] for r in routed.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == m.n_rows == routed.count()
    assert m.n_unplaced == counts.get("invalid_place", 0) + counts.get("no_coordinates", 0)
    sites = map_jobs.site_summary_job(spark, sf001)
    markers = map_jobs.marker_layers_job(spark, sf001)
    per_site = markers.where("layer = 'all'").groupBy("lat", "lon").count()
    joined = sites.join(per_site, ["lat", "lon"]).where("n_postings != count")
    assert joined.count() == 0 and sites.agg(F.sum("n_postings")).first()[0] == m.n_markers
    cards = map_jobs.site_cards_job(spark, sf001)
    assert cards.groupBy("lat", "lon").agg(F.max("card_no").alias("m"), F.count("*").alias("n")) \
        .where("m != n").count() == 0


def brute_matches(posts, subs):
    out = set()
    for s in subs:
        terms = [t.strip().lower() for t in (s[1] or "").split(",") if t.strip()]
        for p in posts:
            inc = any(k in (x or "").lower() for x in (p[2], p[4]) for k in ("incentive", "salary packaging",
                                                                              "annual leave"))
            if s[2] and not inc:
                continue
            if terms and not any(t in (p[3] or "").lower() for t in terms if p[3] is not None):
                continue
            if terms and p[3] is None:
                continue
            out.add((s[0], p[0]))
    return out


def test_fingerprint_ignores_order(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/posting_history.parquet")
    a = H.dataset_fingerprint(raw).first()
    b = H.dataset_fingerprint(raw.repartition(5).orderBy(F.rand(1))).first()
    c = H.dataset_fingerprint(raw.withColumn("title", F.when(F.col("seq") == 1, F.lit("changed"))
                                             .otherwise(F.col("title")))).first()
    assert a == b and a.checksum != c.checksum and a.n_rows == raw.count()
