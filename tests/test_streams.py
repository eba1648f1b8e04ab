"""Streams equal their batch counterparts, and a second run resumes without repeating."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobtrail.operators import history as H
from jobtrail.operators import sightings as S
from jobtrail.plans import history_jobs
from jobtrail.sources import snapshots
from jobtrail.streaming import jobs as streams


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def thinned_tables(spark, tiny, scratch):
    """A copy of the small tables whose stored history lacks every third URL, so that
    the sightings hold postings new to the store."""
    out = f"{scratch}/tables"
    for name in ("listing_sightings", "crawl_runs", "alert_subscriptions", "notified_urls"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    hist = spark.read.parquet(f"{tiny}/posting_history.parquet")
    hist.where(F.col("seq") % 3 != 0).write.parquet(f"{out}/posting_history.parquet")
    return out


def test_new_postings_stream_equals_batch(spark, tiny, scratch):
    tables = thinned_tables(spark, tiny, scratch)
    got = streams.stream_new_postings(spark, tables, state=scratch)
    want = history_jobs.unseen_listings_job(spark, tables)
    assert want.count() > 0
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)
    again = streams.stream_new_postings(spark, tables, state=scratch)
    assert again.count() == got.count()


def test_upsert_stream_equals_batch_merge(spark, tiny, scratch):
    got = streams.stream_upsert(spark, tiny, state=scratch, as_of="2025-06-15")
    want = history_jobs.upsert_postings_job(spark, tiny, "2025-06-15")
    assert sorted_rows(got) == sorted_rows(want)
    replay = streams.stream_upsert(spark, tiny, state=scratch, as_of="2025-06-15")
    assert sorted_rows(replay) == sorted_rows(want)


def test_daily_listed_stream_equals_batch(spark, tiny, scratch):
    got = streams.stream_daily_listed(spark, tiny, state=scratch)
    want = history_jobs.daily_active_postings_job(spark, tiny).select("day", "n_listed")
    assert sorted_rows(got) == sorted_rows(want)


def test_staleness_sessions_equal_batch_sessions(spark, tiny, scratch):
    days = 5
    got = streams.stream_staleness(spark, tiny, days=days, state=scratch)
    clean = history_jobs.sightings(spark, tiny).withColumn("day", F.to_date("seen_at"))
    per_day = clean.groupBy("url", "day").agg(F.count(F.lit(1)).alias("n")).collect()
    brute = {}
    for r in sorted(per_day, key=lambda r: (r.url, r.day)):
        sess = brute.setdefault(r.url, [])
        if sess and (r.day - sess[-1][1]).days <= days + 1:
            sess[-1] = (sess[-1][0], r.day, sess[-1][2] + r.n)
        else:
            sess.append((r.day, r.day, r.n))
    import datetime as dt

    want = sorted((u, s, e + dt.timedelta(days=days + 1), n) for u, ss in brute.items() for s, e, n in ss)
    assert sorted_rows(got) == want


def test_alert_stream_delivers_each_match_once(spark, tiny, scratch):
    tables = thinned_tables(spark, tiny, scratch)
    got = streams.stream_alerts(spark, tables, state=scratch)
    assert got.count() > 0
    assert got.count() == got.select("subscriber_id", "url").distinct().count()
    again = streams.stream_alerts(spark, tables, state=scratch)
    assert again.count() == got.count()


def test_clean_sightings_rules(spark):
    # sightings made up for the test: junk titles, relative links, copies and a late re-delivery
    rows = [
        (1, 1, "2025-06-01 07:00:00", 1, 1, "job_1", "/jobs/1", "Nurse", "Dubbo"),
        (1, 1, "2025-06-01 07:00:00", 1, 1, "job_1", "/jobs/1", "Nurse", "Dubbo"),
        (2, 1, "2025-06-01 07:00:00", 1, 2, "job_2", "https://x.example/jobs/2", " filter results ", "Dubbo"),
        (3, 1, "2025-06-01 07:00:00", 1, 3, "job_3", "  ", "Nurse", None),
        (4, 2, "2025-05-25 07:00:00", 1, 1, "job_1", "/jobs/1", "Nurse", "Dubbo"),
        (5, 2, "2025-06-02 07:00:00", 1, 2, None, None, "Nurse", None),
    ]
    df = spark.createDataFrame(rows, "sighting_id long, run_id long, seen_at string, page_no int, pos int, "
                                     "listing_id string, url string, title string, location string") \
        .withColumn("seen_at", F.to_timestamp("seen_at"))
    out = {r.sighting_id: r.url for r in S.clean_sightings(df).collect()}
    assert out == {1: "https://jobs.board.example/jobs/1", 4: "https://jobs.board.example/jobs/1"}
    life = S.posting_lifecycle(S.clean_sightings(df), "2025-06-15").first()
    assert (life.n_runs, life.n_sightings, life.state) == (2, 2, "quiet")
    none = df.select("url").limit(0)
    assert H.known_urls(none, S.clean_sightings(df).select("url"), none).count() == 1


def test_new_postings_state_survives_restart_and_late_rows(spark, tiny, scratch):
    # sightings made up for the test, delivered as two files with a restart in between
    schema = ("sighting_id long, run_id long, seen_at string, page_no int, pos int, "
              "listing_id string, url string, title string, location string")
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{tiny}/posting_history.parquet").write.parquet(f"{tables}/posting_history.parquet")
    stored = spark.read.parquet(f"{tiny}/posting_history.parquet").where(F.col("url").isNotNull()).first().url
    first = [
        (1, 1, "2025-06-02 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Dubbo"),
        (2, 1, "2025-06-01 07:00:00", 1, 2, "a", "/new/a", "Nurse", "Orange"),
        (3, 1, "2025-06-01 07:00:00", 1, 3, "s", stored, "Nurse", "Parkes"),
    ]
    second = [
        (4, 2, "2025-05-20 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Bourke"),
        (2, 1, "2025-06-01 07:00:00", 1, 2, "a", "/new/a", "Nurse", "Orange"),
        (5, 2, "2025-06-03 07:00:00", 1, 2, "b", "/new/b", "Midwife", "Moree"),
    ]

    def deliver(rows, part):
        spark.createDataFrame(rows, schema).withColumn("seen_at", F.to_timestamp("seen_at")) \
            .coalesce(1).write.parquet(f"{tables}/listing_sightings.parquet/part={part}")

    deliver(first, 1)
    got = streams.stream_new_postings(spark, tables, state=scratch).select("url", "sighting_id", "location")
    assert sorted_rows(got) == [("https://jobs.board.example/new/a", 2, "Orange")]
    deliver(second, 2)
    got = streams.stream_new_postings(spark, tables, state=scratch).select("url", "sighting_id", "location")
    assert sorted_rows(got) == [("https://jobs.board.example/new/a", 2, "Orange"),
                                ("https://jobs.board.example/new/b", 5, "Moree")]


SIGHTING = ("sighting_id long, run_id long, seen_at string, page_no int, pos int, "
            "listing_id string, url string, title string, location string")

# sightings made up for the test: three deliveries with new postings, copies and late rows
DELIVERIES = [
    [(1, 1, "2025-06-01 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Dubbo"),
     (2, 1, "2025-06-01 07:00:00", 1, 2, "b", "/new/b", "Nurse", "Orange")],
    [(3, 2, "2025-06-05 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Dubbo"),
     (1, 1, "2025-06-01 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Dubbo"),
     (4, 9, "2025-06-07 07:00:00", 1, 1, "d", "/new/d", "Nurse", "Dubbo")],
    [(5, 3, "2025-06-20 07:00:00", 1, 1, "c", "/new/c", "Midwife", "Moree"),
     (6, 3, "2025-06-12 07:00:00", 1, 2, "b", "/new/b", "Nurse", "Orange"),
     (3, 2, "2025-06-05 07:00:00", 1, 1, "a", "/new/a", "Nurse", "Dubbo")],
]
STREAMS = {
    "alerts": (streams.stream_alerts, ["subscriber_id", "url"]),
    "upsert": (streams.stream_upsert, ["url", "seq", "scraped_date", "last_seen"]),
    "daily": (streams.stream_daily_listed, ["day", "n_listed"]),
    "staleness": (lambda *a, **k: streams.stream_staleness(*a, days=3, **k), ["url", "session_start", "session_end",
                                                                              "n_sightings"]),
    "new": (streams.stream_new_postings, ["url", "sighting_id"]),
}


def deliveries(spark, root, run):
    """Result of ``run`` after each delivery into a fresh folder of tables."""
    tables = f"{root}/tables"
    spark.createDataFrame([(0, "Nurse", "Dubbo", None, None, "https://x.example/1", "2025-05-01", "2025-05-01")],
                          "seq long, title string, location string, incentives string, due_text string, url string, "
                          "scraped_date string, last_seen string").write.parquet(f"{tables}/posting_history.parquet")
    spark.createDataFrame([(1, "2025-06-01"), (2, "2025-06-05"), (3, "2025-06-20"), (9, None)],
                          "run_id long, finished_at string").write.parquet(f"{tables}/crawl_runs.parquet")
    spark.createDataFrame([(1, "dubbo, orange", False), (2, None, None), (3, "moree", True)],
                          "subscriber_id long, locations string, incentives_only boolean") \
        .write.parquet(f"{tables}/alert_subscriptions.parquet")
    for part, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SIGHTING).withColumn("seen_at", F.to_timestamp("seen_at")) \
            .coalesce(1).write.parquet(f"{tables}/listing_sightings.parquet/part={part}")
        run(tables)


@pytest.mark.parametrize("name", STREAMS)
def test_stopped_streams_end_as_uninterrupted_ones(spark, scratch, monkeypatch, name):
    stream, columns = STREAMS[name]
    results = {}

    def plain(tables):
        results["plain"] = sorted_rows(stream(spark, tables, state=f"{scratch}/plain/state").select(columns))

    deliveries(spark, f"{scratch}/plain", plain)
    write = snapshots.write_snapshot
    stops = set()

    def stopping(df, root, name, label, tag=None, **options):
        """Leave a half-written folder twice before each write, then let it pass."""
        for attempt in (1, 2):
            if (name, tag, attempt) not in stops:
                stops.add((name, tag, attempt))
                if attempt == 1:
                    os.makedirs(f"{root}/{name}/tag={tag}/_temporary")
                raise RuntimeError("stopped for the test")
        return write(df, root, name, label, tag=tag, **options)

    def stopped(tables):
        for _ in range(20):
            try:
                out = stream(spark, tables, state=f"{scratch}/stopped/state")
                results["stopped"] = sorted_rows(out.select(columns))
                return
            except StreamingQueryException:
                pass
        raise AssertionError("the stream never got past its stops")

    monkeypatch.setattr(snapshots, "write_snapshot", stopping)
    deliveries(spark, f"{scratch}/stopped", stopped)
    assert results["stopped"] == results["plain"] and results["plain"]
    if name == "daily":
        assert [n for _, n in results["plain"]] == [2, 1, 1, 1, 1]
    if name == "staleness":
        assert sum(r[3] for r in results["plain"]) == 6
    if name == "upsert":
        assert {r[0][-1]: str(r[2]) for r in results["plain"]} == {
            "1": "2025-05-01", "a": "2025-06-01", "b": "2025-06-01", "c": "2025-06-20"}
        assert {r[0][-1]: str(r[3]) for r in results["plain"]}["a"] == "2025-06-20"
