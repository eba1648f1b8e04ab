"""The bucketed history: a merge writes the buckets it changes and no others."""

import datetime as dt

import pytest

from jobtrail.operators.history import upsert_postings
from jobtrail.sources import snapshots
from jobtrail.sources.buckets import bucketed, read_manifest

SCHEMA = ("seq bigint, title string, location string, incentives string, due_text string, url string, "
          "scraped_date date, last_seen date")
DAY = dt.date(2025, 6, 1)


@pytest.fixture()
def history(spark):
    # postings made up for the test
    rows = [(i, f"t{i}", "Dubbo", None, None, f"https://x.example/{i}", DAY, DAY) for i in range(400)]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_small_merge_leaves_other_buckets_alone(spark, history, scratch):
    first = bucketed(history, scratch, "history", "0", buckets=16)
    assert first.rows().exceptAll(history).count() == 0 and first.rows().count() == 400 and first.last_seq() == 399
    seen = spark.createDataFrame([("https://x.example/7", dt.datetime(2025, 6, 9), 1, "t", "l"), (None, None, 3, "t", "l"),
                                  ("https://x.example/new", dt.datetime(2025, 6, 9), 2, "new", "Orange")],
                                 "url string, seen_at timestamp, sighting_id bigint, title string, location string")
    changed = first.touched(seen)
    assert 1 <= len(changed) <= 2
    merged = upsert_postings(first.rows(changed), seen, "2025-06-09", last_seq=first.last_seq())
    second = first.replace(merged, changed, scratch, "history", "1")
    assert {b for b in range(16) if first.manifest.get(b) != second.manifest.get(b)} == changed
    want = upsert_postings(history, seen, "2025-06-09")
    again = read_manifest(spark, snapshots.tagged_snapshots(spark, scratch, "history")["1"], history.schema)
    assert again == second and again.last_seq() == 400
    assert again.rows().exceptAll(want).count() == 0 == want.exceptAll(again.rows()).count()
    assert first.rows().exceptAll(history).count() == 0  # readers of the earlier manifest see the earlier table


def test_rows_never_seen_are_found_by_the_manifest(spark, history, scratch):
    unseen = history.selectExpr("seq", "title", "location", "incentives", "due_text", "url", "scraped_date",
                                "if(seq = 5, null, last_seen) as last_seen")
    table = bucketed(unseen, scratch, "history", "0", buckets=16)
    (only,) = table.touched(history.select("url").limit(0))
    assert table.rows({only}).where("last_seen is null").count() == 1
    empty = bucketed(history.limit(0), scratch, "none", "0")
    assert empty.rows().count() == 0 == empty.last_seq()
