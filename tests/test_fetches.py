"""Which detail pages to fetch next, and the map after a lost place was found again."""

import datetime as dt
import os

from conftest import rows
from jobtrail.operators.fetches import plan_detail_fetches
from jobtrail.plans.common import table
from jobtrail.plans.extract_jobs import extract_listings_job, plan_detail_fetches_job
from jobtrail.plans.history_jobs import all_sightings
from jobtrail.plans.map_jobs import publish_map_run, recover_unplaced_run


def test_pages_to_fetch(spark):
    day = lambda n: dt.date(2025, 6, n)
    # postings made up for the test, each named for what is known of it
    listed = [("new", day(1)), ("new", day(3)), ("new failed", day(2)), ("new fetched", day(2)), ("dated", day(2)),
              ("undated listed", day(2)), (None, day(2))]
    latest = [("dated", "5 July 2025"), ("undated listed", None), ("undated", None), ("undated fetched", None), (None, None)]
    details = [("new failed", None), ("new failed", None), ("new fetched", None), ("new fetched", ""), ("undated fetched", "<p>"),
               ("only a page", None)]
    got = plan_detail_fetches(spark.createDataFrame(listed, "url string, listed_on date"),
                              spark.createDataFrame(latest, "url string, due_text string"),
                              spark.createDataFrame(details, "url string, html string"))
    assert sorted(rows(got)) == [("new", "new", day(3), 0), ("new failed", "new", day(2), 2),
                                 ("undated", "no_due_date", None, 0), ("undated listed", "no_due_date", day(2), 0)]


def test_plan_covers_what_the_board_lists(spark, data_root):
    tables = os.path.join(data_root, "odd")
    usable = {u for (u,) in rows(table(spark, tables, "crawl_pages").where("kind = 'detail' and html is not null"), "url")}
    stored = {u for (u,) in rows(table(spark, tables, "posting_history"), "url")}
    seen = {u for (u,) in rows(all_sightings(spark, tables), "url") + rows(extract_listings_job(spark, tables), "url")}
    got = plan_detail_fetches_job(spark, tables).collect()
    assert {r.url for r in got if r.reason == "new"} == {u for u in seen - stored - usable if u}
    assert len({r.url for r in got}) == len(got) and all(r.last_listed for r in got if r.reason == "new")


def test_found_places_are_on_the_next_map(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    found = recover_unplaced_run(spark, tables, state=scratch).where("lat is not null")
    places = {r.place: (r.lat, r.lon) for r in found.collect()}
    assert places
    mapped = publish_map_run(spark, tables, state=scratch).where("place is not null")
    assert {r.place: (r.lat, r.lon) for r in mapped.collect() if r.place in places} == places
