"""The history survives pruning with missing pages, and carries on from merge to merge."""

import datetime as dt

from pyspark.sql import functions as F

from jobtrail.functions.html_pages import result_page_fields
from jobtrail.operators import extract as X
from jobtrail.operators import history as H
from jobtrail.plans import extract_jobs, history_jobs


def test_pruning_without_stored_pages_removes_nothing(spark, tiny):
    before = {r.url for r in extract_jobs.ingest_run_job(spark, tiny).select("url").collect()}
    assert {r.url for r in extract_jobs.ingest_run_job(spark, tiny, run_id=999, prune=True).collect()} <= before
    assert extract_jobs.ingest_run_job(spark, tiny, run_id=999, prune=True).count() > 0
    merged = history_jobs.upsert_postings_job(spark, tiny)
    assert history_jobs.upsert_postings_job(spark, tiny, prune=True).count() == merged.count()


def test_coverage_must_name_every_run(spark):
    coverage = spark.createDataFrame([(1, True), (1, True), (2, True), (2, False)], "run_id bigint, run_complete boolean")

    def runs(*ids):
        return spark.createDataFrame([(i,) for i in ids], "run_id bigint")

    assert H.all_pages_stored(coverage, runs(1, 1))
    assert not H.all_pages_stored(coverage, runs(1, 2))
    assert not H.all_pages_stored(coverage, runs(1, 3))
    assert not H.all_pages_stored(coverage, runs())
    assert not H.all_pages_stored(coverage.limit(0), runs(1))


def test_second_merge_keeps_what_the_first_one_added(spark, tiny, scratch):
    # thin the stored history (for the test only), so that sightings bring new postings
    for name in ("listing_sightings", "crawl_runs", "crawl_pages"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    stored = spark.read.parquet(f"{tiny}/posting_history.parquet")
    stored.where(F.col("seq") % 2 == 0).write.parquet(f"{scratch}/posting_history.parquet")
    first = history_jobs.upsert_postings_run(spark, scratch, "2025-06-15", state=f"{scratch}/state")
    second = history_jobs.upsert_postings_run(spark, scratch, "2025-06-16", state=f"{scratch}/state")
    day = dt.date(2025, 6, 15)
    added = {r.url for r in first.where(F.col("scraped_date") == day).collect()}
    assert added and added == {r.url for r in second.where(F.col("scraped_date") == day).collect()}
    assert first.count() == second.count()


def test_page_totals_end_at_the_int_range(spark):
    html = '<div class="pagination"><a data-page="99999999999">x</a><a data-page="7">7</a><a data-page="-9"></a></div>'
    assert result_page_fields(html, "job_list_row")["data_pages"] == [2**31 - 1, 7]
    rows = spark.createDataFrame([("99999999999", None), ("12.7", None), ("n/a", None), (None, [7]), ("2000000.0", None),
                                  ("9" * 400, None), ("-3.9", None)], "t string, p array<int>")
    assert [r[0] for r in rows.select(X.declared_total(F.col("t"), F.col("p"))).collect()] == [
        2**31 - 1, 12, 1, 7, 2_000_000, 2**31 - 1, -3]


def test_coverage_of_a_run_that_declares_very_many_pages(spark):
    page = {"page_id": 1, "run_id": 1, "page_no": 2, "parse_failed": False, "pager_text": "25001.0", "data_pages": [],
            "listings": [{"pos": 1, "listing_id": "a", "title": "Nurse", "href": "/1", "location": None}]}
    runs = spark.createDataFrame([(1, 3)], "run_id bigint, declared_pages int")
    got = X.crawl_coverage(spark.createDataFrame([page], X.RESULT_PASS_SCHEMA), runs)
    assert got.groupBy("status").count().orderBy("status").collect() == [("missing", 25000), ("ok", 1)]
    assert got.select("page_no").distinct().count() == 25001


def test_failed_refetch_keeps_the_earlier_date(spark, scratch):
    page = "<div class='job_description'>Applications close 5 July 2025.</div>"  # made up for the test
    rows = [(1, 1, "detail", "u", None, dt.datetime(2025, 6, 1), page), (2, 1, "detail", "u", None,
                                                                         dt.datetime(2025, 6, 2), None)]
    spark.createDataFrame(rows, "page_id bigint, run_id bigint, kind string, url string, page_no int, "
                                "fetched_at timestamp, html string").write.parquet(f"{scratch}/crawl_pages.parquet")
    assert "5 july 2025" in extract_jobs.page_details(spark, scratch).first().due_text.lower()


def test_up_to_without_an_amount_is_a_mention(spark):
    text = "relocation incentive up to six weeks accommodation. bonus up to $5,000 a year"
    page = spark.createDataFrame([(text, None, text)], "description string, italic_text string, page_text string")
    got = X.incentive_mentions(page).first().benefit_matches
    assert got[0].endswith("up to") and any(m.endswith("$5,000") for m in got)
