"""Jobs write their tables, and the next run under the same state folder continues from them."""

from pyspark.sql import functions as F
from jobtrail.plans import map_jobs
from jobtrail.sources import snapshots


def test_map_run_publishes_every_table(spark, sf001, scratch):
    routed = map_jobs.publish_map_run(spark, sf001, state=scratch)
    assert routed.count() == routed.select("url").distinct().count() > 0

    def written(name):
        return spark.read.parquet(snapshots.latest_snapshot(spark, scratch, name))

    for name, job in (("map/site_summary", map_jobs.site_summary_job), ("map/marker_layers", map_jobs.marker_layers_job),
                      ("map/site_cards", map_jobs.site_cards_job)):
        got, want = written(name), job(spark, sf001)
        assert got.count() == want.count() > 0
        assert got.select(want.columns).exceptAll(want).count() == 0
    assert written("geocode_cache").count() > 0 and written("map_urls").count() > 0
    failed = spark.read.parquet(f"{sf001}/crawl_pages.parquet").where("html is null").count()
    assert written("rejects").where("reason = 'failed_page'").count() == failed
    assert map_jobs.publish_map_run(spark, sf001, state=scratch).where("is_new").count() == 0


def test_rejects_are_written_by_reason(spark, tiny, scratch):
    got = map_jobs.quarantine_rejects_run(spark, tiny, state=scratch)
    want = map_jobs.quarantine_rejects_job(spark, tiny)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_export_keeps_null_fields(spark, tiny, scratch):
    out = map_jobs.export_postings_json_run(spark, tiny, state=scratch)
    want = map_jobs.export_postings_json_job(spark, tiny)
    assert out.exceptAll(want).count() == 0 == want.exceptAll(out).count()
    lines = spark.read.text(snapshots.latest_snapshot(spark, scratch, "postings_json"))
    assert lines.where(~F.col("value").contains('"lat":')).count() == 0
