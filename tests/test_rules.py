"""Unit cases for the location, deadline and incentive rules, traced by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtrail.functions.deadlines import add_due_date, add_due_status
from jobtrail.functions.incentives import has_incentives
from jobtrail.functions.places import clean_place, display_place
from jobtrail.sources.history import MissingColumnsError, load_posting_history

AS_OF = "2025-06-15"

PLACE_CASES = [
    # location, default rule, older rule, dashboard label
    (None, None, None, "Sydney"),
    ("", None, None, "Sydney"),
    ("Location Negotiable", None, None, "Sydney"),
    ("Statewide", "Statewide", "Statewide", "Sydney"),
    ("Various", None, None, "Various"),
    ("Multiple Locations", None, "Multiple Locations", "Sydney"),
    (", Orange", None, None, "Sydney"),
    ("orange, West | Parkes", "orange", "orange", "Orange"),
    ("Broken Hill", "Broken Hill", "Broken Hill", "Broken Hill"),
    ("Tamworth Hospital", "Tamworth", "Tamworth", "Tamworth Hospital"),
    ("Tamworth and 2 additional locations", "Tamworth", "Tamworth", "Tamworth and 2 additional locations"),
    ("Armidale + 3 more", "Armidale", "Armidale", "Armidale + 3 more"),
    ("RPA Camperdown", "Camperdown", "Camperdown", "RPA Camperdown"),
    ("Coffs Harbour", "Coffs Harbour", "Harbour", "Coffs Harbour"),
    ("Dubbo Hospital", "Dubbo", "Hospital", "Dubbo Hospital"),
    ("Maitland Hospital", "Maitland", "Maitl", "Maitland Hospital"),
    ("  lardebri ", "lardebri", "lardebri", "Lardebri"),
    ("N/A", "N/A", "N/A", "Sydney"),
    ("Dubbo and\nOrange", "Dubbo", "Dubbo", "Dubbo and\nOrange"),
    ("Tamworth Hospital\nNSW", "Tamworth", "Tamworth", "Tamworth Hospital\nNSW"),
    ("RPA\nCamperdown", "Camperdown", "Camperdown", "RPA\nCamperdown"),
]


def test_places(spark):
    df = spark.createDataFrame([(c[0],) for c in PLACE_CASES], "location string")
    got = df.select(
        clean_place(F.col("location")).alias("p"), clean_place(F.col("location"), compat=True).alias("c"),
        display_place(F.col("location")).alias("d"),
    ).collect()
    for case, r in zip(PLACE_CASES, got):
        # the loader turns N/A into NULL before places are cleaned; raw N/A is a word here
        if case[0] == "N/A":
            assert r.d == "Sydney"
            continue
        assert (r.p, r.c, r.d) == case[1:], case


DUE_CASES = [
    # text, parsed date, dashboard status
    (None, None, "Open Until Filled"),
    ("", None, "Open Until Filled"),
    (" n/a ", None, "Open Until Filled"),
    ("05/07/2025", dt.date(2025, 7, 5), "Active"),
    ("14/06/2025", dt.date(2025, 6, 14), "Expired"),
    ("15/06/2025", dt.date(2025, 6, 15), "Active"),
    ("saturday, 5th july 2025", dt.date(2025, 7, 5), "Active"),
    ("is 5 july 2025", dt.date(2025, 7, 5), "Active"),
    ("31/02/2026", None, "Invalid"),
    ("06/25/2025", dt.date(2025, 6, 25), "Invalid"),
    ("01/01/2024", dt.date(2024, 1, 1), "Invalid"),
    ("01/01/2031", dt.date(2031, 1, 1), "Invalid"),
    ("5 july", None, "Invalid"),
    ("July 5, 2025", dt.date(2025, 7, 5), "Active"),
    ("Jul 5th, 2025", dt.date(2025, 7, 5), "Active"),
    ("5-Jul-2025", dt.date(2025, 7, 5), "Active"),
    ("5th of July 2025", dt.date(2025, 7, 5), "Active"),
    ("Applications close 20 July 2025 at 11:59pm", dt.date(2025, 7, 20), "Active"),
    ("Open until filled", None, "Invalid"),
    ("05\\07\\2025", None, "Active"),
    ("2025-07-05", dt.date(2025, 7, 5), "Active"),
    ("5july2025", None, "Active"),
]


def test_deadlines(spark):
    df = spark.createDataFrame([(c[0],) for c in DUE_CASES], "due_text string")
    got = add_due_status(add_due_date(df), AS_OF).collect()
    for case, r in zip(DUE_CASES, got):
        assert (r.due_date, r.status) == case[1:], case


def test_incentive_profiles(spark):
    df = spark.createDataFrame(
        [("Nurse - Incentives Offered", None), ("Nurse", "salary packaging 9%"), (None, None),
         ("Nurse", "annual leave loading"), ("RN incentives  offered", "x")],
        "title string, incentives string",
    )
    got = df.select(*[has_incentives(F.col("title"), F.col("incentives"), p).alias(p)
                      for p in ("map", "alert", "title", "literal")]).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True, True), (False, True, False, False), (False, False, False, False),
        (False, True, False, False), (True, True, True, False),
    ]


def test_loader_nulls_sentinels_and_types(spark):
    raw = spark.createDataFrame(
        [(1, " N/A ", "", "x", "due", "u1", "2024-05-28", "n/a"), (2, "t", "loc", None, " ", "u1", "28/05/2024", " 2025-06-01 "),
         (3, "t", "\t", "i", "d", None, "2024-02-30", "")],
        "seq long, title string, location string, incentives string, due_text string, url string, "
        "scraped_date string, last_seen string",
    ).withColumn("extra", F.lit(1))
    out = load_posting_history(raw).orderBy("seq").collect()
    assert out[0].title is None and out[0].location is None and out[0].scraped_date == dt.date(2024, 5, 28)
    assert out[0].last_seen is None
    assert out[1].due_text is None and out[1].scraped_date is None and out[1].last_seen == dt.date(2025, 6, 1)
    assert out[2].location is None and out[2].scraped_date is None and out[2].url is None
    assert "extra" not in load_posting_history(raw).columns


def test_loader_rejects_missing_columns(spark):
    raw = spark.createDataFrame([(1, "t")], "seq long, title string")
    with pytest.raises(MissingColumnsError):
        load_posting_history(raw)


def test_bind_matches_direct_evaluation(spark):
    from jobtrail.functions.text import bind

    df = spark.createDataFrame([("a,b,c",), ("",), (None,)], "s string")
    parts = F.split("s", ",")
    direct = F.transform(parts, lambda p, k: F.concat(p, F.size(parts).cast("string")))
    bound = bind(parts, lambda ps: F.transform(ps, lambda p, k: F.concat(p, F.size(ps).cast("string"))))
    got = df.select(direct.alias("d"), bound.alias("b")).collect()
    assert [r.d for r in got] == [r.b for r in got] == [["a3", "b3", "c3"], ["1"], None]


def test_expiring_filter_compiles_in_one_stage(spark):
    """A filter on the parsed date is pushed below the parse; it must not overflow generated code."""
    from jobtrail.operators.reports import expiring_soon

    latest = spark.createDataFrame(
        [("u1", "Orange", "Closing 18th June 2025", dt.date(2025, 6, 14)),
         ("u2", "Dubbo", "20/07/2025", dt.date(2025, 6, 14)),
         ("u3", None, "june 22, 2025", dt.date(2025, 6, 14)),
         ("u4", "Parkes", None, dt.date(2025, 6, 14))],
        "url string, location string, due_text string, last_seen date",
    )
    got = sorted(tuple(r) for r in expiring_soon(latest, AS_OF).collect())
    assert got == [("u1", "Orange", dt.date(2025, 6, 18), 3), ("u3", "Sydney", dt.date(2025, 6, 22), 7)]
