"""Plans that keep a task's memory and the shuffled rows small, and the results of the steps that they changed."""

import datetime as dt
import random
from jobtrail.operators.history import upsert_postings
from jobtrail.operators.sightings import clean_sightings, daily_active_postings, first_sighting, sighted_wordings
from jobtrail.operators.versions import posting_versions

SIGHTINGS = "url string, sighting_id bigint, seen_at timestamp, title string, location string, fed boolean"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_sightings():
    """Sightings made up for the test: few URLs over five weeks, equal times, ids that crawl and feed share, copies."""
    random.seed(5)
    start = dt.datetime(2025, 5, 1)
    seen = {(random.choice("abc"), n % 150, start + dt.timedelta(hours=9 * random.randrange(90)),
             random.choice(["Nurse", "Nurse", "Nurse - incentives offered"]), random.choice(["Dubbo", "Dubbo", None]), n >= 150)
            for n in range(300)}
    return sorted(seen, key=str), sorted(seen, key=str)[::7]


def test_copies_are_dropped_after_the_shuffle(spark):
    raw = spark.createDataFrame([(1, 1, None, 1, 1, "a", "/a", "Nurse", "Dubbo")] * 3, "sighting_id bigint, run_id bigint, "
                                "seen_at timestamp, page_no int, pos int, listing_id string, url string, title string, location string")
    clean = clean_sightings(raw)
    steps = plan(clean)
    assert clean.count() == 1
    assert steps.rindex("Aggregate") < steps.index("Exchange")  # the plan's top comes first


def test_first_sightings_without_sorting_the_input(spark):
    seen, copies = made_up_sightings()
    seen = [r for r in seen if not r[5]] + [("d", 7, None, "Nurse", None, False), ("d", 1, dt.datetime(1, 1, 2), "Aide", "Moree", False)]
    wordings = sighted_wordings(spark.createDataFrame(seen + copies[:0], SIGHTINGS).drop("fed"))
    assert "SortAggregate" not in plan(wordings)
    first = {}
    for r in sorted(seen, key=lambda r: (r[2] or dt.datetime.min, r[1])):
        first.setdefault(r[0], (r[1], r[2], r[3], r[4]))
    got = first_sighting(wordings).select("url", "sighting_id", "seen_at", "title", "location").collect()
    assert {r.url: tuple(r)[1:] for r in got} == first


def test_days_are_counted_without_a_table_of_ids(spark):
    seen, copies = made_up_sightings()
    seen, copies = [r for r in seen if not r[5]], [r for r in copies if not r[5]]
    days = daily_active_postings(spark.createDataFrame(seen + copies, SIGHTINGS))
    assert not [line for line in plan(days).splitlines() if "Aggregate(keys=[" in line and "sighting_id" in line.split("functions")[0]]
    opened = {u: min(r[2].date() for r in seen if r[0] == u) for u in "abc"}
    assert sorted(map(tuple, days.collect())) == [
        (day, len({r[0] for r in seen if r[2].date() == day}), sum(d == day for d in opened.values()),
         len({r[1] for r in seen if r[2].date() == day})) for day in sorted({r[2].date() for r in seen})]


def test_versions_shuffle_their_sightings_once(spark):
    seen, copies = made_up_sightings()
    versions = posting_versions(spark.createDataFrame(seen + copies, SIGHTINGS))
    want = []
    for url in "abc":
        runs = []
        for r in sorted((r for r in seen if r[0] == url), key=lambda r: (r[2], r[1], r[5])):
            if not runs or runs[-1][:2] != [r[3], r[4]]:
                runs.append([r[3], r[4], r[2], 0])
            runs[-1][3] += 1
        for n, (title, location, at, count) in enumerate(runs):
            added = n > 0 and "incentives" in title and "incentives" not in runs[n - 1][0]
            want.append((url, n + 1, title, location, at, runs[n + 1][2] if n + 1 < len(runs) else None, count, added))
    assert sorted(map(tuple, versions.collect()), key=lambda r: r[:2]) == want
    steps = plan(versions).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in steps


def test_a_merge_shuffles_no_single_sighting(spark):
    seen, _ = made_up_sightings()
    stored = spark.createDataFrame([(4, "Nurse", "Dubbo", None, None, "a", None, None)], "seq bigint, title string, "
                                   "location string, incentives string, due_text string, url string, scraped_date date, last_seen date")
    merged = upsert_postings(stored, spark.createDataFrame(seen, SIGHTINGS), "2025-06-15")
    firsts = sorted((min((r[2], r[1]) for r in seen if r[0] == url), url) for url in "bc")
    assert sorted((r.seq, r.url) for r in merged.collect()) == [(4, "a"), *((5 + n, url) for n, (_, url) in enumerate(firsts))]
    assert "LeftAnti" not in plan(merged)  # Spark moves such a join below the aggregate, to the single sightings
