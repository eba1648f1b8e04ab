"""Nearest places on a globe, and chains of advertisements, against brute force."""

import datetime as dt
import math
import random

import pytest

from jobtrail.operators.nearby import jobs_near
from jobtrail.operators.reconcile import reconcile_history
from jobtrail.operators.roles import readvertised_roles


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("n_jobs", [0, 1, 60])
def test_near_jobs_everywhere_on_the_globe(spark, n_jobs):
    random.seed(n_jobs)
    # places made up for the test: across the date line, at the poles, far from anything
    towns = [("LINE", -17.0, 179.9), ("POLE", -89.9, 10.0), ("NORTH", 90.0, 0.0), ("FAR", 0.0, -30.0), ("SAME", -33.0, 149.0)]
    spots = [(-17.1, -179.9), (-89.9, -170.0), (-33.0, 149.0), (-33.0, 149.0), (-33.3, 149.1)]
    spots += [(random.uniform(-40, -30), random.uniform(140, 155)) for _ in range(60)]
    jobs = [(*spot, i % 3 == 0) for i, spot in enumerate(spots[:n_jobs])]
    got = {r.suburb: r for r in jobs_near(
        spark.createDataFrame([(s, None, a, b) for s, a, b in towns], "suburb string, median_price bigint, lat double, lon double"),
        spark.createDataFrame(jobs, "lat double, lon double, has_incentives boolean"), 60.0).collect()}
    for suburb, *at in towns:
        far = [(km(at, job[:2]), job[2]) for job in jobs]
        assert (got[suburb].n_jobs, got[suburb].n_incentives) == (sum(d <= 60 for d, _ in far), sum(d <= 60 and i for d, i in far))
        assert got[suburb].nearest_km == (pytest.approx(min(far)[0], abs=1e-6) if far else None)


def test_chains_of_advertisements(spark):
    random.seed(2)
    day = dt.datetime(2024, 1, 1)
    # postings made up for the test: one long chain, and roles with many ties
    posts = [(f"u{i:03}", "Nurse  Manager" if i % 2 else " nurse manager", "Dubbo", 3 * i, 3 * i + i % 3) for i in range(80)]
    for i in range(150):
        opened = random.randrange(200)
        posts.append((f"v{i:03}", random.choice(["A", "b"]), random.choice(["Orange", "ORANGE ", "Moree", None]), opened,
                      opened + random.randrange(12)))
    seen = [(u, n, day + dt.timedelta(days=d), t, p) for u, t, p, a, b in posts for n, d in enumerate((a, b))]
    got = readvertised_roles(spark.createDataFrame(
        seen, "url string, sighting_id bigint, seen_at timestamp, title string, location string"), days=10).collect()
    role = lambda r: (" ".join(r[1].lower().split()), r[2] and r[2].lower().strip())
    before, rounds = {}, {}
    for r in sorted(posts, key=lambda r: r[3]):
        earlier = [(-o[4], o[0]) for o in posts if r[2] and role(o) == role(r) and 1 <= r[3] - o[4] <= 10]
        if earlier:
            closed, before[r[0]] = min(earlier)
            before[r[0]] = (before[r[0]], r[3] + closed)
        rounds[r[0]] = rounds[before[r[0]][0]] + 1 if r[0] in before else 1
    assert {r.url: (r.previous_url, r.gap_days, r.round) for r in got} == {u: (*p, rounds[u]) for u, p in before.items()}
    assert max(r.round for r in got) >= 50


def test_each_disagreement_is_listed(spark):
    d = lambda n: dt.date(2025, 6, n)
    stored = [(1, "a", d(1), d(9)), (2, "a", d(3), d(4)), (3, "b", None, None), (4, "c", d(1), d(5)), (5, None, d(1), d(1))]
    seen = [("a", dt.datetime(2025, 6, 2, 23)), ("a", dt.datetime(2025, 6, 3)), ("b", dt.datetime(2025, 6, 7)),
            ("n", dt.datetime(2025, 6, 8)), (None, dt.datetime(2025, 6, 8))]
    got = reconcile_history(spark.createDataFrame(stored, "seq bigint, url string, scraped_date date, last_seen date"),
                            spark.createDataFrame(seen, "url string, seen_at timestamp")).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "last_seen_ahead", d(4), d(3)), ("a", "scraped_late", d(3), d(2)), ("b", "last_seen_behind", None, d(7)),
        ("b", "scraped_late", None, d(7)), ("c", "never_sighted", d(5), None), ("n", "not_stored", None, d(8))]
