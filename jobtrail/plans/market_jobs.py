"""Jobs that look at the board over time and place: where jobs are near affordable towns, which roles
stay hard to fill, and where the stored history and the board disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail import DEFAULT_AS_OF
from jobtrail.operators.nearby import jobs_near
from jobtrail.operators.reconcile import reconcile_history
from jobtrail.operators.reports import incentive_offers, vacancy_trends
from jobtrail.operators.roles import readvertised_roles
from jobtrail.operators.versions import posting_versions
from jobtrail.plans import statements as St
from jobtrail.plans.common import history, latest, table
from jobtrail.plans.history_jobs import all_sightings, sightings
from jobtrail.plans.map_jobs import routed


def jobs_near_localities(spark: SparkSession, tables: str, km: float = 50.0, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mapped jobs within reach of each priced locality, and how far the nearest one is."""
    jobs = routed(spark, tables, as_of).where("outcome = 'mapped'")
    return jobs_near(table(spark, tables, "locality_prices"), jobs, km)


def readvertised_roles_job(spark: SparkSession, tables: str, days: int = 90) -> DataFrame:
    return readvertised_roles(sightings(spark, tables, dedup=False), days)


def reconcile_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return reconcile_history(history(spark, tables), all_sightings(spark, tables))


def posting_versions_job(spark: SparkSession, tables: str) -> DataFrame:
    return posting_versions(all_sightings(spark, tables))


def vacancy_trends_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return vacancy_trends(all_sightings(spark, tables), as_of)


def incentive_offers_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return incentive_offers(latest(spark, tables), as_of)


_KM = ("2 * 6371 * asin(sqrt(least(1, pow(sin(radians(j.lat - l.lat) / 2), 2) + cos(radians(l.lat)) * cos(radians(j.lat))"
       " * pow(sin(radians(j.lon - l.lon) / 2), 2))))")

JOBS_NEAR_LOCALITIES_SQL = f"""WITH m AS ({St.PUBLISH_MAP_SQL}), j AS (SELECT * FROM m WHERE outcome = 'mapped')
SELECT l.suburb, any_value(l.median_price) AS median_price, count(CASE WHEN {_KM} <= 50 THEN 1 END) AS n_jobs,
  count(CASE WHEN {_KM} <= 50 AND j.has_incentives THEN 1 END) AS n_incentives, min({_KM}) AS nearest_km
FROM locality_prices l LEFT JOIN j ON true GROUP BY l.suburb"""

READVERTISED_ROLES_SQL = f"""WITH RECURSIVE {St.CLEAN},
firstp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seen_at, sighting_id) AS rn FROM clean)
           WHERE rn = 1),
{St.PLACES},
spans AS (SELECT url, CAST(min(seen_at) AS DATE) AS opened, CAST(max(seen_at) AS DATE) AS closed FROM clean GROUP BY url),
posts AS (SELECT url, opened, closed, regexp_replace(lower(trim(title, {St._WS})), '\\s+', ' ', 'g') AS title,
          regexp_replace(lower(trim(place, {St._WS})), '\\s+', ' ', 'g') AS place
          FROM placed JOIN spans USING (url) WHERE place IS NOT NULL),
linked AS (SELECT a.url, a.opened, b.url AS previous_url, date_diff('day', b.closed, a.opened) AS gap_days,
           row_number() OVER (PARTITION BY a.url ORDER BY b.closed DESC, b.url) AS rn
           FROM posts a JOIN posts b ON a.title = b.title AND a.place = b.place AND b.closed < a.opened
             AND date_diff('day', b.closed, a.opened) <= 90),
links AS (SELECT * FROM linked WHERE rn = 1),
chain AS (SELECT url, 1 AS round FROM posts WHERE url NOT IN (SELECT url FROM links)
          UNION ALL SELECT links.url, chain.round + 1 FROM chain JOIN links ON links.previous_url = chain.url)
SELECT url, previous_url, opened, gap_days, round FROM links JOIN chain USING (url)"""

_FED = St.CLEAN.replace("clean AS", "fed AS").replace("FROM listing_sightings", "FROM feed_sightings")

RECONCILE_HISTORY_SQL = f"""WITH {St.TYPED}, {St.LATEST}, {St.CLEAN},
{_FED},
seen AS (SELECT url, CAST(min(seen_at) AS DATE) AS first, CAST(max(seen_at) AS DATE) AS last
         FROM (SELECT url, seen_at FROM clean UNION ALL SELECT url, seen_at FROM fed) GROUP BY url),
b AS (SELECT l.url, l.scraped_date, l.last_seen, s.first, s.last FROM latest l JOIN seen s USING (url))
SELECT url, 'not_stored' AS issue, CAST(NULL AS DATE) AS stored_on, first AS sighted_on FROM seen
  WHERE url NOT IN (SELECT url FROM latest)
UNION ALL SELECT url, 'never_sighted', last_seen, NULL FROM latest WHERE url NOT IN (SELECT url FROM seen)
UNION ALL SELECT url, 'scraped_late', scraped_date, first FROM b WHERE scraped_date IS NULL OR scraped_date > first
UNION ALL SELECT url, 'last_seen_behind', last_seen, last FROM b WHERE last_seen IS NULL OR last_seen < last
UNION ALL SELECT url, 'last_seen_ahead', last_seen, last FROM b WHERE last_seen > last"""

POSTING_VERSIONS_SQL = f"""WITH {St.CLEAN}, {_FED}, seen AS (SELECT * FROM clean UNION ALL SELECT * FROM fed),
marked AS (SELECT *, row_number() OVER o = 1 OR title IS DISTINCT FROM lag(title) OVER o
             OR location IS DISTINCT FROM lag(location) OVER o AS starts
           FROM seen WINDOW o AS (PARTITION BY url ORDER BY seen_at, sighting_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY url ORDER BY seen_at, sighting_id) AS version FROM marked),
v AS (SELECT url, version, any_value(title) AS title, any_value(location) AS location, min(seen_at) AS valid_from,
        count(*) AS n_sightings FROM numbered GROUP BY url, version),
o AS (SELECT *, coalesce(regexp_matches(title, '(?i)incentives\\s*offered'), false) AS offers FROM v)
SELECT url, CAST(version AS INT) AS version, title, location, valid_from, lead(valid_from) OVER w AS valid_to, n_sightings,
  offers AND NOT coalesce(lag(offers) OVER w, true) AS incentives_added
FROM o WINDOW w AS (PARTITION BY url ORDER BY version)"""

VACANCY_TRENDS_SQL = f"""WITH {St.CLEAN}, {_FED},
seen AS (SELECT * FROM (SELECT * FROM clean UNION ALL SELECT * FROM fed) WHERE CAST(seen_at AS DATE) <= DATE '2025-06-15'),
p AS (SELECT url, arg_min(struct_pack(l := location), (seen_at, sighting_id)).l AS location, CAST(min(seen_at) AS DATE) AS opened,
        CAST(max(seen_at) AS DATE) AS closed FROM seen GROUP BY url),
c AS (SELECT *, {St.DISPLAY_CUT} AS cut FROM p),
d AS (SELECT {St.DISPLAY} AS display_place, date_trunc('month', opened) AS opened,
        CASE WHEN date_diff('day', closed, DATE '2025-06-15') > 7 THEN date_trunc('month', closed) END AS closed FROM c),
m AS (SELECT display_place, CAST(unnest(generate_series(min(opened), DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM d GROUP BY display_place)
SELECT m.display_place, m.month, count(CASE WHEN d.opened = m.month THEN 1 END) AS n_opened,
  count(CASE WHEN d.closed = m.month THEN 1 END) AS n_closed,
  count(CASE WHEN d.opened <= m.month AND (d.closed IS NULL OR d.closed > m.month) THEN 1 END) AS n_open
FROM m JOIN d USING (display_place) GROUP BY m.display_place, m.month"""

INCENTIVE_OFFERS_SQL = f"""WITH {St.TYPED}, {St.LATEST}, {St.status_steps('latest')}, {St.PLACES.replace('FROM firstp', 'FROM st9')},
o AS (SELECT place, url, list_max(list_transform(regexp_extract_all(incentives, '\\$([0-9][0-9,]*(?:\\.[0-9]+)?)', 1),
        lambda s: CAST(replace(s, ',', '') AS DOUBLE))) AS offer
      FROM placed WHERE place IS NOT NULL AND status IN ('Active', 'Open Until Filled'))
SELECT place, count(*) AS n_open, count(offer) AS n_offers, median(offer) AS median_offer, max(offer) AS top_offer,
  first(url ORDER BY offer DESC NULLS LAST, url) AS top_url
FROM o GROUP BY place HAVING count(offer) > 0"""
