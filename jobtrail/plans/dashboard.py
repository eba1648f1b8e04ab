"""Dashboard jobs over the stored postings: labels, deadline status and counts.

Each function takes a session and the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import DEFAULT_AS_OF
from jobtrail.functions.deadlines import add_due_status
from jobtrail.functions.incentives import has_incentives
from jobtrail.functions.places import DEFAULT_CITY, clean_place, display_place
from jobtrail.operators import postings as P
from jobtrail.operators import reports as R
from jobtrail.plans.common import first, history, latest, stored_postings


def active_by_location_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                           default_city: str = DEFAULT_CITY) -> DataFrame:
    """Open postings per dashboard location, for the bar chart."""
    return R.active_by_location(stored_postings(spark, tables), as_of, default_city)


def display_places_job(spark: SparkSession, tables: str, default_city: str = DEFAULT_CITY) -> DataFrame:
    return stored_postings(spark, tables).select(
        F.col("seq").cast("bigint").alias("seq"), "location",
        display_place(F.col("location"), default_city).alias("display_place"),
    )


def due_status_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = stored_postings(spark, tables).select(F.col("seq").cast("bigint").alias("seq"), "due_text")
    return add_due_status(rows, as_of)


def parse_due_dates_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return P.with_due_date(history(spark, tables).select("seq", "due_text"), as_of)


def clean_places_job(spark: SparkSession, tables: str, compat: bool = False) -> DataFrame:
    return history(spark, tables).select("seq", "location", clean_place(F.col("location"), compat).alias("place"))


def load_posting_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return history(spark, tables)


def latest_postings_job(spark: SparkSession, tables: str) -> DataFrame:
    return latest(spark, tables)


def first_postings_job(spark: SparkSession, tables: str) -> DataFrame:
    return first(spark, tables)


def duplicate_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.duplicate_report(history(spark, tables))


def backfill_worklist_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.missing_due_dates(latest(spark, tables))


def stale_postings_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    return P.stale_postings(latest(spark, tables), as_of, days)


def flag_incentives_job(spark: SparkSession, tables: str) -> DataFrame:
    t, i = F.col("title"), F.col("incentives")
    return history(spark, tables).select(
        "seq", *[has_incentives(t, i, p).alias(p) for p in ("map", "alert", "title", "literal")]
    )


def counts_by_position_type_job(spark: SparkSession, tables: str, rules=R.DEFAULT_POSITION_RULES) -> DataFrame:
    return R.counts_by_position_type(latest(spark, tables), rules)


def counts_by_incentive_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.counts_by_incentive(latest(spark, tables))


def counts_by_due_date_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.counts_by_due_date(latest(spark, tables), as_of)


def expiring_soon_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return R.expiring_soon(latest(spark, tables), as_of, days)


def incentive_share_by_place_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.incentive_share_by_place(first(spark, tables))


# DuckDB statements over the stored tables (registered as views under their names) that
# state what the simpler jobs above return; tests compare the jobs with them.

LOAD_POSTING_HISTORY_SQL = """
WITH t AS (SELECT * FROM posting_history)
SELECT seq,
  CASE WHEN lower(trim(title, E' \\t\\n\\r\\f\\v')) IN ('', 'n/a') THEN NULL ELSE title END AS title,
  CASE WHEN lower(trim(location, E' \\t\\n\\r\\f\\v')) IN ('', 'n/a') THEN NULL ELSE location END AS location,
  CASE WHEN lower(trim(incentives, E' \\t\\n\\r\\f\\v')) IN ('', 'n/a') THEN NULL ELSE incentives END AS incentives,
  CASE WHEN lower(trim(due_text, E' \\t\\n\\r\\f\\v')) IN ('', 'n/a') THEN NULL ELSE due_text END AS due_text,
  CASE WHEN lower(trim(url, E' \\t\\n\\r\\f\\v')) IN ('', 'n/a') THEN NULL ELSE url END AS url,
  CAST(try_strptime(trim(scraped_date, E' \\t\\n\\r\\f\\v'), '%Y-%m-%d') AS DATE) AS scraped_date,
  CAST(try_strptime(trim(last_seen, E' \\t\\n\\r\\f\\v'), '%Y-%m-%d') AS DATE) AS last_seen
FROM t
"""

_TYPED = "typed AS (" + LOAD_POSTING_HISTORY_SQL.replace("WITH t AS (SELECT * FROM posting_history)", "").replace(
    "FROM t", "FROM posting_history") + ")"

LATEST_POSTINGS_SQL = f"""
WITH {_TYPED}
SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM typed WHERE url IS NOT NULL
) WHERE rn = 1
"""

FIRST_POSTINGS_SQL = f"""
WITH {_TYPED}
SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn
  FROM typed WHERE url IS NOT NULL AND location IS NOT NULL
) WHERE rn = 1
"""

DUPLICATE_REPORT_SQL = f"""
WITH {_TYPED}
SELECT seq, url, n_rows, CAST(rank AS INTEGER) AS rank, title, due_text, last_seen FROM (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_rows,
         row_number() OVER (PARTITION BY url ORDER BY seq) AS rank
  FROM typed WHERE url IS NOT NULL
) WHERE n_rows > 1
"""

BACKFILL_WORKLIST_SQL = LATEST_POSTINGS_SQL.replace(
    "SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (",
    "SELECT url, seq, incentives IS NULL AS incentives_missing FROM (",
).rstrip() + " AND due_text IS NULL\n"

STALE_POSTINGS_SQL = LATEST_POSTINGS_SQL.replace(
    "SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (",
    "SELECT url, last_seen, CAST(date_diff('day', last_seen, DATE '2025-06-15') AS INTEGER) AS days_unseen FROM (",
).rstrip() + " AND date_diff('day', last_seen, DATE '2025-06-15') > 60\n"

FLAG_INCENTIVES_SQL = f"""
WITH {_TYPED}
SELECT seq,
  coalesce(lower(title) LIKE '%incentive%', false) OR coalesce(lower(incentives) LIKE '%incentive%', false) AS map,
  coalesce(regexp_matches(lower(title), 'incentive|salary packaging|annual leave'), false)
    OR coalesce(regexp_matches(lower(incentives), 'incentive|salary packaging|annual leave'), false) AS alert,
  coalesce(regexp_matches(title, '(?i)incentives\\s*offered'), false) AS title,
  coalesce(title LIKE '%Incentives Offered%', false) OR coalesce(incentives LIKE '%Incentives Offered%', false) AS literal
FROM typed
"""

COUNTS_BY_INCENTIVE_SQL = f"""
WITH {_TYPED}, l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
                 FROM typed WHERE url IS NOT NULL) WHERE rn = 1)
SELECT coalesce(regexp_matches(lower(title), 'incentive|salary packaging|annual leave'), false)
    OR coalesce(regexp_matches(lower(incentives), 'incentive|salary packaging|annual leave'), false) AS has_incentives,
  count(*) AS n_postings
FROM l GROUP BY 1
"""

COUNTS_BY_POSITION_TYPE_SQL = f"""
WITH {_TYPED}, l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
                 FROM typed WHERE url IS NOT NULL) WHERE rn = 1)
SELECT CASE
  WHEN regexp_matches(title, '(?i)midwi') THEN 'Midwife'
  WHEN regexp_matches(title, '(?i)practitioner') THEN 'Nurse Practitioner'
  WHEN regexp_matches(title, '(?i)educator') THEN 'Educator'
  WHEN regexp_matches(title, '(?i)manager') THEN 'Manager'
  WHEN regexp_matches(title, '(?i)registered nurse') THEN 'Registered Nurse'
  WHEN regexp_matches(title, '(?i)enrolled nurse') THEN 'Enrolled Nurse'
  ELSE 'Other' END AS position_type,
  count(*) AS n_postings
FROM l GROUP BY 1
"""

DISPLAY_PLACES_SQL = """
WITH s AS (
  SELECT seq, location,
    trim(split_part(trim(split_part(trim(location, E' \\t\\n\\r\\f\\v'), '|', 1), E' \\t\\n\\r\\f\\v'), ',', 1),
         E' \\t\\n\\r\\f\\v') AS cut
  FROM posting_history)
SELECT CAST(seq AS BIGINT) AS seq, location,
  CASE WHEN location IS NULL OR trim(location, E' \\t\\n\\r\\f\\v') = ''
         OR lower(location) IN ('n/a', 'statewide', 'location negotiable')
         OR lower(location) LIKE '%multiple locations%' OR cut = '' THEN 'Sydney'
       ELSE upper(substr(cut, 1, 1)) || substr(cut, 2) END AS display_place
FROM s
"""
