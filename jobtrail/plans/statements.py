"""DuckDB statements that state what the sightings, history, geocoding and alert jobs
return, over the stored tables registered as views under their names.  Tests compare
the jobs with them.  Dates use as_of 2025-06-15; timestamps are read in UTC.
"""

from __future__ import annotations

# White space trimmed like the jobs do (ASCII white space, no-break and other Unicode spaces).
_WS = ("(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || "
       "chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || "
       "chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))")


def _missing(col: str) -> str:
    return f"CASE WHEN lower(trim({col}, {_WS})) IN ('', 'n/a') THEN NULL ELSE {col} END"


TYPED = f"""typed AS (
  SELECT seq, {_missing('title')} AS title, {_missing('location')} AS location,
    {_missing('incentives')} AS incentives, {_missing('due_text')} AS due_text, {_missing('url')} AS url,
    CAST(try_strptime(trim(scraped_date, {_WS}), '%Y-%m-%d') AS DATE) AS scraped_date,
    CAST(try_strptime(trim(last_seen, {_WS}), '%Y-%m-%d') AS DATE) AS last_seen
  FROM posting_history)"""

LATEST = """latest AS (
  SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM typed WHERE url IS NOT NULL
  ) WHERE rn = 1)"""

FIRST = """firstp AS (
  SELECT seq, title, location, incentives, due_text, url, scraped_date, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn
    FROM typed WHERE url IS NOT NULL AND location IS NOT NULL
  ) WHERE rn = 1)"""

CLEAN = f"""clean AS (
  SELECT DISTINCT sighting_id, run_id, timezone('UTC', seen_at) AS seen_at, page_no, pos, listing_id,
    CASE WHEN url LIKE 'http%' THEN url ELSE 'https://jobs.board.example' || url END AS url, title, location
  FROM listing_sightings
  WHERE url IS NOT NULL AND trim(url, {_WS}) <> '' AND title IS NOT NULL
    AND lower(trim(title, {_WS})) NOT IN ('', 'n/a', 'filter results'))"""

CLEAN_SIGHTINGS_SQL = f"WITH {CLEAN} SELECT * FROM clean"

UNSEEN_LISTINGS_SQL = f"""WITH {TYPED}, {CLEAN}
SELECT url, sighting_id, run_id, seen_at, title, location FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seen_at, sighting_id) AS rn FROM clean
  WHERE url NOT IN (SELECT url FROM typed WHERE url IS NOT NULL)
) WHERE rn = 1"""

POSTING_LIFECYCLE_SQL = f"""WITH {CLEAN}
SELECT url, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT run_id) AS n_runs,
  count(DISTINCT sighting_id) AS n_sightings,
  CASE WHEN date_diff('day', CAST(max(seen_at) AS DATE), DATE '2025-06-15') <= 7 THEN 'active'
       WHEN date_diff('day', CAST(max(seen_at) AS DATE), DATE '2025-06-15') <= 60 THEN 'quiet'
       ELSE 'gone' END AS state
FROM clean GROUP BY url"""

DAILY_ACTIVE_POSTINGS_SQL = f"""WITH {CLEAN},
d AS (SELECT CAST(seen_at AS DATE) AS day, url, sighting_id FROM clean),
f AS (SELECT min(day) AS day, url FROM d GROUP BY url),
nf AS (SELECT day, count(*) AS n_first FROM f GROUP BY day)
SELECT d.day, count(DISTINCT d.url) AS n_listed, coalesce(max(nf.n_first), 0) AS n_first,
  count(DISTINCT d.sighting_id) AS n_sightings
FROM d LEFT JOIN nf ON d.day = nf.day GROUP BY d.day"""

KNOWN_URLS_SQL = f"""WITH {TYPED}, {CLEAN},
u AS (SELECT url, 1 AS h, 0 AS s, 0 AS n FROM typed UNION ALL SELECT url, 0, 1, 0 FROM clean
      UNION ALL SELECT url, 0, 0, 1 FROM notified_urls)
SELECT url, max(h) = 1 AS in_history, max(s) = 1 AS in_sightings, max(n) = 1 AS in_notified
FROM u WHERE url IS NOT NULL GROUP BY url"""

SNAPSHOT_URLS_SQL = f"""WITH {TYPED}
SELECT DISTINCT url, DATE '2025-06-15' AS snapshot_on FROM typed WHERE url IS NOT NULL"""

FLAG_NEW_SQL = f"""WITH {TYPED}
SELECT seq, url, url IS NULL OR url NOT IN (SELECT url FROM notified_urls) AS is_new FROM typed"""

NEW_POSTINGS_SQL = f"""WITH {TYPED}, {LATEST}
SELECT * FROM latest WHERE trim(url, {_WS}) <> '' AND url NOT IN (SELECT url FROM notified_urls)"""

_LAST_RUN = "(SELECT max(run_id) FROM listing_sightings)"

TOUCH_LAST_SEEN_SQL = f"""WITH {TYPED}, {CLEAN},
listed AS (SELECT DISTINCT url FROM clean WHERE run_id = {_LAST_RUN}),
t AS (SELECT seq, url, last_seen AS old,
  CASE WHEN (url IN (SELECT url FROM listed) OR last_seen IS NULL)
         AND (last_seen IS NULL OR last_seen < DATE '2025-06-15') THEN DATE '2025-06-15' ELSE last_seen END AS new
  FROM typed)
SELECT seq, url, new AS last_seen, old IS DISTINCT FROM new AS touched FROM t"""

PRUNE_UNLISTED_SQL = f"""WITH {TYPED}, {LATEST}, {CLEAN}
SELECT * FROM latest WHERE url IN (SELECT url FROM clean WHERE run_id = {_LAST_RUN})"""

_UPSERT_BODY = """cs AS (SELECT c.* FROM clean c JOIN crawl_runs r ON c.run_id = r.run_id WHERE r.finished_at IS NOT NULL),
listed AS (SELECT DISTINCT url FROM cs),
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seen_at, sighting_id) AS rn FROM cs
  WHERE url NOT IN (SELECT url FROM latest)) WHERE rn = 1),
base AS (SELECT coalesce(max(seq), 0) AS m FROM typed),
merged AS (
  SELECT seq, title, location, incentives, due_text, url, scraped_date,
    CASE WHEN (url IN (SELECT url FROM listed) OR last_seen IS NULL)
           AND (last_seen IS NULL OR last_seen < DATE '2025-06-15') THEN DATE '2025-06-15' ELSE last_seen END
      AS last_seen
  FROM latest
  UNION ALL
  SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY seen_at, sighting_id), title, location,
    CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), url, DATE '2025-06-15', DATE '2025-06-15'
  FROM firsts)"""

UPSERT_POSTINGS_SQL = f"WITH {TYPED}, {LATEST}, {CLEAN}, {_UPSERT_BODY} SELECT * FROM merged"

MERGE_METRICS_SQL = f"""WITH {TYPED}, {LATEST}, {CLEAN}, {_UPSERT_BODY},
j AS (SELECT b.url AS bu, a.url AS au, b.last_seen AS bl, a.last_seen AS al
      FROM latest b FULL OUTER JOIN merged a ON a.url = b.url)
SELECT count(bu) AS n_before, count(au) AS n_after, count(au) - count(CASE WHEN bu IS NOT NULL AND au IS NOT NULL
  THEN 1 END) AS n_added, count(bu) - count(CASE WHEN bu IS NOT NULL AND au IS NOT NULL THEN 1 END) AS n_removed,
  count(CASE WHEN bu IS NOT NULL AND au IS NOT NULL AND bl IS DISTINCT FROM al THEN 1 END) AS n_refreshed
FROM j"""

DATASET_FINGERPRINT_SQL = """
SELECT count(*) AS n_rows, CAST(coalesce(sum(CAST(('0x' || substr(md5(concat_ws(chr(31),
  coalesce(title, ''), coalesce(location, ''), coalesce(incentives, ''), coalesce(due_text, ''), coalesce(url, ''),
  coalesce(scraped_date, ''), coalesce(last_seen, ''))), 1, 15)) AS BIGINT)), 0) AS VARCHAR) AS checksum
FROM posting_history"""

# The geocoding key of a location, step by step (default rules).
PLACES = f"""p0 AS (SELECT *, trim(trim(split_part(trim(split_part(trim(location, {_WS}), '|', 1), {_WS}), ',', 1),
                    {_WS}), {_WS}) AS s2 FROM firstp),
p1 AS (SELECT *, trim(regexp_replace(s2, '(?s)(\\band\\b|\\+).*$', ''), {_WS}) AS s3 FROM p0),
p2 AS (SELECT *, CASE WHEN regexp_matches(s3, '^[A-Z]{{1,5}}\\s+')
                       AND regexp_matches(regexp_replace(s3, '^[A-Z]{{1,5}}\\s+', ''), '[a-z]')
                      THEN regexp_replace(s3, '^[A-Z]{{1,5}}\\s+', '') ELSE s3 END AS s4 FROM p1),
p3 AS (SELECT *, regexp_replace(s4, '(?is)\\b(hospital|community|health|centre|clinic|justice)\\b.*$', '') AS cut
       FROM p2),
p4 AS (SELECT *, trim(CASE WHEN trim(cut, {_WS}) = '' THEN s4 ELSE cut END, {_WS}) AS s6 FROM p3),
placed AS (SELECT *, CASE WHEN location IS NULL OR trim(location, {_WS}) = '' OR lower(location) LIKE '%negotiable%'
    OR s6 = '' OR regexp_matches(s6, '(?i)^(multiple|various|additional|locations|unknown|other|negotiable)'
                                 || '(\\s+(multiple|various|additional|locations|unknown|other|negotiable))*$')
  THEN NULL ELSE s6 END AS place FROM p4)"""

DISTINCT_PLACES_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}
SELECT place, count(*) AS n_postings FROM placed WHERE place IS NOT NULL GROUP BY place"""

_GEOCODE = f"""places AS (SELECT DISTINCT place FROM placed WHERE place IS NOT NULL),
cache AS (SELECT place, min({{'lat': lat, 'lon': lon}}) AS c FROM geocode_cache GROUP BY place),
region AS (SELECT lower(trim(name, {_WS})) AS k, min({{'lat': lat, 'lon': lon}}) AS c FROM gazetteer_places
           WHERE qualifier = 'Region' GROUP BY 1),
bare AS (SELECT lower(trim(name, {_WS})) AS k, min({{'lat': lat, 'lon': lon}}) AS c FROM gazetteer_places
         WHERE qualifier IS NULL GROUP BY 1),
geo AS (SELECT p.place, coalesce(cache.c, region.c, bare.c) AS c,
  CASE WHEN cache.c IS NOT NULL THEN 'cache' WHEN region.c IS NOT NULL THEN 'region'
       WHEN bare.c IS NOT NULL THEN 'bare' END AS source
  FROM places p LEFT JOIN cache ON cache.place = p.place
  LEFT JOIN region ON region.k = lower(trim(p.place, {_WS})) LEFT JOIN bare ON bare.k = lower(trim(p.place, {_WS})))"""

GEOCODE_PLACES_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}, {_GEOCODE}
SELECT place, c.lat AS lat, c.lon AS lon, source FROM geo"""

ATTACH_PRICES_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}
SELECT p.url, p.place, l.median_price, l.suburb IS NOT NULL AS matched
FROM placed p LEFT JOIN locality_prices l ON l.suburb = upper(trim(p.place, {_WS}))"""

EXPORT_POSTINGS_JSON_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES},
cache AS (SELECT place, min({{'lat': lat, 'lon': lon}}) AS c FROM geocode_cache GROUP BY place)
SELECT title, location, incentives, due_text, url, scraped_date, last_seen, cache.c.lat AS lat, cache.c.lon AS lon
FROM placed LEFT JOIN cache ON cache.place = placed.place"""

_INC_MAP = "(coalesce(lower(title) LIKE '%incentive%', false) OR coalesce(lower(incentives) LIKE '%incentive%', false))"

INCENTIVE_SHARE_BY_PLACE_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}
SELECT place, count(*) AS n_postings, count(CASE WHEN {_INC_MAP} THEN 1 END) AS n_incentives,
  count(CASE WHEN {_INC_MAP} THEN 1 END) / count(*) AS share
FROM placed WHERE place IS NOT NULL GROUP BY place"""

FLAG_ALERTS_SQL = f"""WITH {TYPED}, {FIRST},
f AS (SELECT url, url NOT IN (SELECT url FROM notified_urls) AS is_new, {_INC_MAP} AS inc FROM firstp)
SELECT url, is_new, inc AS has_incentives, is_new OR inc AS is_alert,
  concat_ws(', ', CASE WHEN is_new THEN 'New Job' END, CASE WHEN inc THEN 'Incentives Offered' END) AS reasons
FROM f"""

EXTEND_GEOCODE_CACHE_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}, {_GEOCODE}
SELECT place, lat, lon, timezone('UTC', cached_at) AS cached_at FROM geocode_cache
UNION ALL
SELECT place, c.lat, c.lon, TIMESTAMP '2025-06-15 00:00:00' FROM geo
WHERE source IN ('region', 'bare') AND place NOT IN (SELECT place FROM geocode_cache)"""

_ALERT_INC = ("(coalesce(regexp_matches(lower(title), 'incentive|salary packaging|annual leave'), false) OR "
              "coalesce(regexp_matches(lower(incentives), 'incentive|salary packaging|annual leave'), false))")

_SUBS = f"""subs AS (SELECT subscriber_id, email, coalesce(incentives_only, false) AS inc_only,
  list_filter(list_transform(string_split(coalesce(locations, ''), ','), lambda t: lower(trim(t, {_WS}))), lambda t: t <> '')
    AS terms
  FROM alert_subscriptions)"""

_NEW = f"""newp AS (SELECT *, {_ALERT_INC} AS has_incentives FROM latest
  WHERE trim(url, {_WS}) <> '' AND url NOT IN (SELECT url FROM notified_urls))"""

_MATCHES = """matches AS (
  SELECT s.subscriber_id, s.email, n.* FROM subs s JOIN newp n ON
    (len(s.terms) = 0 OR (n.location IS NOT NULL AND list_bool_or(list_transform(s.terms,
      lambda t: contains(lower(n.location), t)))))
    AND (NOT s.inc_only OR n.has_incentives))"""

MATCH_SUBSCRIPTIONS_SQL = f"""WITH {TYPED}, {LATEST}, {_SUBS}, {_NEW}, {_MATCHES}
SELECT subscriber_id, url, seq, has_incentives FROM matches"""

FILTER_CRITERIA_SQL = f"""WITH {TYPED}, {LATEST}, {_NEW}
SELECT url, seq, title, location FROM newp"""

SEND_ALERTS_RUN_SQL = f"""WITH {TYPED}, {LATEST}, {_SUBS}, {_NEW}, {_MATCHES}
SELECT subscriber_id, email, count(*) AS n_items,
  CASE WHEN count(*) = 1 THEN '1 new job' ELSE count(*) || ' new jobs' END AS subject,
  list({{'title': CASE WHEN title IS NULL OR trim(title, {_WS}) = '' THEN 'N/A' ELSE title END,
         'location': CASE WHEN location IS NULL OR trim(location, {_WS}) = '' THEN 'N/A' ELSE location END,
         'due': CASE WHEN due_text IS NULL OR trim(due_text, {_WS}) = '' THEN 'Open Until Filled' ELSE due_text END,
         'incentives': CASE WHEN has_incentives THEN 'Yes' ELSE 'No' END,
         'url': url}} ORDER BY seq) AS items
FROM matches GROUP BY subscriber_id, email"""


# ---------------------------------------------------------------------------------------
# Closing dates: the day-first parse and the dashboard status, as chained steps.

_MONTHS = ("['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', "
           "'october', 'november', 'december', 'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', "
           "'oct', 'nov', 'dec']")

# (full-match shape, DuckDB format), in the order the parse tries them
_DATE_FORMS = [
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    (r"\d{1,2} [a-z]+ \d{4}", "%d %B %Y"),
    (r"\d{1,2} [a-z]{3} \d{4}", "%d %b %Y"),
    (r"\d{1,2}-[a-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"[a-z]+ \d{1,2}, \d{4}", "%B %d, %Y"),
    (r"[a-z]{3} \d{1,2}, \d{4}", "%b %d, %Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
    (r"\d{1,2},\d{1,2},\d{4}", "%d,%m,%Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
    (r"\d{1,2},\d{1,2},\d{4}", "%m,%d,%Y"),
]


def _parse_steps(src: str, col: str, out: str, prefix: str) -> str:
    """CTEs reading ``col`` of ``src`` and adding the parsed DATE as ``out`` (view ``{prefix}9``)."""
    forms = ", ".join(
        f"CASE WHEN regexp_full_match(n8, '{shape}') THEN CAST(try_strptime(n8, '{fmt}') AS DATE) END"
        for shape, fmt in _DATE_FORMS
    )
    p = prefix
    return f"""{p}1 AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(
    lower(trim({col}, {_WS})), '(\\d)(st|nd|rd|th)\\b', '\\1', 'g'),
    '\\bat\\s+\\d{{1,2}}:\\d{{2}}\\s*(am|pm)\\b', ' ', 'g'), '(\\d)\\s+of\\s+([a-z])', '\\1 \\2', 'g') AS n4 FROM {src}),
{p}2 AS (SELECT *, trim(regexp_replace(n4, '\\s+', ' ', 'g'), {_WS}) AS n5 FROM {p}1),
{p}3 AS (SELECT *, regexp_extract(n5, '^((?:[a-z]+\\b,?\\s*)*)', 1) AS w FROM {p}2),
{p}4 AS (SELECT *, list_position(list_transform(regexp_extract_all(w, '[a-z]+'),
    lambda t: list_contains({_MONTHS}, t)), true) AS mi FROM {p}3),
{p}5 AS (SELECT *, CASE WHEN mi IS NULL THEN substr(n5, length(w) + 1)
    ELSE substr(n5, length(regexp_extract(w, '^((?:[a-z]+\\b,?\\s*){{' || (mi - 1) || '}})', 1)) + 1) END AS n6
  FROM {p}4),
{p}6 AS (SELECT *, trim(regexp_replace(n6, '^([a-z]+ \\d{{1,2}}) ?, ?(\\d{{4}})$', '\\1, \\2'), {_WS}) AS n8
  FROM {p}5),
{p}9 AS (SELECT * EXCLUDE (n4, n5, w, mi, n6, n8), coalesce({forms}) AS {out} FROM {p}6)"""


PARSE_DUE_DATES_SQL = f"""WITH {TYPED}, {_parse_steps('typed', 'due_text', 'due_date', 'pd')}
SELECT seq, due_text, due_date, coalesce(due_date < DATE '2025-06-15', false) AS is_expired FROM pd9"""


def status_steps(src: str, out: str = "status") -> str:
    """CTEs adding the dashboard status of ``due_text`` as ``out`` (view ``st9``)."""
    return f"""st0 AS (SELECT *, lower(trim(due_text, {_WS})) AS t0 FROM {src}),
st1 AS (SELECT *, replace(regexp_replace(regexp_replace(t0, '^is\\s+', ''), '(\\d+)(st|nd|rd|th)\\b', '\\1', 'g'),
    '\\', '/') AS c3 FROM st0),
st2 AS (SELECT *, regexp_replace(regexp_replace(c3, '(\\d)([a-z])', '\\1 \\2', 'g'), '([a-z])(\\d)', '\\1 \\2', 'g')
    AS spaced FROM st1),
{_parse_steps('st2', 'c3', 'd1', 'sa')},
{_parse_steps('sa9', "CASE WHEN spaced <> c3 THEN spaced END", 'd2', 'sb')},
st8 AS (SELECT *, CASE WHEN regexp_full_match(c3, '(\\d{{1,2}})[/-](\\d{{1,2}})[/-](\\d{{4}})')
      THEN CASE WHEN year(CAST(try_strptime(replace(c3, '-', '/'), '%d/%m/%Y') AS DATE)) BETWEEN 2025 AND 2030
                THEN CAST(try_strptime(replace(c3, '-', '/'), '%d/%m/%Y') AS DATE) END
      ELSE coalesce(CASE WHEN year(d1) BETWEEN 2025 AND 2030 THEN d1 END,
                    CASE WHEN year(d2) BETWEEN 2025 AND 2030 THEN d2 END) END AS dd FROM sb9),
st9 AS (SELECT * EXCLUDE (t0, c3, spaced, d1, d2, dd),
  CASE WHEN due_text IS NULL OR t0 IN ('', 'n/a') THEN 'Open Until Filled'
       WHEN NOT regexp_matches(c3, '\\d{{4}}') THEN 'Invalid'
       WHEN dd IS NULL THEN 'Invalid'
       WHEN dd < DATE '2025-06-15' THEN 'Expired' ELSE 'Active' END AS {out} FROM st8)"""


DUE_STATUS_SQL = f"""WITH {status_steps('posting_history')}
SELECT CAST(seq AS BIGINT) AS seq, due_text, status FROM st9"""

DISPLAY = f"""CASE WHEN location IS NULL OR trim(location, {_WS}) = ''
         OR lower(location) IN ('n/a', 'statewide', 'location negotiable')
         OR lower(location) LIKE '%multiple locations%' OR cut = '' THEN 'Sydney'
       ELSE upper(substr(cut, 1, 1)) || substr(cut, 2) END"""

DISPLAY_CUT = f"trim(split_part(trim(split_part(trim(location, {_WS}), '|', 1), {_WS}), ',', 1), {_WS})"

ACTIVE_BY_LOCATION_SQL = f"""WITH {status_steps('posting_history')},
lab AS (SELECT status, location, {DISPLAY_CUT} AS cut FROM st9)
SELECT {DISPLAY} AS display_place, count(*) AS n_postings
FROM lab WHERE status IN ('Active', 'Open Until Filled') GROUP BY 1"""

COUNTS_BY_DUE_DATE_SQL = f"""WITH {TYPED}, {LATEST}, {status_steps('latest')},
{_parse_steps('st9', 'due_text', 'due_date', 'pd')}
SELECT status, due_date, count(*) AS n_postings FROM pd9 GROUP BY status, due_date"""


# ---------------------------------------------------------------------------------------
# Places, map routing and the map tables.

CLEAN_PLACES_SQL = f"""WITH {TYPED}, {PLACES.replace('FROM firstp', 'FROM typed')}
SELECT seq, location, place FROM placed"""

_ROUTED = f"""{TYPED}, {FIRST}, {PLACES}, {_GEOCODE}, {_parse_steps('placed', 'due_text', 'due_date', 'pd')},
routed AS (
  SELECT p.url, p.seq, p.place, g.c.lat AS lat, g.c.lon AS lon,
    p.url NOT IN (SELECT url FROM notified_urls) AS is_new,
    (coalesce(lower(p.title) LIKE '%incentive%', false) OR coalesce(lower(p.incentives) LIKE '%incentive%', false))
      AS has_incentives,
    p.title, p.location, p.due_text, p.last_seen, p.due_date
  FROM pd9 p LEFT JOIN geo g ON g.place = p.place),
routed2 AS (SELECT *, is_new OR has_incentives AS is_alert,
  CASE WHEN place IS NULL THEN 'invalid_place' WHEN lat IS NULL THEN 'no_coordinates'
       WHEN coalesce(date_diff('day', last_seen, DATE '2025-06-15') > 60, false) THEN 'stale'
       WHEN coalesce(due_date < DATE '2025-06-15', false) THEN 'expired' ELSE 'mapped' END AS outcome
  FROM routed),
sites AS (SELECT lat, lon, arg_min(place, seq) AS place, count(*) AS n_postings, bool_or(is_new) AS any_new,
    bool_or(has_incentives) AS any_incentives, bool_or(is_alert) AS any_alert
  FROM routed2 WHERE outcome = 'mapped' GROUP BY lat, lon)"""

PUBLISH_MAP_SQL = f"""WITH {_ROUTED}
SELECT url, seq, place, lat, lon, is_new, has_incentives, is_alert, outcome FROM routed2"""

SITE_SUMMARY_SQL = f"""WITH {_ROUTED}
SELECT lat, lon, place, n_postings, any_new, any_incentives, any_alert,
  CASE WHEN any_new THEN 'red' WHEN any_incentives THEN 'blue' ELSE 'green' END AS colour FROM sites"""

RUN_METRICS_SQL = f"""WITH {_ROUTED}
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM routed2 WHERE outcome = 'mapped')) AS n_sites,
  count(CASE WHEN outcome IN ('invalid_place', 'no_coordinates') THEN 1 END) AS n_unplaced,
  count(CASE WHEN outcome IN ('stale', 'expired') THEN 1 END) AS n_expired,
  count(CASE WHEN outcome IN ('expired', 'mapped') AND is_alert THEN 1 END) AS n_alerts,
  count(CASE WHEN outcome IN ('expired', 'mapped') AND is_new THEN 1 END) AS n_new,
  count(CASE WHEN outcome IN ('expired', 'mapped') AND has_incentives THEN 1 END) AS n_incentives,
  count(CASE WHEN outcome = 'mapped' THEN 1 END) AS n_markers
FROM routed2"""

MARKER_LAYERS_SQL = f"""WITH {_ROUTED},
m AS (SELECT r.url, r.lat, r.lon, r.place AS own_place, r.has_incentives, s.n_postings AS site_count,
        CASE WHEN s.any_new THEN 'red' WHEN s.any_incentives THEN 'blue' ELSE 'green' END AS site_colour
      FROM routed2 r JOIN sites s ON r.lat = s.lat AND r.lon = s.lon WHERE r.outcome = 'mapped')
SELECT url, 'all' AS layer, lat, lon, site_count, site_colour AS colour,
  own_place || ' (' || site_count || ' jobs)' AS tooltip FROM m
UNION ALL
SELECT url, 'incentives', lat, lon, site_count, 'orange', own_place || ' (' || site_count || ' jobs)'
FROM m WHERE has_incentives"""


def _escaped(col: str) -> str:
    e = f"replace(replace(replace(replace(replace({col}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), " \
        f"'\"', '&quot;'), '''', '&#x27;')"
    return f"coalesce({e}, 'Unknown')"


SITE_CARDS_SQL = f"""WITH {_ROUTED}
SELECT url, lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY seq) AS INTEGER) AS card_no,
  {_escaped('title')} AS title_html, {_escaped('location')} AS location_html, {_escaped('due_text')} AS due_html,
  concat_ws(', ', CASE WHEN is_new THEN 'New Job' END, CASE WHEN has_incentives THEN 'Incentives Offered' END)
    AS reasons
FROM routed2 WHERE outcome = 'mapped'"""

QUARANTINE_REJECTS_SQL = f"""WITH {_ROUTED},
located AS (SELECT seq, url FROM typed WHERE location IS NOT NULL AND url IS NOT NULL),
firstseq AS (SELECT url, min(seq) AS s FROM located GROUP BY url)
SELECT 'failed_page' AS reason, url AS key, run_id, CAST(page_id AS VARCHAR) AS detail FROM crawl_pages
WHERE html IS NULL
UNION ALL
SELECT 'duplicate', l.url, CAST(NULL AS BIGINT), CAST(l.seq AS VARCHAR) FROM located l JOIN firstseq f
  ON l.url = f.url WHERE l.seq > f.s
UNION ALL
SELECT outcome, url, CAST(NULL AS BIGINT), location FROM routed2 WHERE outcome IN ('invalid_place', 'no_coordinates')"""

EXPIRING_SOON_SQL = f"""WITH {TYPED}, {LATEST}, {_parse_steps('latest', 'due_text', 'due_date', 'pd')},
lab AS (SELECT url, due_date, last_seen, location,
  trim(split_part(trim(split_part(trim(location, {_WS}), '|', 1), {_WS}), ',', 1), {_WS}) AS cut FROM pd9)
SELECT url, {DISPLAY} AS display_place, due_date, CAST(date_diff('day', DATE '2025-06-15', due_date) AS INTEGER)
  AS days_left
FROM lab WHERE due_date BETWEEN DATE '2025-06-15' AND DATE '2025-06-22'
  AND NOT coalesce(date_diff('day', last_seen, DATE '2025-06-15') > 60, false)"""

SUBSCRIBER_COVERAGE_SQL = f"""WITH {TYPED}, {LATEST}, {_SUBS}, {status_steps('latest')},
openp AS (SELECT *, {_ALERT_INC} AS has_incentives FROM st9 WHERE status IN ('Active', 'Open Until Filled'))
SELECT s.subscriber_id, CAST(len(s.terms) AS INTEGER) AS n_terms,
  count(o.url) AS n_open
FROM subs s LEFT JOIN openp o ON
    (len(s.terms) = 0 OR (o.location IS NOT NULL AND list_bool_or(list_transform(s.terms,
      lambda t: contains(lower(o.location), t)))))
    AND (NOT s.inc_only OR o.has_incentives)
GROUP BY s.subscriber_id, s.terms"""


# ---------------------------------------------------------------------------------------
# Final results of the streams over the whole sightings table.

STREAM_NEW_POSTINGS_SQL = UNSEEN_LISTINGS_SQL

STREAM_DAILY_LISTED_SQL = f"""WITH {CLEAN}
SELECT CAST(seen_at AS DATE) AS day, count(DISTINCT url) AS n_listed FROM clean GROUP BY 1"""

STREAM_STALENESS_SQL = f"""WITH {CLEAN},
d AS (SELECT url, CAST(seen_at AS DATE) AS day, count(*) AS n FROM clean GROUP BY url, day),
g AS (SELECT *, CASE WHEN lag(day) OVER (PARTITION BY url ORDER BY day) IS NULL
        OR date_diff('day', lag(day) OVER (PARTITION BY url ORDER BY day), day) > 61 THEN 1 ELSE 0 END AS new
      FROM d),
s AS (SELECT *, sum(new) OVER (PARTITION BY url ORDER BY day ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT url, min(day) AS session_start, max(day) + 61 AS session_end, sum(n) AS n_sightings FROM s GROUP BY url, sid"""

# one micro-batch holds the whole table, so its as_of is the day of its latest completed sighting
STREAM_UPSERT_SQL = f"WITH {TYPED}, {LATEST}, {CLEAN}, " + _UPSERT_BODY.replace(
    "DATE '2025-06-15'", "(SELECT max(CAST(seen_at AS DATE)) FROM cs)") + " SELECT * FROM merged"

# the longest known name that a place equals or that a space follows in it
RECOVER_UNPLACED_SQL = f"""WITH {TYPED}, {FIRST}, {PLACES}, {_GEOCODE},
lost AS (SELECT p.place, count(*) AS n_postings, any_value(regexp_replace(lower(trim(p.place, {_WS})), '\\s+', ' ', 'g')) AS k
         FROM placed p JOIN geo USING (place) WHERE geo.c IS NULL GROUP BY p.place),
known AS (SELECT regexp_replace(lower(trim(name, {_WS})), '\\s+', ' ', 'g') AS town, rank, lat, lon FROM (
  SELECT place AS name, 1 AS rank, lat, lon FROM geocode_cache
  UNION ALL SELECT name, CASE WHEN qualifier IS NULL THEN 3 ELSE 2 END, lat, lon FROM gazetteer_places
  WHERE qualifier IS NULL OR qualifier = 'Region')),
hits AS (SELECT l.*, t.town, t.lat, t.lon, row_number() OVER (PARTITION BY place ORDER BY length(town) DESC, rank, lat, lon) AS rn
         FROM lost l LEFT JOIN known t ON town <> '' AND starts_with(k || ' ', town || ' '))
SELECT place, n_postings, town, lat, lon FROM hits WHERE rn = 1"""
