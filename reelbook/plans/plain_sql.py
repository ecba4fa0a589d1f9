"""Plain-SQL statements of what the ledger jobs return, for DuckDB.

Each constant restates one job as directly as SQL allows: snapshots join
every year of a user's span with all rows added up to it, positions use
one window over the whole user, and so on.  The tests run them on DuckDB
over the same Parquet tables (registered as views under their table
names) and compare the rows with the Spark jobs, which compute the same
results in a different, scale-oriented way.
"""

# Site time texts and old-site dates, checked by pattern before parsing.
_SITE_TIME_OK = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"
_DOTTED_OK = r"regexp_full_match({c}, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')"


def site_year(c: str) -> str:
    """Year of a site time text; raises on malformed non-null text, like the job."""
    return (f"CAST(year(CASE WHEN {_SITE_TIME_OK.format(c=c)} THEN strptime({c}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN {c} IS NULL THEN NULL ELSE strptime('bad ' || {c}, '%Y') END) AS INT)")


def dotted_year(c: str) -> str:
    return (f"CAST(year(CASE WHEN {_DOTTED_OK.format(c=c)} THEN strptime({c}, '%d.%m.%Y') "
            f"WHEN {c} IS NULL THEN NULL ELSE strptime('bad ' || {c}, '%Y') END) AS INT)")


def digits_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INT) END"


WATCHLIST = "'Буду смотреть'"

RATINGS_CTE = f"""
ratings AS (
  SELECT user_id, {site_year('date_text')} AS added_year, title,
         {digits_int('year_text')} AS release_year, 1 AS seen
  FROM (SELECT DISTINCT user_id, date_text, title, year_text FROM vote_rows)
  WHERE regexp_full_match(year_text, '[0-9]+')
)"""

WATCH_CTES = f"""
watch AS (
  SELECT DISTINCT ON (export_id, row_no) export_id, user_id, row_no, date_text, title, year_text
  FROM list_rows WHERE list_title = {WATCHLIST}
),
watch_ordered AS (
  SELECT w.*, row_number() OVER (
           PARTITION BY w.user_id, w.title, w.year_text
           ORDER BY f.exported_at ASC NULLS LAST, w.export_id, w.row_no) AS rn
  FROM watch w LEFT JOIN export_files f ON f.export_id = w.export_id
),
kept AS (
  SELECT user_id, export_id, row_no, title, year_text, {site_year('date_text')} AS added_year
  FROM watch_ordered WHERE rn = 1
)"""

LEGACY_CTES = f"""
legacy_base AS (
  SELECT l.*, f.exported_at, l.year_text || '-' || l.movie AS base_key
  FROM legacy_rows l LEFT JOIN export_files f ON f.export_id = l.export_id
),
legacy_occ AS (
  SELECT *, CASE WHEN base_key IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY user_id, base_key
           ORDER BY exported_at ASC NULLS LAST, export_id, row_no) - 1 AS INT) END AS occurrence
  FROM legacy_base
),
legacy_keys AS (
  SELECT *, CASE WHEN occurrence = 0 THEN base_key
                 ELSE base_key || '-' || nullif(orig_name, '') END AS match_key
  FROM legacy_occ
)"""

MATCH_CTES = f"""{WATCH_CTES},{LEGACY_CTES},
cur AS (
  SELECT user_id, year_text || '-' || title AS match_key, export_id AS current_export_id,
         row_no AS current_row_no, title, year_text AS current_year_text,
         added_year AS current_added_year
  FROM kept WHERE year_text || '-' || title IS NOT NULL
),
leg AS (
  SELECT user_id, match_key, export_id AS legacy_export_id, row_no AS legacy_row_no, movie,
         year_text AS legacy_year_text, date_added_kp
  FROM legacy_keys WHERE match_key IS NOT NULL
),
matched AS (
  SELECT coalesce(leg.user_id, cur.user_id) AS user_id,
         coalesce(leg.match_key, cur.match_key) AS match_key,
         CASE WHEN legacy_row_no IS NOT NULL AND current_row_no IS NOT NULL THEN 'both'
              WHEN legacy_row_no IS NOT NULL THEN 'legacy' ELSE 'current' END AS side,
         leg.*, cur.* EXCLUDE (user_id, match_key)
  FROM leg FULL OUTER JOIN cur ON leg.user_id = cur.user_id AND leg.match_key = cur.match_key
),
pairs AS (
  SELECT user_id, side,
         CAST(coalesce(CASE WHEN legacy_row_no IS NOT NULL THEN {dotted_year('date_added_kp')} END,
                       current_added_year) AS INT) AS added_year,
         coalesce(title, movie) AS title,
         {digits_int('coalesce(current_year_text, legacy_year_text)')} AS release_year
  FROM matched
),
unseen AS (
  SELECT user_id, added_year, title, release_year, 0 AS seen, side FROM pairs
  WHERE release_year IS NOT NULL AND added_year IS NOT NULL
)"""

LEDGER_CTES = f"""{RATINGS_CTE},{MATCH_CTES},
ledger AS (
  SELECT user_id, added_year, title, release_year, seen FROM ratings
  UNION ALL
  SELECT user_id, added_year, title, release_year, seen FROM unseen
)"""

NORMALIZE_RATINGS = f"WITH {RATINGS_CTE} SELECT * FROM ratings"

RECONCILE_WATCHLISTS = f"""WITH {MATCH_CTES}
SELECT user_id, added_year, title, release_year, seen FROM unseen"""

BUILD_LEDGER = f"WITH {LEDGER_CTES} SELECT * FROM ledger"

_SPINE = """
bounds AS (SELECT user_id, min(added_year) AS lo, max(added_year) AS hi FROM ledger GROUP BY user_id),
spine AS (SELECT user_id, CAST(unnest(range(lo, hi + 1)) AS INT) AS as_of_year FROM bounds)"""

YEARLY_SNAPSHOTS = f"""WITH {LEDGER_CTES},{_SPINE}
SELECT s.user_id, s.as_of_year, l.release_year, count(*)::BIGINT AS total,
       sum(l.seen)::BIGINT AS seen, (count(*) - sum(l.seen))::BIGINT AS unseen
FROM spine s JOIN ledger l ON l.user_id = s.user_id AND l.added_year <= s.as_of_year
GROUP BY s.user_id, s.as_of_year, l.release_year"""

SNAPSHOT_AS_OF = f"""WITH {LEDGER_CTES}
SELECT user_id, 2022 AS as_of_year, release_year, count(*)::BIGINT AS total,
       sum(seen)::BIGINT AS seen, (count(*) - sum(seen))::BIGINT AS unseen
FROM ledger WHERE added_year <= 2022 GROUP BY user_id, release_year"""

BACKLOG_BY_ADDED_YEAR = f"""WITH {LEDGER_CTES}
SELECT user_id, added_year, count(*)::BIGINT AS total, sum(seen)::BIGINT AS seen,
       (count(*) - sum(seen))::BIGINT AS unseen
FROM ledger GROUP BY user_id, added_year"""

STATUS_BY_RELEASE_YEAR = f"""WITH {LEDGER_CTES}
SELECT user_id, release_year, count(*)::BIGINT AS total, sum(seen)::BIGINT AS seen,
       (count(*) - sum(seen))::BIGINT AS unseen
FROM ledger GROUP BY user_id, release_year"""

REPORT_BOUNDS = f"""WITH {LEDGER_CTES}
SELECT user_id, min(added_year) AS first_added_year, max(added_year) AS last_added_year,
       min(release_year) AS oldest_release_year
FROM ledger GROUP BY user_id"""

UNSEEN_VALUE_COUNTS = f"""WITH {LEDGER_CTES}
SELECT user_id, release_year, count(*)::BIGINT AS unseen
FROM ledger WHERE seen = 0 GROUP BY user_id, release_year
ORDER BY user_id, unseen DESC, release_year"""

SNAPSHOT_SERIES_LONG = f"""WITH snaps AS ({YEARLY_SNAPSHOTS})
SELECT user_id, as_of_year, release_year, 'seen' AS status, seen AS n FROM snaps
UNION ALL
SELECT user_id, as_of_year, release_year, 'unseen' AS status, unseen AS n FROM snaps"""

YEAR_SPINE = f"""WITH {LEDGER_CTES},{_SPINE}
SELECT s.user_id, s.as_of_year AS year,
       (SELECT count(*) FROM ledger l WHERE l.user_id = s.user_id AND l.added_year = s.as_of_year)::BIGINT
         AS rows_added
FROM spine s"""

CUMULATIVE_STATUS = f"""WITH {LEDGER_CTES},{_SPINE}
SELECT s.user_id, s.as_of_year, count(*)::BIGINT AS total, sum(l.seen)::BIGINT AS seen,
       (count(*) - sum(l.seen))::BIGINT AS unseen
FROM spine s JOIN ledger l ON l.user_id = s.user_id AND l.added_year <= s.as_of_year
GROUP BY s.user_id, s.as_of_year"""

RATING_SNAPSHOTS = f"""WITH {RATINGS_CTE},
ledger AS (SELECT user_id, added_year, title, release_year, seen FROM ratings),{_SPINE}
SELECT s.user_id, s.as_of_year, l.release_year, count(*)::BIGINT AS total,
       sum(l.seen)::BIGINT AS seen, (count(*) - sum(l.seen))::BIGINT AS unseen
FROM spine s JOIN ledger l ON l.user_id = s.user_id AND l.added_year <= s.as_of_year
GROUP BY s.user_id, s.as_of_year, l.release_year"""

ALL_USERS_SNAPSHOTS = f"""WITH {LEDGER_CTES},
years AS (SELECT CAST(unnest(range(min(added_year), max(added_year) + 1)) AS INT) AS as_of_year FROM ledger)
SELECT y.as_of_year, l.release_year, count(*)::BIGINT AS total, sum(l.seen)::BIGINT AS seen,
       (count(*) - sum(l.seen))::BIGINT AS unseen
FROM years y JOIN ledger l ON l.added_year <= y.as_of_year
GROUP BY y.as_of_year, l.release_year"""

SNAPSHOT_DELTAS = f"""WITH snaps AS ({YEARLY_SNAPSHOTS})
SELECT a.user_id, a.as_of_year, a.release_year,
       (a.total - coalesce(b.total, 0))::BIGINT AS added,
       (a.seen - coalesce(b.seen, 0))::BIGINT AS seen_added,
       (a.unseen - coalesce(b.unseen, 0))::BIGINT AS unseen_added
FROM snaps a LEFT JOIN snaps b ON a.user_id = b.user_id AND a.release_year = b.release_year
  AND b.as_of_year = a.as_of_year - 1"""

RATED_AND_LISTED = f"""WITH {LEDGER_CTES}
SELECT user_id, title, release_year, sum(seen)::BIGINT AS seen_rows,
       sum(1 - seen)::BIGINT AS unseen_rows,
       CAST(min(added_year) FILTER (WHERE seen = 1) AS INT) AS first_seen_year
FROM ledger WHERE title IS NOT NULL GROUP BY user_id, title, release_year
HAVING sum(seen) > 0 AND sum(1 - seen) > 0"""

WATCH_DELAY = f"""WITH {LEDGER_CTES}
SELECT user_id, title, release_year,
       CAST(min(added_year) FILTER (WHERE seen = 0) AS INT) AS listed_year,
       CAST(min(added_year) FILTER (WHERE seen = 1) AS INT) AS rated_year,
       CAST(min(added_year) FILTER (WHERE seen = 1) - min(added_year) FILTER (WHERE seen = 0) AS INT) AS delay
FROM ledger WHERE title IS NOT NULL GROUP BY user_id, title, release_year
HAVING sum(seen) > 0 AND sum(1 - seen) > 0"""

DUPLICATE_RATINGS = f"""WITH {RATINGS_CTE}
SELECT user_id, title, release_year, count(*)::BIGINT AS ratings,
       min(added_year) AS first_year, max(added_year) AS last_year
FROM ratings WHERE title IS NOT NULL GROUP BY user_id, title, release_year HAVING count(*) >= 2"""

BACKLOG_AGE_PROFILE = f"""WITH {LEDGER_CTES},{_SPINE}
SELECT s.user_id, s.as_of_year, CAST(s.as_of_year - l.added_year AS INT) AS age, count(*)::BIGINT AS unseen
FROM spine s JOIN ledger l ON l.user_id = s.user_id AND l.added_year <= s.as_of_year AND l.seen = 0
GROUP BY ALL"""

TOP_BACKLOG_USERS = f"""WITH {LEDGER_CTES},
per_user AS (SELECT user_id, sum(1 - seen)::BIGINT AS unseen, count(*)::BIGINT AS total
             FROM ledger GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY unseen DESC, user_id) AS INT) AS rank, user_id, unseen, total
FROM per_user ORDER BY unseen DESC, user_id LIMIT 10"""

ACTIVITY_BY_YEAR = f"""WITH {LEDGER_CTES}
SELECT user_id, added_year AS year, sum(seen)::BIGINT AS rated, sum(1 - seen)::BIGINT AS listed,
       (sum(1 - seen) - sum(seen))::BIGINT AS net_backlog
FROM ledger GROUP BY user_id, added_year"""

SNAPSHOT_SCALE = f"""WITH {LEDGER_CTES},
per_year AS (SELECT user_id, release_year, count(*) AS total FROM ledger GROUP BY ALL)
SELECT user_id, min(release_year) AS oldest_release_year, CAST(year(current_date) AS INT) AS current_year,
       max(total)::BIGINT AS max_total
FROM per_year GROUP BY user_id"""

MOST_WANTED_FILMS = f"""WITH {LEDGER_CTES},
films AS (SELECT title, release_year, count(DISTINCT user_id)::BIGINT AS users
          FROM ledger WHERE seen = 0 AND title IS NOT NULL GROUP BY title, release_year)
SELECT CAST(row_number() OVER (ORDER BY users DESC, title, release_year) AS INT) AS rank,
       title, release_year, users
FROM films ORDER BY users DESC, title, release_year LIMIT 20"""

LEDGER_PREVIEW = f"""WITH {LEDGER_CTES},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id
             ORDER BY title ASC NULLS LAST, added_year, release_year, seen) AS INT) AS pos FROM ledger)
SELECT user_id, pos, added_year, title, release_year, seen FROM ranked WHERE pos <= 15"""

LEDGER_BY_RELEASE_YEAR = f"""WITH {LEDGER_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id
         ORDER BY release_year, added_year, title ASC NULLS LAST, seen) AS pos,
       added_year, title, release_year, seen
FROM ledger"""

# Watchlist and legacy steps -------------------------------------------------

FILTER_WATCHLIST = f"""SELECT DISTINCT ON (export_id, row_no) export_id, user_id, row_no, date_text, title, year_text
FROM list_rows WHERE list_title = {WATCHLIST}"""

DEDUP_WATCHLIST_KEEP_FIRST = f"""WITH {WATCH_CTES}
SELECT user_id, export_id, row_no, title, year_text, added_year FROM kept"""

BLANK_WATCHLIST_ROWS = f"""WITH {WATCH_CTES}
SELECT user_id, export_id, row_no, title, year_text, added_year FROM kept
WHERE title IS NULL OR year_text IS NULL"""

COMPOSITE_MATCH_KEYS = f"""WITH {WATCH_CTES}
SELECT user_id, export_id, row_no, year_text || '-' || title AS match_key FROM kept"""

OCCURRENCE_NUMBER = f"""WITH {LEGACY_CTES}
SELECT export_id, row_no, user_id, base_key AS match_key, occurrence FROM legacy_occ
WHERE base_key IS NOT NULL"""

REPEATED_LEGACY_KEYS = f"""WITH {LEGACY_CTES}
SELECT user_id, count(*)::BIGINT AS repeated_rows, count(DISTINCT base_key)::BIGINT AS repeated_keys
FROM legacy_occ WHERE occurrence > 0 GROUP BY user_id"""

DISAMBIGUATE_LEGACY_KEYS = f"""WITH {LEGACY_CTES}
SELECT export_id, row_no, user_id, match_key FROM legacy_keys"""

DROPPED_LEGACY_COLLISIONS = f"""WITH {LEGACY_CTES}
SELECT export_id, row_no, user_id, movie, year_text, occurrence FROM legacy_occ
WHERE occurrence > 0 AND coalesce(orig_name, '') = ''"""

OUTER_MATCH_WATCHLISTS = f"""WITH {MATCH_CTES}
SELECT user_id, match_key, side, legacy_export_id, legacy_row_no, current_export_id, current_row_no
FROM matched"""

RESTORED_ADDED_DATES = f"""WITH {MATCH_CTES}
SELECT user_id, match_key, {dotted_year('date_added_kp')} AS legacy_year,
       current_added_year AS current_year,
       CAST(current_added_year - {dotted_year('date_added_kp')} AS INT) AS shift
FROM matched WHERE side = 'both'"""

LEGACY_DATE_SOURCES = f"""WITH {MATCH_CTES}
SELECT user_id, count(*) FILTER (WHERE side = 'both')::BIGINT AS from_both,
       count(*) FILTER (WHERE side = 'legacy')::BIGINT AS legacy_only,
       count(*) FILTER (WHERE side = 'current')::BIGINT AS current_only
FROM unseen GROUP BY user_id"""

MATCH_RATE_BY_USER = f"""WITH {MATCH_CTES},
c AS (SELECT user_id, count(*) FILTER (WHERE side = 'current')::BIGINT AS current_only,
             count(*) FILTER (WHERE side = 'legacy')::BIGINT AS legacy_only,
             count(*) FILTER (WHERE side = 'both')::BIGINT AS "both"
      FROM matched GROUP BY user_id)
SELECT user_id, current_only, legacy_only, "both",
       CASE WHEN "both" + current_only > 0 THEN "both" / ("both" + current_only) END AS matched_share
FROM c"""

NEAR_MISS_TITLES = f"""WITH {MATCH_CTES},
loose AS (
  SELECT user_id, side, match_key,
         coalesce(legacy_year_text, current_year_text) || '-' || lower(regexp_replace(
           replace(nfc_normalize(substr(match_key, length(coalesce(legacy_year_text, current_year_text)) + 2)),
                   chr(160), ' '),
           '^\\s+|\\s+$', '', 'g')) AS k
  FROM matched WHERE side <> 'both')
SELECT l.user_id, l.match_key AS legacy_key, c.match_key AS current_key
FROM loose l JOIN loose c ON l.user_id = c.user_id AND l.k = c.k
WHERE l.side = 'legacy' AND c.side = 'current'"""

LEGACY_ONLY_FILMS = f"""WITH {RATINGS_CTE},{MATCH_CTES},
rated AS (SELECT DISTINCT user_id, title, release_year FROM ratings)
SELECT m.user_id, m.legacy_export_id, m.legacy_row_no, m.movie, m.legacy_year_text AS year_text,
       (r.user_id IS NOT NULL) AS rated
FROM matched m LEFT JOIN rated r ON r.user_id = m.user_id AND r.title = m.movie
  AND r.release_year = {digits_int('m.legacy_year_text')}
WHERE m.side = 'legacy'"""

DROPPED_SERIES_ROWS = f"""WITH {WATCH_CTES},
r AS (SELECT user_id, count(*)::BIGINT AS n FROM (SELECT DISTINCT user_id, date_text, title, year_text FROM vote_rows)
      WHERE NOT coalesce(regexp_full_match(year_text, '[0-9]+'), false) GROUP BY user_id),
w AS (SELECT user_id, count(*)::BIGINT AS n FROM kept
      WHERE title IS NOT NULL AND NOT coalesce(regexp_full_match(year_text, '[0-9]+'), false) GROUP BY user_id)
SELECT coalesce(r.user_id, w.user_id) AS user_id, coalesce(r.n, 0) AS rating_rows,
       coalesce(w.n, 0) AS watchlist_rows
FROM r FULL OUTER JOIN w ON r.user_id = w.user_id"""

# Loaders and file checks ----------------------------------------------------


def _site_ts(c: str) -> str:
    return f"CASE WHEN {_SITE_TIME_OK.format(c=c)} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _dotted_date(c: str) -> str:
    return f"CAST(CASE WHEN {_DOTTED_OK.format(c=c)} THEN try_strptime({c}, '%d.%m.%Y') END AS DATE)"


LOAD_VOTE_EXPORTS = f"""SELECT v.export_id, v.user_id, v.row_no, {_site_ts('v.date_text')} AS rated_at,
       v.title, v.year_text,
       CASE WHEN {digits_int('v.score')} BETWEEN 1 AND 10 THEN {digits_int('v.score')} END AS score
FROM vote_rows v JOIN export_files f ON f.export_id = v.export_id AND f.kind = 'votes'
WHERE {_site_ts('v.date_text')} IS NOT NULL"""

LOAD_LIST_EXPORTS = f"""SELECT DISTINCT ON (l.export_id, l.row_no) l.export_id, l.user_id, l.row_no, l.list_title,
       {_site_ts('l.date_text')} AS listed_at, l.title, l.year_text,
       l.list_title = {WATCHLIST} AS is_watchlist
FROM list_rows l JOIN export_files f ON f.export_id = l.export_id AND f.kind = 'lists'
WHERE {_site_ts('l.date_text')} IS NOT NULL"""

LOAD_LEGACY_ROWS = f"""SELECT export_id, user_id, row_no, movie,
       CASE WHEN date_added_kp IS NULL THEN NULL ELSE
         CAST(CASE WHEN {_DOTTED_OK.format(c='date_added_kp')} THEN strptime(date_added_kp, '%d.%m.%Y')
              ELSE strptime('bad ' || date_added_kp, '%Y') END AS DATE) END AS added_on,
       year_text, nullif(orig_name, '') AS orig_name, {digits_int('number')} AS rank
FROM legacy_rows"""

_FILE_ROWS = f"""
v AS (SELECT export_id, 'votes' AS kind, row_no, count(*) AS copies,
             max(CAST(title IS NULL AS INT)) AS blank, 0 AS watch,
             max(CAST({_site_ts('date_text')} IS NULL AS INT)) AS bad
      FROM vote_rows GROUP BY export_id, row_no),
l AS (SELECT export_id, 'lists' AS kind, row_no, count(*) AS copies,
             max(CAST(title IS NULL AS INT)) AS blank,
             max(CAST(coalesce(list_title = {WATCHLIST}, false) AS INT)) AS watch,
             max(CAST({_site_ts('date_text')} IS NULL AS INT)) AS bad
      FROM list_rows GROUP BY export_id, row_no),
g AS (SELECT export_id, 'legacy' AS kind, row_no, count(*) AS copies,
             max(CAST(movie IS NULL AS INT)) AS blank, 0 AS watch,
             max(CAST({_dotted_date('date_added_kp')} IS NULL AS INT)) AS bad
      FROM legacy_rows GROUP BY export_id, row_no),
per_file AS (SELECT export_id, kind, count(*) AS rows, sum(copies) - count(*) AS replayed_rows,
                    sum(blank) AS blank_rows, sum(watch) AS watchlist_rows, sum(bad) AS bad_dates
             FROM (SELECT * FROM v UNION ALL SELECT * FROM l UNION ALL SELECT * FROM g)
             GROUP BY export_id, kind)"""

EXPORT_FILE_REPORT = f"""WITH {_FILE_ROWS}
SELECT f.export_id, f.user_id, f.kind, coalesce(p.rows, 0)::BIGINT AS rows,
       coalesce(p.replayed_rows, 0)::BIGINT AS replayed_rows,
       coalesce(p.blank_rows, 0)::BIGINT AS blank_rows,
       coalesce(p.watchlist_rows, 0)::BIGINT AS watchlist_rows,
       coalesce(p.bad_dates, 0)::BIGINT AS bad_dates
FROM export_files f LEFT JOIN per_file p ON p.export_id = f.export_id AND p.kind = f.kind"""

LATE_EXPORT_FILES = """SELECT f.export_id, f.user_id, f.kind, count(*)::BIGINT AS newer_files,
       CAST(floor((epoch_us(f.received_at) - epoch_us(f.exported_at)) / 86400000000) AS BIGINT) AS delay_days
FROM export_files f JOIN export_files g ON g.user_id = f.user_id AND g.kind = f.kind
  AND (g.exported_at > f.exported_at OR (g.exported_at = f.exported_at AND g.export_id > f.export_id))
  AND g.received_at < f.received_at
GROUP BY f.export_id, f.user_id, f.kind, f.received_at, f.exported_at"""

REPLAYED_EXPORT_ROWS = """WITH per_row AS (SELECT export_id, row_no, min(user_id) AS user_id, count(*) AS n
                 FROM list_rows GROUP BY export_id, row_no)
SELECT export_id, min(user_id) AS user_id, max(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS extra_rows
FROM per_row GROUP BY export_id HAVING max(n) > 1"""

UNPARSEABLE_DATES = f"""
SELECT DISTINCT 'vote_rows' AS source, export_id, row_no, user_id, date_text, NULL::VARCHAR AS list_title
FROM vote_rows WHERE {_site_ts('date_text')} IS NULL
UNION ALL
SELECT DISTINCT ON (export_id, row_no) 'list_rows', export_id, row_no, user_id, date_text, list_title
FROM list_rows WHERE {_site_ts('date_text')} IS NULL
UNION ALL
SELECT DISTINCT 'legacy_rows', export_id, row_no, user_id, date_added_kp, NULL
FROM legacy_rows WHERE {_dotted_date('date_added_kp')} IS NULL"""

LIST_NAME_CENSUS = f"""SELECT list_title, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
       list_title = {WATCHLIST} AS is_watchlist
FROM (SELECT DISTINCT ON (export_id, row_no) * FROM list_rows) GROUP BY list_title"""

DOUBLED_WATCHLIST_EXPORTS = f"""WITH w AS (SELECT DISTINCT ON (export_id, row_no) * FROM list_rows WHERE list_title = {WATCHLIST})
SELECT export_id, min(user_id) AS user_id, count(*)::BIGINT AS watch_rows,
       count(DISTINCT (title, year_text))::BIGINT AS distinct_films,
       (count(*) - count(DISTINCT (title, year_text)))::BIGINT AS repeated_rows
FROM w GROUP BY export_id"""

_YEAR_TEXTS = """(SELECT year_text FROM vote_rows UNION ALL SELECT year_text FROM list_rows
   UNION ALL SELECT year_text FROM legacy_rows)"""

COERCE_YEAR_TEXT = f"""SELECT year_text, {digits_int('year_text')} AS release_year, count(*)::BIGINT AS rows
FROM {_YEAR_TEXTS} WHERE year_text IS NOT NULL GROUP BY year_text"""

YEAR_RANGE_MIDPOINT = f"""SELECT year_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]+') THEN TRY_CAST(year_text AS INT)
            WHEN length(substr(year_text, 1, 4)) = 4 AND regexp_full_match(substr(year_text, 1, 4), '[0-9]+')
                 AND regexp_full_match(substr(year_text, 6), '[0-9]+')
            THEN TRY_CAST(floor((TRY_CAST(substr(year_text, 1, 4) AS BIGINT)
                                 + TRY_CAST(substr(year_text, 6) AS BIGINT)) / 2) AS INT) END AS midpoint
FROM (SELECT DISTINCT year_text FROM {_YEAR_TEXTS} WHERE year_text IS NOT NULL)"""

# Backlog as it stood: each film waits as unseen from its first listing
# until its first rating year, then counts as seen.
HISTORICAL_BACKLOG_SNAPSHOTS = f"""WITH {LEDGER_CTES},
films AS (
  SELECT user_id, title, release_year,
         min(added_year) FILTER (WHERE seen = 0) AS listed_year,
         min(added_year) FILTER (WHERE seen = 1) AS rated_year
  FROM ledger WHERE title IS NOT NULL AND added_year IS NOT NULL
  GROUP BY user_id, title, release_year
),
placed AS (
  SELECT *, least(coalesce(listed_year, rated_year), coalesce(rated_year, listed_year)) AS first_year
  FROM films
),
bounds AS (
  SELECT user_id, min(added_year) AS lo, max(added_year) AS hi FROM ledger
  WHERE title IS NOT NULL AND added_year IS NOT NULL GROUP BY user_id
),
spine AS (SELECT user_id, CAST(unnest(range(lo, hi + 1)) AS INT) AS as_of_year FROM bounds)
SELECT s.user_id, s.as_of_year, p.release_year, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE p.rated_year <= s.as_of_year)::BIGINT AS seen,
       count(*) FILTER (WHERE p.rated_year IS NULL OR p.rated_year > s.as_of_year)::BIGINT AS unseen
FROM spine s JOIN placed p ON p.user_id = s.user_id AND p.first_year <= s.as_of_year
GROUP BY s.user_id, s.as_of_year, p.release_year"""

# Watchlist films of each list file against the user's previous list file.
LIST_FILE_OVERLAP = f"""WITH files AS (
  SELECT export_id, user_id, exported_at,
         lag(export_id) OVER (PARTITION BY user_id ORDER BY exported_at ASC NULLS LAST, export_id)
           AS prev_export_id
  FROM export_files WHERE kind = 'lists'
),
films AS (
  SELECT DISTINCT export_id, title, year_text FROM list_rows
  WHERE list_title = {WATCHLIST} AND title IS NOT NULL AND year_text IS NOT NULL
),
per_file AS (
  SELECT f.export_id,
         count(m.title) AS films,
         count(m.title) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM films p WHERE p.export_id = f.prev_export_id
             AND p.title = m.title AND p.year_text = m.year_text)) AS entered
  FROM files f LEFT JOIN films m ON m.export_id = f.export_id
  GROUP BY f.export_id
),
gone AS (
  SELECT f.export_id, count(*) AS left_films
  FROM files f JOIN films p ON p.export_id = f.prev_export_id
  WHERE NOT EXISTS (SELECT 1 FROM films m WHERE m.export_id = f.export_id
                      AND m.title = p.title AND m.year_text = p.year_text)
  GROUP BY f.export_id
)
SELECT f.user_id, f.export_id, f.exported_at, f.prev_export_id,
       pf.films::BIGINT AS films, (pf.films - pf.entered)::BIGINT AS repeated,
       pf.entered::BIGINT AS new_films, coalesce(g.left_films, 0)::BIGINT AS not_repeated
FROM files f JOIN per_file pf USING (export_id) LEFT JOIN gone g USING (export_id)"""

_SCORE_COUNTS = ",\n       ".join(
    f"count(*) FILTER (WHERE score = {s})::BIGINT AS score_{s}" for s in range(1, 11))

# Scores per user and rating year, one row per distinct rating.
RATING_SCORE_PROFILE = f"""WITH ratings AS (
  SELECT user_id, date_text, title, year_text,
         max(CASE WHEN regexp_full_match(score, '10|[1-9]') THEN CAST(score AS INT) END) AS score
  FROM vote_rows WHERE title IS NOT NULL
  GROUP BY user_id, date_text, title, year_text
),
dated AS (
  SELECT *, CAST(year({_site_ts('date_text')}) AS INT) AS rated_year
  FROM ratings
),
per_year AS (
  SELECT user_id, rated_year, count(*)::BIGINT AS ratings, count(score)::BIGINT AS scored,
         avg(score) AS mean_score,
       {_SCORE_COUNTS}
  FROM dated WHERE rated_year IS NOT NULL GROUP BY user_id, rated_year
)
SELECT user_id, rated_year, ratings, scored, mean_score,
       mean_score - lag(mean_score) OVER (PARTITION BY user_id ORDER BY rated_year) AS mean_change,
       {", ".join(f"score_{s}" for s in range(1, 11))}
FROM per_year"""

# Films on one of two consecutive full snapshots of a user's watchlist.
LIST_CHURN = """WITH pairs AS (
  SELECT user_id, snapshot_id AS from_snapshot_id,
         lead(snapshot_id) OVER (PARTITION BY user_id ORDER BY taken_at, snapshot_id) AS to_snapshot_id
  FROM (SELECT DISTINCT * FROM list_snapshots)
),
films AS (SELECT DISTINCT ON (snapshot_id, film_id) snapshot_id, film_id, title, year_text FROM snapshot_films)
SELECT user_id, from_snapshot_id, to_snapshot_id, film_id, 'entered' AS change, title, year_text
FROM pairs p JOIN films f ON f.snapshot_id = p.to_snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM films o WHERE o.snapshot_id = p.from_snapshot_id AND o.film_id = f.film_id)
UNION ALL
SELECT user_id, from_snapshot_id, to_snapshot_id, film_id, 'left' AS change, title, year_text
FROM pairs p JOIN films f ON f.snapshot_id = p.from_snapshot_id
WHERE to_snapshot_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM films o WHERE o.snapshot_id = p.to_snapshot_id AND o.film_id = f.film_id)"""

# Share of listed films that still wait after each number of years.
WATCHLIST_SURVIVAL = f"""WITH {LEDGER_CTES},
listed AS (
  SELECT user_id, title, release_year, min(added_year) AS listed_year
  FROM ledger WHERE seen = 0 AND title IS NOT NULL GROUP BY ALL
),
films AS (
  SELECT l.user_id, l.listed_year,
         (SELECT min(added_year) FROM ledger s WHERE s.seen = 1 AND s.user_id = l.user_id AND s.title = l.title
            AND s.release_year = l.release_year AND s.added_year >= l.listed_year) AS watched_year,
         (SELECT max(added_year) FROM ledger a WHERE a.user_id = l.user_id) AS last_year
  FROM listed l
),
waits AS (
  SELECT user_id, coalesce(watched_year, last_year) - listed_year AS wait, watched_year IS NOT NULL AS watched FROM films
),
ages AS (SELECT user_id, CAST(unnest(range(0, max(wait) + 1)) AS INT) AS age FROM waits GROUP BY user_id),
counts AS (
  SELECT a.user_id, a.age, count(*)::BIGINT AS at_risk,
         count(*) FILTER (WHERE w.watched AND w.wait = a.age)::BIGINT AS watched
  FROM ages a JOIN waits w ON w.user_id = a.user_id AND w.wait >= a.age GROUP BY a.user_id, a.age
)
SELECT user_id, age, at_risk, watched,
       product(1 - watched / at_risk) OVER (PARTITION BY user_id ORDER BY age) AS unwatched_share
FROM counts"""

INPUT_ROW_AUDIT = f"""WITH {MATCH_CTES},
vote_lines AS (
  SELECT DISTINCT ON (v.export_id, v.row_no) v.*, f.exported_at
  FROM vote_rows v LEFT JOIN export_files f ON f.export_id = v.export_id
),
vote_fates AS (
  SELECT 'votes' AS source, export_id, row_no, user_id,
         CASE WHEN row_number() OVER (PARTITION BY user_id, date_text, title, year_text
                                      ORDER BY exported_at ASC NULLS LAST, export_id, row_no) > 1 THEN 'repeat'
              WHEN NOT coalesce(regexp_full_match(year_text, '[0-9]+'), false) THEN 'no_year' ELSE 'kept' END AS fate
  FROM vote_lines
),
pair_fates AS (
  SELECT legacy_export_id, legacy_row_no, current_export_id, current_row_no,
         coalesce(regexp_full_match(coalesce(current_year_text, legacy_year_text), '[0-9]+'), false) AS has_year,
         legacy_row_no IS NOT NULL AND date_added_kp IS NOT NULL OR current_added_year IS NOT NULL AS has_date
  FROM matched
),
list_fates AS (
  SELECT 'lists' AS source, l.export_id, l.row_no, l.user_id,
         CASE WHEN EXISTS (FROM pair_fates p WHERE p.current_export_id = l.export_id AND p.current_row_no = l.row_no
                           AND has_year AND has_date) THEN 'kept'
              WHEN l.list_title <> {WATCHLIST} THEN 'other_list'
              WHEN NOT EXISTS (FROM kept k WHERE k.export_id = l.export_id AND k.row_no = l.row_no) THEN 'repeat'
              WHEN l.title IS NULL OR l.year_text IS NULL THEN 'no_key'
              WHEN NOT regexp_full_match(l.year_text, '[0-9]+') THEN 'no_year' ELSE 'no_date' END AS fate
  FROM (SELECT DISTINCT ON (export_id, row_no) * FROM list_rows) l
),
legacy_fates AS (
  SELECT DISTINCT ON (k.export_id, k.row_no) 'legacy' AS source, k.export_id, k.row_no, k.user_id,
         CASE WHEN k.match_key IS NULL THEN 'no_key' WHEN p.has_year AND p.has_date THEN 'kept'
              WHEN NOT p.has_year THEN 'no_year' ELSE 'no_date' END AS fate
  FROM legacy_keys k LEFT JOIN pair_fates p ON p.legacy_export_id = k.export_id AND p.legacy_row_no = k.row_no
  ORDER BY k.export_id, k.row_no, fate = 'kept' DESC
)
FROM vote_fates UNION ALL FROM list_fates UNION ALL FROM legacy_fates"""

# Each film's runs of consecutive snapshots: a snapshot that holds it and has no such neighbour begins or ends one.
WATCHLIST_STAYS = f"""WITH snaps AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY taken_at, snapshot_id) AS n FROM list_snapshots
),
held AS (
  SELECT s.user_id, s.snapshot_id, s.taken_at, s.n, f.film_id, f.title, f.year_text
  FROM snaps s JOIN (SELECT DISTINCT * FROM snapshot_films) f ON f.snapshot_id = s.snapshot_id
),
begins AS (SELECT * FROM held h WHERE NOT EXISTS (
  SELECT 1 FROM held o WHERE o.user_id = h.user_id AND o.film_id = h.film_id AND o.n = h.n - 1)),
stays AS (
  SELECT b.user_id, b.film_id, b.snapshot_id AS first_snapshot_id, b.taken_at AS first_at, b.n AS n1,
         (SELECT min(h.n) FROM held h WHERE h.user_id = b.user_id AND h.film_id = b.film_id AND h.n >= b.n
          AND NOT EXISTS (SELECT 1 FROM held o WHERE o.user_id = h.user_id AND o.film_id = h.film_id AND o.n = h.n + 1)) AS n2
  FROM begins b
),
timed AS (
  SELECT s.*, l.taken_at AS last_at, x.taken_at AS left_at
  FROM stays s JOIN snaps l ON l.user_id = s.user_id AND l.n = s.n2
  LEFT JOIN snaps x ON x.user_id = s.user_id AND x.n = s.n2 + 1
),
ratings AS ({LOAD_VOTE_EXPORTS})
SELECT user_id, film_id, first_snapshot_id, first_at, last_at, (n2 - n1 + 1)::BIGINT AS snapshots, left_at,
       CASE WHEN left_at IS NULL THEN 'listed'
            WHEN EXISTS (SELECT 1 FROM ratings r JOIN held h ON h.title = r.title AND h.year_text = r.year_text
                         WHERE r.user_id = t.user_id AND h.user_id = t.user_id AND h.film_id = t.film_id
                           AND h.n BETWEEN t.n1 AND t.n2 AND r.rated_at BETWEEN t.last_at AND t.left_at) THEN 'rated'
            ELSE 'dropped' END AS outcome
FROM timed t"""

ENTRY_SESSIONS = f"""WITH entries AS (
  SELECT DISTINCT user_id, 'rated' AS kind, rated_at AS moment, title, year_text FROM ({LOAD_VOTE_EXPORTS})
  UNION ALL
  SELECT DISTINCT user_id, 'listed' AS kind, listed_at AS moment, title, year_text FROM ({LOAD_LIST_EXPORTS}) WHERE is_watchlist
),
marked AS (
  SELECT *, moment - lag(moment) OVER (PARTITION BY user_id, kind ORDER BY moment) <= INTERVAL 60 MINUTE AS goes_on FROM entries
),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
    PARTITION BY user_id, kind ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, kind, min(moment) AS started_at, max(moment) AS ended_at, count(*)::BIGINT AS entries
FROM numbered GROUP BY user_id, kind, session"""


def _loose_title(c: str) -> str:
    return f"lower(regexp_replace(replace(nfc_normalize({c}), chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"


RESOLVE_FILM_IDS = f"""WITH lines AS (
  SELECT DISTINCT 'votes' AS source, export_id, row_no, user_id, title, year_text FROM vote_rows
  UNION ALL
  SELECT DISTINCT 'lists', export_id, row_no, user_id, title, year_text FROM list_rows
  UNION ALL
  SELECT DISTINCT 'legacy', export_id, row_no, user_id, movie, year_text FROM legacy_rows
),
films AS (SELECT DISTINCT film_id, {_loose_title('title')} AS t, left(year_text, 4) AS y FROM snapshot_films)
SELECT source, export_id, row_no, user_id, CASE WHEN count(film_id) = 1 THEN min(film_id) END AS film_id,
       count(film_id)::BIGINT AS candidates
FROM lines l LEFT JOIN films f ON f.t = {_loose_title('l.title')} AND f.y = left(l.year_text, 4)
GROUP BY source, export_id, row_no, user_id"""

FILMS_LISTED_TOGETHER = f"""WITH {MATCH_CTES},
listed AS (SELECT DISTINCT user_id, title, release_year FROM unseen WHERE title IS NOT NULL),
n AS (SELECT count(DISTINCT user_id) AS n FROM listed),
films AS (SELECT title, release_year, count(*) AS users FROM listed GROUP BY ALL)
SELECT a.title AS title_a, a.release_year AS release_year_a, b.title AS title_b, b.release_year AS release_year_b,
       count(*)::BIGINT AS users, count(*)::DOUBLE * any_value(n.n) / (any_value(fa.users) * any_value(fb.users)) AS lift
FROM listed a JOIN listed b ON a.user_id = b.user_id AND (a.title, a.release_year) < (b.title, b.release_year)
JOIN films fa ON fa.title = a.title AND fa.release_year = a.release_year
JOIN films fb ON fb.title = b.title AND fb.release_year = b.release_year, n
GROUP BY a.title, a.release_year, b.title, b.release_year
HAVING count(*) >= 2 AND 100 * count(*) >= 5 * any_value(n.n)"""
