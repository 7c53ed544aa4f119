"""DuckDB statements for the read-log queries in ``logs.py``.

Days are computed from epoch seconds by integer arithmetic and timestamps are
converted to UTC explicitly, so the statements do not depend on the session
time zone.
"""

from __future__ import annotations

from itemflow.functions.text import STAMP


def _epoch(text: str) -> int:
    from datetime import datetime, timezone

    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


DAY_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER))"
DAY = f"strftime({DAY_DATE}, '%Y%m%d')"
USABLE = (
    "regexp_full_match(article_id, '[0-9]{15}') AND regexp_full_match(user_id, '[A-Za-z0-9_|-]+')"
)
BASE5 = rf"regexp_replace(channel, '(?s)^(.+?)(?:{STAMP}){{1,5}}$', '\1')"
BASE1 = rf"regexp_replace(channel, '(?s)^(.+?)(?:{STAMP}){{1,1}}$', '\1')"
URL_RE = r"/([A-Za-z]?[0-9]{15,})\.html"

DEDUPE_READ_LOG_SQL = "SELECT DISTINCT * FROM read_log"

READ_LOG_PREFERENCES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM read_log WHERE {USABLE})
SELECT user_id, article_id AS item_id, CAST(count(*) AS DOUBLE) AS pref FROM d GROUP BY 1, 2"""

READ_LOG_VALIDATION_SQL = """
SELECT *, CASE WHEN NOT coalesce(regexp_full_match(user_id, '[0-9a-f]{32}'), false) THEN 'user'
               WHEN NOT coalesce(regexp_full_match(article_id, '[0-9]{15}'), false) THEN 'article'
               WHEN epoch_s IS NULL THEN 'time' END AS reason
FROM read_log"""

LOOKBACK_PREFERENCES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM read_log WHERE {USABLE}
           AND {DAY_DATE} BETWEEN DATE '2024-04-08' AND DATE '2024-04-14')
SELECT user_id, article_id AS item_id, CAST(count(*) AS DOUBLE) AS pref FROM d GROUP BY 1, 2"""

NORMALIZE_COMPACT_TIMES_SQL = """
SELECT user_id, article_id, log_time,
       CASE WHEN length(log_time) >= 14 AND regexp_full_match(substr(log_time, 1, 14), '[0-9]{14}')
            THEN strftime(try_strptime(substr(log_time, 1, 14), '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S') END
         AS event_time
FROM read_log"""

PARSE_EVENT_TIMES_SQL = """
WITH p AS (
  SELECT article_id, publish_time,
         CASE WHEN length(publish_time) >= 19 AND regexp_full_match(substr(publish_time, 1, 19),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(publish_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS published_at
  FROM articles)
SELECT article_id, publish_time, published_at, published_at IS NOT NULL AS parse_ok FROM p"""

FORMAT_EVENT_TIMES_SQL = """
SELECT article_id, strftime(timezone('UTC', taken_down_at), '%Y-%m-%d %H:%M:%S') AS taken_down_text, reason
FROM takedowns"""

SANITIZE_TEXT_SQL = r"""
SELECT article_id, replace(replace(title, '\', ''), '''', '') AS title_clean FROM articles"""

FILTER_NUMERIC_IDS_SQL = """
SELECT article_id, regexp_full_match(article_id, '[-+]?[0-9]*') AS is_numeric, count(*) AS rows
FROM read_log WHERE article_id IS NOT NULL GROUP BY 1, 2"""

FILTER_VALID_IDS_SQL = """
SELECT user_id, coalesce(regexp_full_match(user_id, '[A-Za-z0-9_|-]*'), false) AS valid, count(*) AS rows
FROM read_log GROUP BY 1, 2"""

STRIP_DATE_SUFFIX_SQL = f"""
SELECT channel, {BASE1} AS base, count(*) AS rows FROM read_log WHERE channel IS NOT NULL GROUP BY 1, 2"""

CANONICAL_KEY_ROLLUP_SQL = f"""
WITH r AS (SELECT {BASE5} AS base_channel, count(*) AS rows, count(DISTINCT user_id) AS users
           FROM read_log WHERE channel IS NOT NULL GROUP BY 1)
SELECT r.base_channel, c.channel_name, c.kind, r.rows, r.users
FROM r LEFT JOIN channels c ON c.channel_code = r.base_channel"""

CHANNEL_DAILY_READS_SQL = f"""
WITH r AS (SELECT {DAY} AS day, {BASE5} AS base_channel, count(*) AS reads, count(DISTINCT user_id) AS users
           FROM read_log WHERE channel IS NOT NULL AND epoch_s IS NOT NULL GROUP BY 1, 2)
SELECT r.day, r.base_channel, c.channel_name, r.reads, r.users
FROM r LEFT JOIN channels c ON c.channel_code = r.base_channel"""

ITEMS_FROM_URLS_SQL = f"""
WITH x AS (SELECT CASE WHEN url <> '' AND regexp_matches(url, '{URL_RE}')
                       THEN regexp_extract(url, '{URL_RE}', 1) END AS item_id, user_id FROM read_log)
SELECT item_id, count(*) AS views, count(DISTINCT user_id) AS users FROM x
WHERE item_id IS NOT NULL GROUP BY 1"""

FILL_MISSING_COUNTS_SQL = """
SELECT a.article_id, coalesce(r.n, 0) AS reads
FROM articles a LEFT JOIN (SELECT article_id, count(*) AS n FROM read_log GROUP BY 1) r
  ON r.article_id = a.article_id"""

ARTICLE_READERS_SQL = """
WITH r AS (SELECT article_id, count(*) AS reads, count(DISTINCT user_id) AS readers, min(epoch_s) AS e
           FROM read_log WHERE article_id IS NOT NULL GROUP BY 1)
SELECT r.article_id, a.title, r.reads, r.readers, make_timestamp(r.e * 1000000) AS first_read
FROM r LEFT JOIN articles a ON a.article_id = r.article_id"""

DAILY_ACTIVITY_SQL = f"""
SELECT {DAY} AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT article_id) AS articles
FROM read_log WHERE epoch_s IS NOT NULL GROUP BY 1"""

DAY_OVER_DAY_SQL = f"""
WITH d AS ({DAILY_ACTIVITY_SQL}),
     p AS (SELECT day, events, strftime(strptime(day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS prev_day FROM d)
SELECT p.day, p.events, p.prev_day, coalesce(q.events, 0) AS prev_events,
       p.events - coalesce(q.events, 0) AS change
FROM p LEFT JOIN d q ON q.day = p.prev_day"""

_AS_OF = _epoch("2024-04-15 13:30:00")
DAY_TO_DATE_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS events, count(DISTINCT article_id) AS articles,
       coalesce(sum(CASE WHEN dwell_ms >= 0 THEN dwell_ms END), 0) AS dwell_ms_total
FROM read_log WHERE epoch_s >= {_AS_OF - _AS_OF % 86400} AND epoch_s <= {_AS_OF} GROUP BY 1"""

TEN_MINUTE_ACTIVITY_SQL = """
WITH b AS (SELECT make_timestamp((epoch_s - (((epoch_s % 600) + 600) % 600)) * 1000000) AS bucket_start, user_id
           FROM read_log WHERE epoch_s IS NOT NULL)
SELECT bucket_start, strftime(bucket_start, '%Y-%m-%d %H:%M:%S') AS bucket_text,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM b GROUP BY 1"""

USER_ACTIVITY_SPAN_SQL = f"""
WITH s AS (SELECT user_id, min({DAY_DATE}) AS f, max({DAY_DATE}) AS l, count(*) AS events
           FROM read_log WHERE epoch_s IS NOT NULL GROUP BY 1)
SELECT user_id, strftime(f, '%Y%m%d') AS first_day, strftime(l, '%Y%m%d') AS last_day,
       CAST(datediff('day', f, l) AS INTEGER) AS span_days, events
FROM s"""

LATE_ROWS_REPORT_SQL = f"""
WITH x AS (SELECT {DAY} AS day, (epoch_us(recv_ts) - epoch_s * 1000000) / 1e6 AS lateness
           FROM read_log WHERE epoch_s IS NOT NULL)
SELECT day, count(*) AS events, count(*) FILTER (WHERE lateness > 3600) AS late_rows,
       CAST(max(lateness) AS DOUBLE) AS max_lateness_s
FROM x GROUP BY 1"""

DAY_PARTITIONED_LOG_WRITE_SQL = f"""
SELECT CASE WHEN epoch_s IS NOT NULL THEN {DAY} END AS day, count(*) AS rows FROM read_log GROUP BY 1"""

STREAM_DEDUPE_SQL = DEDUPE_READ_LOG_SQL

STREAMING_READ_COUNTS_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM read_log WHERE article_id IS NOT NULL AND epoch_s IS NOT NULL)
SELECT {DAY} AS day, article_id, count(*) AS reads, count(DISTINCT user_id) AS users FROM d GROUP BY 1, 2"""

STREAMING_PREFERENCES_SQL = READ_LOG_PREFERENCES_SQL

TEN_MINUTE_ACTIVITY_STREAM_SQL = """
WITH b AS (SELECT make_timestamp((epoch_s - (((epoch_s % 600) + 600) % 600)) * 1000000) AS bucket_start, user_id
           FROM read_log WHERE epoch_s IS NOT NULL AND epoch_us(recv_ts) - epoch_s * 1000000 <= 3600000000)
SELECT bucket_start, strftime(bucket_start, '%Y-%m-%d %H:%M:%S') AS bucket_text,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM b GROUP BY 1"""
