"""DuckDB statements for the queries in ``serving.py``."""

from __future__ import annotations

from itemflow.plans.jobs_sql import _MIRROR, _log_prefs
from itemflow.plans.logs_sql import USABLE
from itemflow.plans.recommender_sql import CANONICAL_SIMILARITY_PAIRS_SQL, COSINE, PREFS, RECOMMEND_UNPRUNED_SQL, _scoring

_DEVICE = "regexp_full_match(user_id, '[A-Za-z0-9_|-]+')"

READING_VISITS_SQL = f"""
WITH used AS (SELECT DISTINCT * FROM read_log WHERE epoch_s IS NOT NULL AND {_DEVICE}),
  marked AS (SELECT user_id, epoch_s, article_id,
               CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 1800 THEN 0 ELSE 1 END AS begins
             FROM used),
  numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit FROM marked)
SELECT user_id, to_timestamp(min(epoch_s)) AS visit_start, to_timestamp(max(epoch_s)) AS visit_end, count(*) AS rows,
       count(DISTINCT CASE WHEN regexp_full_match(article_id, '[0-9]{{15}}') THEN article_id END) AS articles
FROM numbered GROUP BY user_id, visit"""

DEVICE_FEED_SQL = (
    "WITH"
    + _log_prefs()
    + COSINE
    + _MIRROR
    + f""",
  best AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) <= 5000),
  offered AS (SELECT article_id AS item_id, title, url FROM articles
              WHERE article_id NOT IN (SELECT article_id FROM takedowns)),
  scores AS (SELECT user_id, neighbor_id AS item_id, sum(pref * similarity) AS score FROM lp JOIN best USING (item_id) GROUP BY 1, 2),
  popular AS (SELECT item_id, count(user_id) AS holders FROM offered LEFT JOIN lp USING (item_id) GROUP BY 1),
  devices AS (SELECT DISTINCT user_id FROM read_log WHERE {_DEVICE}),
  open AS (SELECT d.user_id, o.*, s.score, p.holders FROM devices d CROSS JOIN offered o JOIN popular p USING (item_id)
           LEFT JOIN scores s ON s.user_id = d.user_id AND s.item_id = o.item_id
           WHERE NOT EXISTS (SELECT 1 FROM lp WHERE lp.user_id = d.user_id AND lp.item_id = o.item_id)),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score IS NULL, round(score, 9) DESC,
                                          CASE WHEN score IS NULL THEN holders END DESC, item_id) AS position FROM open)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id,
       CASE WHEN score IS NULL THEN 'popular' ELSE 'personal' END AS source, score, title, url
FROM ranked WHERE position <= 20"""
)

RELATED_LINK_CLICKS_SQL = f"""
WITH pairs AS ({CANONICAL_SIMILARITY_PAIRS_SQL}),
  links AS (SELECT item_a AS from_item_id, item_b AS item_id, similarity FROM pairs
            UNION ALL SELECT item_b, item_a, similarity FROM pairs),
  clicks AS (SELECT from_article_id AS from_item_id, article_id AS item_id, count(*) AS clicks
             FROM (SELECT DISTINCT * FROM read_log WHERE {USABLE}) WHERE from_article_id <> article_id GROUP BY 1, 2),
  totals AS (SELECT from_item_id, sum(clicks) AS total FROM clicks GROUP BY 1)
SELECT from_item_id, item_id, similarity, coalesce(clicks, 0) AS clicks, coalesce(clicks, 0) / total AS click_share
FROM links FULL JOIN clicks USING (from_item_id, item_id) LEFT JOIN totals USING (from_item_id)"""


_MIDNIGHT = 1713916800  # 2024-04-24 00:00:00 UTC
NIGHTLY_RECOMMENDATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{20240424 + i}' AS day, * FROM (WITH"
    + _log_prefs(f"epoch_s >= {_MIDNIGHT + 86400 * (i - 7)} AND epoch_s < {_MIDNIGHT + 86400 * i}")
    + COSINE
    + _MIRROR
    + _scoring("lp", "m", 20, 5000, None)
    + ")"
    for i in range(7)
)

_RANKED = RECOMMEND_UNPRUNED_SQL[: RECOMMEND_UNPRUNED_SQL.rindex("\nSELECT")]
RECOMMENDATION_REASONS_SQL = (
    _RANKED
    + """,
  why AS (SELECT r.user_id, r.item_id, CAST(r.rk AS INTEGER) AS rank, p.item_id AS reason_item_id,
                 round(sum(p.pref * e.similarity), 9) AS contribution
          FROM ranked r JOIN prefs p ON p.user_id = r.user_id JOIN fe e ON e.item_id = p.item_id AND e.neighbor_id = r.item_id
          WHERE r.rk <= 20 AND isfinite(p.pref) GROUP BY 1, 2, 3, 4
          QUALIFY row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY contribution DESC, reason_item_id) = 1)
SELECT why.*, a.title AS reason_title
FROM why LEFT JOIN (SELECT article_id, min(title) AS title FROM articles GROUP BY 1) a ON a.article_id = reason_item_id"""
)

_ALL_SCORES = _scoring("prefs", "m", 20, None, None)
VARIED_RECOMMENDATIONS_SQL = (
    "WITH RECURSIVE"
    + PREFS
    + ",\n  src AS (SELECT * FROM prefs)"
    + COSINE
    + _MIRROR
    + _ALL_SCORES[: _ALL_SCORES.rindex("\nSELECT")]
    + """,
  strong AS (SELECT item_id, neighbor_id FROM m WHERE round(similarity, 9) >= 0.5),
  reach AS (SELECT item_id, neighbor_id AS other FROM strong
            UNION SELECT r.item_id, s.neighbor_id FROM reach r JOIN strong s ON s.item_id = r.other),
  named AS (SELECT item_id, least(item_id, min(other)) AS group_id FROM reach GROUP BY item_id),
  grouped AS (SELECT r.user_id, r.item_id, coalesce(n.group_id, r.item_id) AS group_id, r.score
              FROM ranked r LEFT JOIN named n USING (item_id)
              QUALIFY row_number() OVER (PARTITION BY r.user_id, coalesce(n.group_id, r.item_id) ORDER BY round(r.score, 9) DESC, r.item_id) = 1)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank
FROM grouped QUALIFY rank <= 20"""
)
