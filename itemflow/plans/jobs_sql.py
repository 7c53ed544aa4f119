"""DuckDB statements for the jobs in ``jobs.py``.

A job's written-and-read-back output equals the rows it computed, so each
statement states those rows.
"""

from __future__ import annotations

from itemflow.plans.logs_sql import DAY, DAY_DATE, USABLE, _epoch
from itemflow.plans.recommender_sql import COSINE, PREFS, SIMS, _scoring

_MIRROR = """,
  m AS (SELECT item_a AS item_id, item_b AS neighbor_id, similarity FROM cos
        UNION ALL SELECT item_b, item_a, similarity FROM cos)"""

_UNPRUNED = "WITH" + PREFS + "," + SIMS.lstrip() + _scoring("prefs", "fe", 20, None, None)

SIMILARITY_JOB_SQL = "WITH" + PREFS + ",\n  src AS (SELECT * FROM prefs)" + COSINE + "\nSELECT * FROM cos"
WRITE_SIMILARITIES_SQL = SIMILARITY_JOB_SQL
RECOMMENDATION_JOB_SQL = _UNPRUNED
WRITE_RECOMMENDATIONS_SQL = f"SELECT user_id, item_id, score FROM ({_UNPRUNED})"
DELETE_BY_KEYS_SQL = f"""
SELECT * FROM ({_UNPRUNED}) r
WHERE NOT EXISTS (SELECT 1 FROM takedowns t WHERE t.article_id = r.item_id)"""

SIMILARITY_THEN_RECOMMEND_SQL = (
    "WITH" + PREFS + ",\n  src AS (SELECT * FROM prefs)" + COSINE + _MIRROR + _scoring("prefs", "m", 20, None, None)
)


def _log_prefs(where: str = "TRUE") -> str:
    return f"""
  lp AS (SELECT user_id, article_id AS item_id, CAST(count(*) AS DOUBLE) AS pref
         FROM (SELECT DISTINCT * FROM read_log WHERE {USABLE} AND {where}) GROUP BY 1, 2),
  src AS (SELECT * FROM lp)"""


READ_LOG_RECOMMENDATIONS_SQL = "WITH" + _log_prefs() + COSINE + _MIRROR + _scoring("lp", "m", 20, 5000, None)

_CUT = _epoch("2024-04-23 00:00:00")
HOLDOUT_HIT_RATE_SQL = (
    "WITH"
    + _log_prefs(f"epoch_s < {_CUT}")
    + COSINE
    + _MIRROR
    + _scoring("lp", "m", 20, 5000, None).replace(
        "\nSELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 20",
        ",\n  recs AS (SELECT user_id, item_id FROM ranked WHERE rk <= 20)",
    )
    + f""",
  later AS (SELECT DISTINCT user_id, article_id AS item_id FROM
              (SELECT DISTINCT * FROM read_log WHERE {USABLE} AND epoch_s >= {_CUT}))
SELECT r.user_id, count(*) AS recommended, count(l.item_id) AS hits,
       count(l.item_id) / count(*) AS hit_rate
FROM recs r LEFT JOIN later l ON l.user_id = r.user_id AND l.item_id = r.item_id
GROUP BY r.user_id"""
)

PREFERENCE_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM read_log WHERE {USABLE}
           AND {DAY_DATE} BETWEEN DATE '2024-04-01' AND DATE '2024-04-30')
SELECT user_id, article_id AS item_id, CAST(count(*) AS DOUBLE) AS pref, max({DAY}) AS last_day
FROM d GROUP BY 1, 2"""

_UPSERT_CUT = _epoch("2024-04-16 00:00:00")
RECOMMENDATION_UPSERT_SQL = (
    "WITH"
    + SIMS
    + ","
    + _log_prefs(f"epoch_s < {_UPSERT_CUT}").replace("lp AS", "lp_old AS").replace("src AS (SELECT * FROM lp)", "src_old AS (SELECT 1)")
    + ","
    + _log_prefs().replace("src AS (SELECT * FROM lp)", "src_new AS (SELECT 1)")
    + _scoring("lp_old", "fe", 20, None, None)
    .replace("scores AS", "scores_o AS")
    .replace("FROM scores s", "FROM scores_o s")
    .replace("unseen AS", "unseen_o AS")
    .replace("FROM unseen", "FROM unseen_o")
    .replace("ranked AS", "ranked_o AS")
    .replace(
        "\nSELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 20",
        ",\n  old_recs AS (SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked_o WHERE rk <= 20)",
    )
    + _scoring("lp", "fe", 20, None, None).replace(
        "\nSELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 20",
        ",\n  new_recs AS (SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 20)",
    )
    + """
SELECT * FROM old_recs o WHERE o.user_id NOT IN (SELECT user_id FROM new_recs)
UNION ALL SELECT * FROM new_recs"""
)

DAILY_SIMILARITY_REFRESH_SQL = f"""
WITH
  d AS (SELECT DISTINCT * FROM read_log WHERE {USABLE} AND epoch_s IS NOT NULL),
  days AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2024-04-08', DATE '2024-05-01', INTERVAL 1 DAY)),
  sp AS (SELECT days.as_of, d.user_id, d.article_id AS item_id, CAST(count(*) AS DOUBLE) AS pref
         FROM d JOIN days ON {DAY_DATE} BETWEEN days.as_of - 7 AND days.as_of - 1
         GROUP BY 1, 2, 3),
  nrm AS (SELECT as_of, item_id, sum(pref * pref) AS n2 FROM sp GROUP BY 1, 2),
  dots AS (SELECT a.as_of, a.item_id AS item_a, b.item_id AS item_b, sum(a.pref * b.pref) AS dot
           FROM sp a JOIN sp b ON a.as_of = b.as_of AND a.user_id = b.user_id AND a.item_id < b.item_id
           GROUP BY 1, 2, 3)
SELECT strftime(dots.as_of, '%Y%m%d') AS day, item_a, item_b, dot / sqrt(na.n2 * nb.n2) AS similarity
FROM dots JOIN nrm na ON na.as_of = dots.as_of AND na.item_id = item_a
          JOIN nrm nb ON nb.as_of = dots.as_of AND nb.item_id = item_b"""
