"""DuckDB statements for the recommendation queries.

Each constant states what the matching function in ``recommender.py`` returns,
written directly over the input tables so that the two can be compared on the
same data. The shared pieces are WITH-clause fragments.
"""

from __future__ import annotations

# A decimal number, NaN or Infinity with an optional sign (matched after trimming).
NUMBER_RE = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
CTRL_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _split(table: str, delim_char: str, delim_re: str) -> str:
    return f"""
  {table}_split AS (
    SELECT line,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, '({delim_re})+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, '({delim_re})+$', ''), {delim_char}) END AS f
    FROM {table}),
  {table}_typed AS (
    SELECT line, len(f) AS n, f[1] AS f1, f[2] AS f2,
           regexp_replace(f[3], '{CTRL_TRIM}', '', 'g') AS t
    FROM {table}_split),
  {table}_parsed AS (
    SELECT line, n, f1, f2,
           CASE WHEN regexp_full_match(t, '{NUMBER_RE}') THEN CAST(t AS DOUBLE) END AS v
    FROM {table}_typed)"""


PREFS = (
    _split("pref_lines", "chr(1)", r"\x01")
    + """,
  prefs AS (SELECT f1 AS user_id, f2 AS item_id, v AS pref FROM pref_lines_parsed WHERE n >= 3 AND v IS NOT NULL)"""
)

SIMS = (
    _split("related_lines", "chr(9)", r"\t")
    + """,
  sims AS (SELECT f1 AS item_a, f2 AS item_b, v AS similarity FROM related_lines_parsed WHERE n >= 3 AND v IS NOT NULL),
  edges AS (SELECT item_a AS item_id, item_b AS neighbor_id, similarity FROM sims
            UNION ALL SELECT item_b, item_a, similarity FROM sims),
  fe AS (SELECT * FROM edges WHERE isfinite(similarity))"""
)

# Cosine over a relation ``src(user_id, item_id, pref)`` defined earlier.
COSINE = """,
  sp AS (SELECT user_id, item_id, sum(pref) AS pref FROM src WHERE isfinite(pref)
         GROUP BY user_id, item_id HAVING isfinite(sum(pref))),
  nrm AS (SELECT item_id, sum(pref * pref) AS n2, count(*) AS users FROM sp GROUP BY item_id),
  sp2 AS (SELECT sp.* FROM sp JOIN nrm USING (item_id) WHERE n2 > 0),
  dots AS (SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.pref * b.pref) AS dot, count(*) AS co
           FROM sp2 a JOIN sp2 b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2),
  cos AS (SELECT item_a, item_b, dot / sqrt(na.n2 * nb.n2) AS similarity
          FROM dots JOIN nrm na ON na.item_id = item_a JOIN nrm nb ON nb.item_id = item_b)"""


def _scoring(prefs: str, edges: str, top_n: int, k: int | None, min_score: float | None) -> str:
    pruned = edges
    out = ""
    if k is not None:
        out += f""",
  ek AS (SELECT item_id, neighbor_id, similarity FROM (
           SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rk
           FROM {edges}) WHERE rk <= {k})"""
        pruned = "ek"
    cut = "" if min_score is None else f" AND s.score > {min_score}"
    out += f""",
  scores AS (SELECT p.user_id, e.neighbor_id AS item_id, sum(p.pref * e.similarity) AS score
             FROM {prefs} p JOIN {pruned} e ON p.item_id = e.item_id
             WHERE isfinite(p.pref) GROUP BY 1, 2),
  unseen AS (SELECT * FROM scores s WHERE NOT EXISTS
               (SELECT 1 FROM {prefs} q WHERE q.user_id = s.user_id AND q.item_id = s.item_id){cut}),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rk
             FROM unseen)
SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= {top_n}"""
    return out


READ_PREFERENCES_SQL = "WITH" + PREFS + "\nSELECT user_id, item_id, pref FROM prefs"

READ_SIMILARITIES_SQL = "WITH" + SIMS + "\nSELECT item_a, item_b, similarity FROM sims"

PARSE_DELIMITED_SQL = (
    "WITH"
    + _split("related_lines", "chr(9)", r"\t")
    + "\nSELECT line, CAST(n AS INTEGER) AS field_count, f1 AS item_a, f2 AS item_b, v AS similarity"
    + " FROM related_lines_parsed"
)

DROP_MALFORMED_SQL = (
    "WITH"
    + PREFS
    + """
SELECT line, CASE WHEN n < 3 THEN 'fields' ELSE 'number' END AS reason
FROM pref_lines_parsed WHERE n < 3 OR v IS NULL"""
)

ITEM_SIMILARITY_COSINE_SQL = (
    "WITH" + PREFS + ",\n  src AS (SELECT * FROM prefs)" + COSINE + "\nSELECT * FROM cos"
)

ITEM_SIMILARITY_COOCCURRENCE_SQL = (
    "WITH"
    + PREFS
    + """,
  sp AS (SELECT user_id, item_id FROM prefs WHERE isfinite(pref)
         GROUP BY user_id, item_id HAVING isfinite(sum(pref)))
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS co_users
FROM sp a JOIN sp b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2"""
)

ITEM_SIMILARITY_JACCARD_SQL = (
    "WITH"
    + PREFS
    + """,
  sp AS (SELECT user_id, item_id FROM prefs WHERE isfinite(pref)
         GROUP BY user_id, item_id HAVING isfinite(sum(pref))),
  cnt AS (SELECT item_id, count(*) AS users FROM sp GROUP BY item_id),
  co AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS co_users
         FROM sp a JOIN sp b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_a, item_b, co_users / (ca.users + cb.users - co_users) AS similarity
FROM co JOIN cnt ca ON ca.item_id = item_a JOIN cnt cb ON cb.item_id = item_b"""
)

ITEM_SIMILARITY_OTHER_METHODS_SQL = (
    "WITH"
    + PREFS
    + """,
  summed AS (SELECT user_id, item_id, sum(pref) AS p FROM prefs WHERE isfinite(pref)
             GROUP BY user_id, item_id HAVING isfinite(sum(pref))),
  off AS (SELECT *, p - avg(p) OVER (PARTITION BY user_id) AS d FROM summed),
  sp AS (SELECT user_id, item_id, p, CASE WHEN abs(d) > 1e-9 THEN d ELSE 0 END AS c FROM off),
  item AS (SELECT item_id, count(*) AS users, sqrt(sum(c * c)) AS norm FROM sp GROUP BY item_id),
  pair AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n, sum(a.c * b.c) AS dot,
                  sqrt(sum((a.p - b.p) * (a.p - b.p))) AS gap
           FROM sp a JOIN sp b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2),
  m AS (SELECT pair.*, n / (x.users + y.users - n) AS jaccard, x.norm * y.norm AS norms
        FROM pair JOIN item x ON x.item_id = item_a JOIN item y ON y.item_id = item_b)
SELECT 'cooccurrence' AS method, item_a, item_b, n::DOUBLE AS similarity FROM m
UNION ALL SELECT 'jaccard', item_a, item_b, jaccard FROM m
UNION ALL SELECT 'euclidean', item_a, item_b, 1 / (1 + gap) FROM m
UNION ALL SELECT 'adjusted_cosine', item_a, item_b, dot / norms FROM m WHERE norms > 0"""
)

ITEM_SIMILARITY_ADJUSTED_COSINE_SQL = (
    "SELECT item_a, item_b, similarity FROM ("
    + ITEM_SIMILARITY_OTHER_METHODS_SQL
    + ") WHERE method = 'adjusted_cosine'"
)

ITEM_SIMILARITY_CAPPED_USERS_SQL = (
    "WITH"
    + PREFS
    + """,
  summed AS (SELECT user_id, item_id, sum(pref) AS pref FROM prefs WHERE isfinite(pref)
             GROUP BY user_id, item_id HAVING isfinite(sum(pref))),
  src AS (SELECT * FROM summed WHERE user_id NOT IN
            (SELECT user_id FROM summed GROUP BY user_id HAVING count(*) > 500))"""
    + COSINE
    + "\nSELECT * FROM cos"
)

CANONICAL_SIMILARITY_PAIRS_SQL = (
    "WITH"
    + SIMS
    + """
SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b,
       max(similarity) AS similarity, count(*) AS copies
FROM sims WHERE isfinite(similarity) AND item_a <> item_b AND item_a <> '' AND item_b <> ''
GROUP BY 1, 2"""
)

SYMMETRIZE_SIMILARITIES_SQL = "WITH" + SIMS + "\nSELECT item_id, neighbor_id, similarity FROM edges"

NEIGHBOR_LISTS_SQL = (
    "WITH"
    + SIMS
    + """
SELECT item_id,
       list({'neighbor_id': neighbor_id, 'similarity': similarity} ORDER BY similarity DESC, neighbor_id) AS neighbors,
       count(*) AS degree
FROM fe GROUP BY item_id"""
)

TOP_K_NEIGHBORS_SQL = (
    "WITH"
    + SIMS
    + """
SELECT item_id, neighbor_id, similarity, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rk FROM fe)
WHERE rk <= 20"""
)

_CANDIDATES = (
    "WITH"
    + PREFS
    + ","
    + SIMS.lstrip()
    + """,
  cand AS (SELECT p.user_id, p.item_id, p.pref, e.neighbor_id, e.similarity
           FROM prefs p JOIN fe e ON p.item_id = e.item_id WHERE isfinite(p.pref)),
  contrib AS (SELECT user_id, neighbor_id AS item_id, item_id AS source_item,
                     pref * similarity AS contribution FROM cand),
  scored AS (SELECT user_id, item_id, sum(contribution) AS score FROM contrib GROUP BY 1, 2),
  unseen AS (SELECT * FROM scored s WHERE NOT EXISTS
               (SELECT 1 FROM prefs q WHERE q.user_id = s.user_id AND q.item_id = s.item_id))"""
)

CANDIDATE_JOIN_SQL = _CANDIDATES + "\nSELECT * FROM cand"
SCORE_CONTRIBUTIONS_SQL = _CANDIDATES + "\nSELECT * FROM contrib"
SCORE_CANDIDATES_SQL = _CANDIDATES + "\nSELECT * FROM scored"
EXCLUDE_SEEN_SQL = _CANDIDATES + "\nSELECT * FROM unseen"
TOP_N_PER_USER_SQL = (
    _CANDIDATES
    + """
SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rk FROM unseen)
WHERE rk <= 5"""
)
PREVIEW_SCORES_SQL = (
    _CANDIDATES
    + """
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, user_id, item_id) AS INTEGER) AS position,
       user_id, item_id, score
FROM scored ORDER BY round(score, 9) DESC, user_id, item_id LIMIT 10"""
)

_PS = "WITH" + PREFS + "," + SIMS.lstrip()
RECOMMEND_UNPRUNED_SQL = _PS + _scoring("prefs", "fe", 20, None, None)
RECOMMEND_SQL = _PS + _scoring("prefs", "fe", 20, 5000, None)
MIN_SCORE_FILTER_SQL = _PS + _scoring("prefs", "fe", 20, None, 1.0)

RECOMMENDATION_COVERAGE_SQL = (
    _PS
    + _scoring("prefs", "fe", 20, None, None).replace(
        "\nSELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 20",
        ",\n  recs AS (SELECT * FROM ranked WHERE rk <= 20)",
    )
    + """
SELECT h.user_id, h.held, coalesce(r.n, 0) AS recommended
FROM (SELECT user_id, count(DISTINCT item_id) AS held FROM prefs GROUP BY user_id) h
LEFT JOIN (SELECT user_id, count(*) AS n FROM recs GROUP BY user_id) r USING (user_id)"""
)

_MIRROR = """,
  m AS (SELECT item_a AS item_id, item_b AS neighbor_id, similarity FROM cos
        UNION ALL SELECT item_b, item_a, similarity FROM cos)"""

PURCHASE_RECOMMENDATIONS_SQL = (
    """WITH
  src AS (SELECT CAST(o.o_custkey AS VARCHAR) AS user_id, CAST(l.l_partkey AS VARCHAR) AS item_id,
                 sum(CAST(l.l_quantity AS DOUBLE)) AS pref
          FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
          WHERE l.l_partkey IS NOT NULL AND l.l_quantity IS NOT NULL AND o.o_custkey IS NOT NULL
          GROUP BY 1, 2 HAVING isfinite(sum(CAST(l.l_quantity AS DOUBLE))))"""
    + COSINE
    + _MIRROR
    + _scoring("src", "m", 10, 20, None)
)

CLICK_RECOMMENDATIONS_SQL = (
    """WITH
  src AS (SELECT CAST(user_id AS VARCHAR) AS user_id, json_extract_string(props, '$.k') AS item_id,
                 CAST(count(*) AS DOUBLE) AS pref
          FROM events WHERE user_id IS NOT NULL AND json_extract_string(props, '$.k') IS NOT NULL
          GROUP BY 1, 2)"""
    + COSINE
    + _MIRROR
    + _scoring("src", "m", 10, None, None)
)
