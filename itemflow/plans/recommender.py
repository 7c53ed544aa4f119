"""Recommendation queries over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Those that pair items or score candidates
write intermediate tables when called; the rest runs when the caller acts.

Inputs:

* ``pref_lines``: a preference file as text lines (device, article, preference
  separated by U+0001).
* ``related_lines``: an outside service's related-article scores as text lines
  (article, article, similarity separated by tabs).
* ``orders`` / ``lineitem`` and ``events``: the purchase and click inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.text import is_finite
from itemflow.operators import recommend as rec
from itemflow.operators import similarity as sim
from itemflow.sources.lines import (
    inspect_similarity_lines,
    parse_preferences,
    parse_similarities,
    preference_rejects,
)
from itemflow.workspace import materialize, table

TOP_N = 20
PRUNE_K = 5000


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the preference lines, malformed lines dropped."""
    return parse_preferences(table(spark, data_dir, "pref_lines"))


def similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the related-article lines, malformed lines dropped."""
    return parse_similarities(table(spark, data_dir, "related_lines"))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.symmetrize(similarities(spark, data_dir))


# -- readers ------------------------------------------------------------------


def read_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference lines parsed into (user_id, item_id, pref); bad lines dropped."""
    return preferences(spark, data_dir)


def read_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-article lines parsed into (item_a, item_b, similarity); bad lines dropped."""
    return similarities(spark, data_dir)


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every related-article line with its field count, ids and typed similarity."""
    return inspect_similarity_lines(table(spark, data_dir, "related_lines"))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preference lines the reader drops, with the reason.

    The kept rows and the rejects are written side by side as Parquet tables
    under the shared folder; the rejects table is returned.
    """
    lines = table(spark, data_dir, "pref_lines")
    materialize(parse_preferences(lines), "preferences-kept")
    return materialize(preference_rejects(lines), "preferences-rejected")


# -- similarity ---------------------------------------------------------------


def item_similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every article pair held by a common device."""
    return sim.cosine_similarity(preferences(spark, data_dir))


def item_similarity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of devices holding both articles of each co-held pair."""
    return sim.cooccurrence(preferences(spark, data_dir))


def item_similarity_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the device sets of each co-held pair."""
    return sim.jaccard_similarity(preferences(spark, data_dir))


def item_similarity_other_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure except cosine side by side, one row per method and article pair."""
    methods = [m for m in sim.METHODS if m != "cos"]
    measured = sim.pair_measures(preferences(spark, data_dir))
    return measured.unpivot(["item_a", "item_b"], methods, "method", "similarity").where("similarity is not null").select(
        "method", "item_a", "item_b", "similarity"
    )


def item_similarity_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of article pairs over preferences less each device's mean."""
    return sim.item_similarity(preferences(spark, data_dir), "adjusted_cosine")


CRAWLER_MAX_ITEMS = 500


def item_similarity_capped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity ignoring devices that hold more than 500 articles."""
    p = sim.summed_preferences(preferences(spark, data_dir))
    return sim.cosine_similarity(sim.drop_heavy_users(p, CRAWLER_MAX_ITEMS))


def canonical_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unordered related-article pair: the largest similarity and the row count."""
    s = similarities(spark, data_dir).where(
        is_finite(F.col("similarity"))
        & (F.col("item_a") != F.col("item_b"))
        & (F.col("item_a") != "")
        & (F.col("item_b") != "")
    )
    return (
        s.select(
            F.least("item_a", "item_b").alias("item_a"),
            F.greatest("item_a", "item_b").alias("item_b"),
            "similarity",
        )
        .groupBy("item_a", "item_b")
        .agg(F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("copies"))
    )


# -- scoring stages -----------------------------------------------------------


def symmetrize_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directed edges of every related-article row."""
    return edges(spark, data_dir)


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's finite edges as one ordered list, with its degree."""
    return rec.neighbor_lists(edges(spark, data_dir))


def top_k_neighbors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each article's ``k`` most similar related articles, ranked."""
    return rec.top_k_neighbors(edges(spark, data_dir), k)


def candidate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finite preference row paired with every finite edge of its article."""
    return rec.candidate_join(preferences(spark, data_dir), edges(spark, data_dir))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate weighted by the device's preference for the source article."""
    return rec.score_contributions(candidate_join(spark, data_dir))


def _blocked_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, rec.Grid]:
    """Candidate scores summed where they are made, with the preferences and the grid that they were made with."""
    prefs = materialize(preferences(spark, data_dir), "preferences")
    links = materialize(edges(spark, data_dir), "related-edges")
    grid = rec.scoring_grid(prefs, links)
    return rec.score_candidates(rec.score_contributions(rec.candidate_join(prefs, links, grid=grid))), prefs, grid


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed score per device and candidate article, held articles included."""
    return _blocked_scores(spark, data_dir)[0].drop("_block")


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate scores of articles the device has no preference row for."""
    return rec.exclude_seen(*_blocked_scores(spark, data_dir)).drop("_block")


def top_n_per_user(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each device's ``n`` best unseen candidates, ranked."""
    return rec.top_n_per_user(exclude_seen(spark, data_dir), n)


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest candidate scores before held articles are removed."""
    return rec.preview_scores(score_candidates(spark, data_dir), 10)


def min_score_filter(spark: SparkSession, data_dir: str, min_score: float = 1.0) -> DataFrame:
    """Top 20 unseen articles per device among scores strictly above ``min_score``."""
    return rec.recommend(
        preferences(spark, data_dir), similarities(spark, data_dir), TOP_N, min_score=min_score
    )


def recommend_unpruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 unseen articles per device, every related article counted."""
    return rec.recommend(preferences(spark, data_dir), similarities(spark, data_dir), TOP_N)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 unseen articles per device from each article's 5000 best related articles."""
    return rec.recommend(
        preferences(spark, data_dir), similarities(spark, data_dir), TOP_N, neighbors=PRUNE_K
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device with preferences: distinct articles held and recommendations received."""
    p = preferences(spark, data_dir)
    recs = rec.recommend(p, similarities(spark, data_dir), TOP_N)
    held = p.groupBy("user_id").agg(F.countDistinct("item_id").alias("held"))
    got = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    return held.join(got, "user_id", "left").select(
        "user_id", "held", F.coalesce("recommended", F.lit(0)).cast("long").alias("recommended")
    )


# -- other inputs -------------------------------------------------------------


def purchase_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-part preferences: summed quantity per (customer, part) as text ids."""
    orders = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    items = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    joined = items.where(F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()).join(
        orders.where(F.col("o_custkey").isNotNull()), F.col("l_orderkey") == F.col("o_orderkey")
    )
    return (
        joined.groupBy(
            F.col("o_custkey").cast("string").alias("user_id"),
            F.col("l_partkey").cast("string").alias("item_id"),
        )
        .agg(F.sum(F.col("l_quantity").cast("double")).alias("pref"))
        .where(is_finite(F.col("pref")))
    )


def purchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 10 parts each customer should buy next (cosine, 20 neighbours per part).

    The preferences feed the similarity, the scoring and the seen-item marks,
    so they are written once and read back rather than recomputed per branch.
    """
    p = materialize(purchase_preferences(spark, data_dir), "purchase-preferences")
    return rec.recommend(p, sim.cosine_similarity(p), top_n=10, neighbors=20)


def click_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per (user, value of the ``k`` property) as preferences."""
    ev = table(spark, data_dir, "events").select(
        F.col("user_id").cast("string").alias("user_id"),
        F.get_json_object("props", "$.k").alias("item_id"),
    )
    return (
        ev.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).cast("double").alias("pref"))
    )


def click_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 property values per event user by cosine over event counts, every neighbour counted."""
    p = materialize(click_preferences(spark, data_dir), "click-preferences")
    return rec.recommend(p, sim.cosine_similarity(p), top_n=10)


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article pairs with cosine at least 0.5, found by sampling and verified exactly."""
    return sim.approx_cosine_similarity(preferences(spark, data_dir))
