"""Queries that blend and compare the recommendation methods."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import evaluation, item_cf, neighbours, personal
from shelfrank.operators.ranking import flatten
from shelfrank.operators.ratings import get_user_ids
from shelfrank.operators.skew import filter_by_keys
from shelfrank.queries.co_rating import CO_RATED_NEIGHBOURS_SQL, CO_RATED_USER_LISTS_SQL
from shelfrank.queries.popularity import RATING_COUNTS_SQL
from shelfrank.queries.scoring import (
    SIMILAR_PRODUCTS_SQL,
    UNSEEN_LISTS_SQL,
    unseen_user_recs,
)
from shelfrank.queries.sql_parts import CATALOG_IDS, top_k_sql
from shelfrank.queries.tagging import TAG_NEIGHBOURS_SQL
from shelfrank.queries.workspace import load_input_model
from shelfrank.scratch import materialize
from shelfrank.session import run_concurrently
from shelfrank.sources.inputs import read_input

_ALL_NEIGHBOURS = f"""(
SELECT 'item_cf' AS method, * FROM ({CO_RATED_NEIGHBOURS_SQL})
UNION ALL SELECT 'content', * FROM ({TAG_NEIGHBOURS_SQL}) WHERE r > 0
UNION ALL SELECT 'factors', * FROM ({SIMILAR_PRODUCTS_SQL}) WHERE rank <= 5
)"""


def hybrid_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours per catalog product, blending co-occurrence, tag and factor similarity.

    Scores are not comparable across methods, so they are combined by reciprocal rank fusion, 1 / (60 + rank).
    ``n_sources`` is the number of methods that recommend the neighbour.
    """
    ratings = read_input(spark, data_dir, "ratings")
    products = read_input(spark, data_dir, "products")
    recs_by_method = neighbours.of_every_kind(
        ratings, products, load_input_model(spark, data_dir).products
    )
    return neighbours.blend(recs_by_method.values(), products)


_FUSED_RANKS = f"""
SELECT product_id, rid, sum(1 / (60 + rank)) AS r, CAST(count(*) AS INTEGER) AS n_sources
FROM {_ALL_NEIGHBOURS} WHERE product_id IN {CATALOG_IDS} AND rid IN {CATALOG_IDS} GROUP BY 1, 2
"""

BLENDED_NEIGHBOURS_SQL = top_k_sql(_FUSED_RANKS, "product_id", 5, extra=", n_sources")


def neighbour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage metrics for item-to-item recommendations, with one row per ``method``.

    Reports catalog coverage, average neighbour popularity, the number of recommendations for products outside
    the catalog, and the number that overlap with another method.
    """
    ratings = read_input(spark, data_dir, "ratings")
    products = read_input(spark, data_dir, "products")
    recs_by_method = neighbours.of_every_kind(
        ratings, products, load_input_model(spark, data_dir).products
    )
    return evaluation.neighbour_coverage(recs_by_method, ratings, products)


NEIGHBOUR_COVERAGE_SQL = f"""
WITH entries AS (
    SELECT e.*, count(*) OVER (PARTITION BY e.product_id, rid) > 1 AS is_shared, rid IN {CATALOG_IDS} AS is_listed,
           coalesce(n_ratings, 0) AS popularity
    FROM {_ALL_NEIGHBOURS} e LEFT JOIN ({RATING_COUNTS_SQL}) c ON c.product_id = e.rid
)
SELECT method, count(DISTINCT product_id) AS n_owners, count(rid) AS n_entries,
       count(DISTINCT rid) FILTER (is_listed) / (SELECT nullif(count(*), 0) FROM {CATALOG_IDS}) AS coverage,
       avg(popularity) AS avg_popularity, count(*) FILTER (NOT is_listed) AS n_unlisted,
       count(*) FILTER (is_shared) AS n_shared
FROM (SELECT unnest(['item_cf', 'content', 'factors']) AS method) LEFT JOIN entries USING (method) GROUP BY method
"""


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often ``unseen_user_recs`` recommends each catalog product, to detect over- and underexposure.

    ``n_lists`` counts the lists that contain the product, ``n_first`` those that rank it first, and
    ``n_ratings`` its ratings.
    """
    ratings = read_input(spark, data_dir, "ratings")
    products = read_input(spark, data_dir, "products")
    return evaluation.exposure(unseen_user_recs(spark, data_dir), products, ratings)


EXPOSURE_SQL = f"""
SELECT product_id, count(rid) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       coalesce(any_value(n_ratings), 0) AS n_ratings
FROM {CATALOG_IDS} LEFT JOIN ({RATING_COUNTS_SQL}) USING (product_id) LEFT JOIN ({UNSEEN_LISTS_SQL}) ON rid = product_id
GROUP BY product_id
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate factor-model and co-occurrence recommendations against users' subsequent ratings.

    A product is relevant if a known user had not rated it and then scored it 4 or higher in the feed.
    Precision, recall, hit rate and NDCG at k = 5, 10 and 20 are averaged over users with a relevant product.
    The factor-model search stops early for a user once their recommendations cannot contain a hit.
    """
    ratings, feed, products = (
        read_input(spark, data_dir, name)
        for name in ("ratings", "rating_feed", "products")
    )
    relevant = materialize(evaluation.later_likes(ratings, feed))
    model = load_input_model(spark, data_dir)
    histories = materialize(
        filter_by_keys(ratings.select("user_id", "product_id"), get_user_ids(relevant))
    )

    def compute_factor_recs() -> DataFrame:
        users = personal.users_within_reach(model, products, relevant, histories)
        return flatten(
            personal.model_lists(
                model, products, users, filter_by_keys(histories, users)
            ),
            "user_id",
        )

    factor_recs, item_cf_recs = run_concurrently(
        spark,
        compute_factor_recs,
        lambda: personal.from_rated_neighbours(
            histories, item_cf.neighbours(ratings), products
        ).drop("because_of"),
    )
    return evaluation.ranking_quality(
        {"factors": factor_recs, "item_cf": item_cf_recs}, relevant
    )


RANKING_QUALITY_SQL = f"""
WITH relevant AS (
    SELECT DISTINCT user_id, product_id AS rid FROM rating_feed ANTI JOIN ratings USING (user_id, product_id)
    WHERE isfinite(score) AND score >= 4 AND user_id IN (SELECT user_id FROM ratings)
),
hits AS (
    SELECT 'factors' AS method, user_id, rank FROM ({UNSEEN_LISTS_SQL}) SEMI JOIN relevant USING (user_id, rid)
    UNION ALL SELECT 'item_cf', user_id, rank FROM ({CO_RATED_USER_LISTS_SQL}) SEMI JOIN relevant USING (user_id, rid)
),
cases AS (FROM (SELECT unnest(['factors', 'item_cf']) AS method), (SELECT unnest([5, 10, 20]) AS k)),
per_user AS (
    SELECT c.method, k, u.user_id, n_relevant, count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM cases c JOIN (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY 1) u ON true
    LEFT JOIN hits h ON h.method = c.method AND h.user_id = u.user_id AND rank <= k GROUP BY ALL
)
SELECT method, k, count(user_id) AS n_users, avg(n_hits / k) AS precision_at_k, avg(n_hits / n_relevant) AS recall_at_k,
       avg(sign(n_hits)) AS hit_rate,
       avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(k, n_relevant))])) AS ndcg
FROM cases LEFT JOIN per_user USING (method, k) GROUP BY ALL
"""
