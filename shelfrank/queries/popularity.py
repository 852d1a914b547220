"""Queries for product popularity and rating statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import ratings, statistics
from shelfrank.plans import statistics as statistics_jobs
from shelfrank.plans import tables
from shelfrank.plans.sql import register_views
from shelfrank.queries.sql_parts import (
    FINITE_SCORE,
    LOG_AND_EVENTS,
    VALID_TIME_CONDITION,
    YEAR_MONTH,
    trim_sql,
)
from shelfrank.queries.workspace import create_store_with_inputs
from shelfrank.sources import replay
from shelfrank.sources.inputs import read_input


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time ratings per product, regardless of score."""
    return statistics.rating_counts(read_input(spark, data_dir, "ratings"))


RATING_COUNTS_SQL = "SELECT product_id, count(*) AS n_ratings FROM ratings GROUP BY ALL"


def rating_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its UTC month."""
    return ratings.with_months(read_input(spark, data_dir, "ratings"))


RATING_MONTHS_SQL = f"SELECT product_id, score, {YEAR_MONTH} AS yearmonth FROM ratings"


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per product and month, omitting months with no ratings."""
    return statistics.monthly_counts(read_input(spark, data_dir, "ratings"))


MONTHLY_COUNTS_SQL = f"SELECT product_id, yearmonth, count(*) AS n_ratings FROM ({RATING_MONTHS_SQL}) GROUP BY ALL"


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count of valid scores per rated product. The mean is null if there are none."""
    return statistics.average_scores(read_input(spark, data_dir, "ratings"))


AVERAGE_SCORES_SQL = f"""
SELECT product_id, avg({FINITE_SCORE}) AS avg_score, count({FINITE_SCORE}) AS n_scores FROM ratings GROUP BY ALL
"""


def refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three popularity tables used by the shop's overview pages, and return them joined.

    The result has one row per product and month, with ``month_count`` and the product's ``total_count`` and
    ``avg_score``. Counts include ratings without a valid score.
    """
    store = create_store_with_inputs(spark, data_dir, tables.RATINGS)
    statistics_jobs.refresh(store)
    return statistics_jobs.read_popularity(store)


def popularity_sql(relation: str) -> str:
    """Build SQL that computes and joins the popularity tables for the ratings in ``relation``."""
    return f"""
SELECT * FROM (SELECT product_id, {YEAR_MONTH} AS yearmonth, count(*) AS month_count FROM {relation} GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS total_count, avg({FINITE_SCORE}) AS avg_score FROM {relation} GROUP BY ALL)
USING (product_id)
"""


LOG_POPULARITY_SQL = popularity_sql("ratings")


def incremental_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the popularity tables in several batches, and return the tables joined.

    The log is read only once, for the initial load. The result matches running ``refresh_statistics`` on the
    log and feed combined.
    """
    store = create_store_with_inputs(spark, data_dir, tables.RATINGS)
    statistics_jobs.refresh(store)
    for batch in replay.split_into_batches(read_input(spark, data_dir, "rating_feed")):
        statistics_jobs.merge_delivery(store, batch)
    return statistics_jobs.read_popularity(store)


UPDATED_POPULARITY_SQL = popularity_sql(LOG_AND_EVENTS)


def best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ranks to all rated products by descending mean score.

    There is no minimum number of scores, and products without a valid score rank last.
    """
    return statistics.rank_by_average_score(read_input(spark, data_dir, "ratings"))


BEST_RATED_SQL = f"""
SELECT product_id, row_number() OVER (ORDER BY round(avg_score, 9) DESC NULLS LAST, product_id) AS rank,
       avg_score, n_scores
FROM ({AVERAGE_SCORES_SQL})
"""


def reliably_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by Bayesian average, so that a single five-star rating does not dominate.

    ``damped_score`` is the mean after adding ten pseudo-observations at the global mean. Products
    without a valid score are excluded.
    """
    return statistics.rank_by_bayesian_average(read_input(spark, data_dir, "ratings"))


DAMPED_RANKING_SQL = f"""
WITH damped AS (
    SELECT *, (n_scores * avg_score + 10 * (SELECT avg({FINITE_SCORE}) FROM ratings)) / (n_scores + 10) AS damped_score
    FROM ({AVERAGE_SCORES_SQL}) WHERE n_scores > 0
)
SELECT product_id, row_number() OVER (ORDER BY round(damped_score, 9) DESC, product_id) AS rank,
       damped_score, avg_score, n_scores
FROM damped
"""


def ratings_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its product's ``n_ratings``, for weighting or filtering by popularity."""
    return statistics.with_rating_counts(
        ratings.triples(read_input(spark, data_dir, "ratings"))
    )


RATINGS_WITH_COUNTS_SQL = """
SELECT user_id, product_id, score, count(*) OVER (PARTITION BY product_id) AS n_ratings FROM ratings
"""

# Valid in both Spark and DuckDB. Requires a relation named rating_months.
_MONTHLY_SUMMARY = """
SELECT yearmonth, count(*) AS n_ratings, count(DISTINCT product_id) AS n_products,
       avg(score) FILTER (WHERE abs(score) < CAST('inf' AS DOUBLE)) AS avg_score
FROM rating_months GROUP BY yearmonth
"""


def sql_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the analyst-facing SQL views for the rating count, distinct product count and mean score per month."""
    register_views(read_input(spark, data_dir, "ratings"))
    return spark.sql(_MONTHLY_SUMMARY)


MONTHLY_SUMMARY_SQL = f"WITH rating_months AS ({RATING_MONTHS_SQL}) {_MONTHLY_SUMMARY}"


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ten top-rated products per category, for the category pages.

    A product belongs to every category listed in any of its catalog rows. Ties on mean score are broken by
    descending score count.
    """
    store = create_store_with_inputs(spark, data_dir, tables.RATINGS, tables.PRODUCTS)
    statistics_jobs.refresh_category_tops(store)
    return store.read(tables.CATEGORY_TOP_PRODUCTS)


CATEGORY_TOPS_SQL = f"""
WITH pieces AS (SELECT product_id, unnest(string_split(categories, '|')) AS piece FROM products),
members AS (SELECT DISTINCT product_id, {trim_sql("piece")} AS category FROM pieces)
SELECT category, CAST(row_number() OVER best AS INTEGER) AS rank, product_id, avg_score, n_scores
FROM members JOIN ({AVERAGE_SCORES_SQL}) USING (product_id)
WHERE category <> '' AND n_scores > 0
WINDOW best AS (PARTITION BY category ORDER BY round(avg_score, 9) DESC, n_scores DESC, product_id)
QUALIFY rank <= 10
"""


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by rating count for each month.

    ``prev_ratings`` is the previous month's count, for month-over-month comparison. Ratings without a valid
    timestamp are excluded.
    """
    return statistics.top_by_month(read_input(spark, data_dir, "ratings"))


MONTHLY_TOPS_SQL = f"""
WITH counts AS (
    SELECT product_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS first_day, count(*) AS n
    FROM ratings WHERE {VALID_TIME_CONDITION} GROUP BY ALL
)
SELECT CAST(strftime(a.first_day, '%Y%m') AS INTEGER) AS yearmonth,
       CAST(row_number() OVER (PARTITION BY a.first_day ORDER BY a.n DESC, a.product_id) AS INTEGER) AS rank,
       a.product_id, a.n AS n_ratings, coalesce(b.n, 0) AS prev_ratings
FROM counts a LEFT JOIN counts b ON a.product_id = b.product_id AND b.first_day = a.first_day - INTERVAL 1 MONTH
QUALIFY rank <= 20
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per product, a popularity metric that repeat ratings cannot inflate.

    A HyperLogLog sketch is stored per product and month. Each ``period`` (a year or 'all') is computed by
    merging sketches, without rescanning the log. ``n_ratings`` is exact.
    """
    store = create_store_with_inputs(spark, data_dir, tables.RATINGS)
    statistics_jobs.refresh_rater_sketches(store)
    return statistics.estimate_distinct_raters(store.read(tables.RATER_SKETCHES))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rating counts per user and per product, to estimate pair-counting cost.

    Each ``side`` has five rows, from the 25th to the 99.9th percentile. The number of ids and the
    maximum are exact.
    """
    return statistics.activity_quantiles(read_input(spark, data_dir, "ratings"))
