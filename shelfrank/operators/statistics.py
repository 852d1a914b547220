"""Popularity and score statistics for the rating log. All rows are counted, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import NO_MONTH, next_month, year_month
from shelfrank.functions.numbers import finite, rounded
from shelfrank.operators.catalog import get_product_categories
from shelfrank.operators.ranking import with_global_row_number, top_k
from shelfrank.operators.ratings import with_months
from shelfrank.operators.skew import salted_join
from shelfrank.scratch import materialize, materialize_with_metrics

# Default list lengths for the top-rated products per category and the most rated products per period.
TOP_K_PER_CATEGORY = 10
TOP_K_PER_PERIOD = 20

# Number of pseudo-observations at the global mean included in the Bayesian average.
PRIOR_WEIGHT = 10

# 2^14 registers: at most 8 KiB per sketch and a standard error under 1%.
SKETCH_PRECISION = 14

ACTIVITY_PERMILLES = (250, 500, 900, 990, 999)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _n_ratings() -> Column:
    return F.count("*").alias("n_ratings")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per product."""
    return ratings.groupBy("product_id").agg(_n_ratings())


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per product and ``yearmonth``."""
    return with_months(ratings).groupBy("product_id", "yearmonth").agg(_n_ratings())


def product_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the columns of ``rating_counts`` and ``average_scores`` in a single scan."""
    score = finite("score")
    return ratings.groupBy("product_id").agg(
        _n_ratings(), F.avg(score).alias("avg_score"), F.count(score).alias("n_scores")
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return the mean and count of each product's finite scores. The mean is null if there are none."""
    return product_rating_stats(ratings).drop("n_ratings")


def monthly_totals(ratings: DataFrame) -> DataFrame:
    """Compute additive totals per product and month, which can be rolled up into counts and means at any level."""
    score = finite("score")
    return (
        with_months(ratings)
        .groupBy("product_id", "yearmonth")
        .agg(
            _n_ratings(),
            F.count(score).alias("n_scores"),
            F.sum(score).alias("score_sum"),
        )
    )


def averages_of_totals(totals: DataFrame) -> DataFrame:
    """Sum ``n_scores`` and ``score_sum`` per product and derive ``avg_score``."""
    sums = totals.groupBy("product_id").agg(
        F.sum("n_scores").alias("n_scores"), F.sum("score_sum").alias("score_sum")
    )
    return sums.withColumn("avg_score", F.try_divide("score_sum", "n_scores"))


def average_score_ordering() -> list[Column]:
    """Return sort expressions that order products by descending mean score, nulls last."""
    return [rounded("avg_score").desc_nulls_last(), F.col("product_id")]


def rank_by_average_score(ratings: DataFrame) -> DataFrame:
    """Rank all rated products by mean score."""
    ranked = with_global_row_number(average_scores(ratings), average_score_ordering())
    return ranked.select("product_id", "rank", "avg_score", "n_scores")


def rank_by_bayesian_average(
    ratings: DataFrame, prior_weight: int = PRIOR_WEIGHT
) -> DataFrame:
    """Rank scored products by Bayesian average, which shrinks means based on few scores towards the global mean."""
    n_scores = F.col("n_scores")
    score_sum = F.col("n_scores") * F.col("avg_score")
    scored = average_scores(ratings).filter(n_scores > 0)
    scored, (global_mean,) = materialize_with_metrics(
        scored, F.sum(score_sum) / F.sum(n_scores)
    )
    smoothed = scored.withColumn(
        "damped_score",
        (score_sum + prior_weight * (global_mean or 0.0)) / (n_scores + prior_weight),
    )
    ranked = with_global_row_number(
        smoothed, [rounded("damped_score").desc(), F.col("product_id")]
    )
    return ranked.select("product_id", "rank", "damped_score", "avg_score", "n_scores")


def with_rating_counts(ratings: DataFrame) -> DataFrame:
    """Add the product's ``n_ratings`` to each rating."""
    return salted_join(ratings, rating_counts(ratings), ["product_id"]).select(
        *ratings.columns, "n_ratings"
    )


def top_by_category(
    products: DataFrame, ratings: DataFrame, k: int = TOP_K_PER_CATEGORY
) -> DataFrame:
    """Return the top ``k`` products per category by mean score, breaking ties by higher score count."""
    averages = average_scores(ratings).filter(F.col("n_scores") > 0)
    order = [rounded("avg_score").desc(), F.desc("n_scores"), F.col("product_id")]
    top_products = top_k(
        get_product_categories(products).join(averages, "product_id"),
        ["category"],
        k,
        order,
    )
    return top_products.select(
        "category", "rank", "product_id", "avg_score", "n_scores"
    )


def top_by_rating_count(counts: DataFrame, period_col: str, k: int) -> DataFrame:
    """Return the ``k`` products with the highest ``n_ratings`` in each period."""
    top_products = top_k(
        counts, [period_col], k, [F.desc("n_ratings"), F.col("product_id")]
    )
    return top_products.select(period_col, "rank", "product_id", "n_ratings")


def top_by_month(ratings: DataFrame, k: int = TOP_K_PER_PERIOD) -> DataFrame:
    """Return each month's most rated products with their rating counts from the previous month."""
    counts = materialize(monthly_counts(ratings)).filter(F.col("yearmonth") != NO_MONTH)
    prev_counts = counts.select(
        "product_id", next_month("yearmonth"), "n_ratings"
    ).toDF("product_id", "yearmonth", "prev_ratings")
    top_products = top_by_rating_count(counts, "yearmonth", k)
    joined = top_products.join(prev_counts, ["yearmonth", "product_id"], "left")
    return joined.select(
        *top_products.columns,
        F.coalesce("prev_ratings", F.lit(0)).alias("prev_ratings"),
    )


def most_frequent_keys(ratings: DataFrame, key: str, k: int) -> list[int]:
    """Return the ``k`` most frequent values of ``key``."""
    return [
        row[key]
        for row in ratings.groupBy(key).count().orderBy(F.desc("count"), key).take(k)
    ]


def activity_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = ACTIVITY_PERMILLES
) -> DataFrame:
    """Compute approximate quantiles of the rating counts per user and per product."""
    ids = ratings.select(
        F.explode(
            F.create_map(F.lit("user"), "user_id", F.lit("product"), "product_id")
        )
    )
    counts = ids.toDF("side", "id").groupBy("side", "id").agg(_n_ratings())
    quantiles = F.percentile_approx(
        "n_ratings", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    summary = counts.groupBy("side").agg(
        F.map_from_arrays(F.lit(list(permilles)), quantiles).alias("quantiles"),
        F.count("*").alias("n_keys"),
        F.max("n_ratings").alias("max_ratings"),
    )
    return summary.select(
        "side",
        F.explode("quantiles").alias("permille", "n_ratings"),
        "n_keys",
        "max_ratings",
    )


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of user IDs per product and month."""
    return ratings.groupBy("product_id", year_month("rated_at").alias("yearmonth")).agg(
        _n_ratings(), F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("raters")
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product for each year and for 'all' by merging the monthly sketches."""
    year = F.when(
        F.col("yearmonth") != NO_MONTH, F.floor(F.col("yearmonth") / 100).cast("string")
    )
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.lit("all"), year))
    ).filter(F.isnotnull("period"))
    return periods.groupBy("product_id", "period").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_users"),
    )
