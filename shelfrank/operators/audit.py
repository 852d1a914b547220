"""Data quality checks for issues in the ratings and catalog that distort statistics or recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import is_valid_timestamp
from shelfrank.functions.numbers import finite, is_finite
from shelfrank.functions.text import has_words

# Expected score range, inclusive.
LOWEST_SCORE, HIGHEST_SCORE = 1.0, 5.0


def _count_rating_issues(ratings: DataFrame) -> DataFrame:
    """Count rating issues in one scan, aggregating by distinct row, then user-product pair, then product."""
    row_count = F.col("count")
    metrics = {
        "rating_rows": row_count,
        "unusable_score": F.when(is_finite("score"), 0).otherwise(row_count),
        "score_out_of_range": F.when(
            ~finite("score").between(LOWEST_SCORE, HIGHEST_SCORE), row_count
        ),
        "unusable_time": F.when(is_valid_timestamp("rated_at"), 0).otherwise(row_count),
        "repeated_rating_rows": row_count - 1,
    }
    sums = [F.sum(name).alias(name) for name in metrics]
    distinct_rows = (
        ratings.groupBy("user_id", "product_id", "score", "rated_at")
        .count()
        .withColumns(metrics)
    )
    pairs = distinct_rows.groupBy("user_id", "product_id").agg(*sums)
    return pairs.groupBy("product_id").agg(
        *sums, F.sum(F.col("rating_rows") - 1).alias("repeated_rating_pairs")
    )


def _count_catalog_issues(products: DataFrame) -> DataFrame:
    records = products.groupBy(*products.columns).count()
    return records.groupBy("product_id").agg(
        F.count("*").alias("versions"),
        F.sum(F.col("count") - 1).alias("repeated_product_rows"),
        F.bool_or(has_words("tags")).alias("is_tagged"),
        F.bool_or(has_words("categories")).alias("is_categorized"),
    )


def count_quality_issues(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return one ``(check_name, n)`` row per check, including checks that found no issues."""
    checks = {
        "unusable_score": F.sum("unusable_score"),
        "score_out_of_range": F.sum("score_out_of_range"),
        "unusable_time": F.sum("unusable_time"),
        "unknown_product": F.sum(F.when(F.isnull("versions"), F.col("rating_rows"))),
        "repeated_rating_rows": F.sum("repeated_rating_rows"),
        "repeated_rating_pairs": F.sum("repeated_rating_pairs"),
        "repeated_product_rows": F.sum("repeated_product_rows"),
        "conflicting_products": F.count_if(F.col("versions") > 1),
        "unrated_products": F.count_if(F.isnull("rating_rows")),
        "untagged_products": F.count_if(~F.col("is_tagged")),
        "uncategorized_products": F.count_if(~F.col("is_categorized")),
    }
    per_product = _count_rating_issues(ratings).join(
        _count_catalog_issues(products), "product_id", "full"
    )
    totals = per_product.agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "n")
