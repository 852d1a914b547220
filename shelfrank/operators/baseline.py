"""Baseline model for evaluating factor models: the global mean score plus user and product biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ratings import mean_score, aggregate_pair_scores
from shelfrank.operators.skew import find_hot_keys, salted_join
from shelfrank.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and product biases, returning ``(side, id, n_ratings, bias, global_mean)`` rows.

    Product and user biases are updated alternately. Each is the sum of the residuals after subtracting
    the global mean and the other side's bias, divided by the rating count plus ``damping``.
    """
    pairs = materialize(aggregate_pair_scores(ratings).drop("variance"))
    global_mean = F.lit(mean_score(pairs))
    hot_keys = {key: find_hot_keys(pairs, [key]) for key in ("user_id", "product_id")}

    def solve_biases(key: str, df: DataFrame) -> DataFrame:
        residual_sum = F.sum(F.col("n") * (F.col("mean") - global_mean - F.col("bias")))
        bias = residual_sum / (F.sum("n") + damping)
        return df.groupBy(key).agg(F.sum("n").alias("n_ratings"), bias.alias("bias"))

    def join_biases(key: str, biases: DataFrame) -> DataFrame:
        return salted_join(pairs, biases.select(key, "bias"), [key], hot=hot_keys[key])

    pairs_with_bias = pairs.withColumn("bias", F.lit(0.0))
    for iteration in range(1, iterations + 1):
        product_biases = solve_biases("product_id", pairs_with_bias)
        if iteration == iterations or iteration % ITERATIONS_PER_CHECKPOINT == 0:
            product_biases = materialize(product_biases)
        user_biases = solve_biases("user_id", join_biases("product_id", product_biases))
        pairs_with_bias = join_biases("user_id", user_biases)

    all_biases = user_biases.select(F.lit("user"), "*").union(
        product_biases.select(F.lit("product"), "*")
    )
    return all_biases.toDF("side", "id", "n_ratings", "bias").withColumn(
        "global_mean", global_mean
    )
