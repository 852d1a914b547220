"""Factor models fitted by alternating least squares.

MLlib's ALS supports only 32-bit ids, keeps all ratings of a product in one task, and cannot warm-start
from given vectors. This module uses the same losses with the blocked solver in ``least_squares`` instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.numbers import uniform_hash
from shelfrank.functions.vectors import add, dot, norm
from shelfrank.operators.cooccurrence import user_product_counts
from shelfrank.operators.least_squares import OTHER_SIDE, BlockedPairs
from shelfrank.operators.ratings import SEED, aggregate_pair_scores
from shelfrank.operators.ridge import Loss
from shelfrank.operators.skew import find_hot_keys, salted_join, salted_lookup_joins
from shelfrank.operators.vectors import gram_matrix
from shelfrank.scratch import checkpoint
from shelfrank.session import run_concurrently


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: number of latent factors, regularization strength, iterations and initialization seed."""

    factors: int = schemas.NUM_FACTORS
    reg: float = 0.01
    iterations: int = 5
    seed: int = SEED

    def __post_init__(self):
        if self.factors < 1 or self.iterations < 1 or not self.reg > 0:
            raise ValueError(f"factors, reg and iterations must be positive: {self}")

    def loss(self) -> Loss:
        """Return a squared-error loss with regularization scaled by each vector's rating count (Zhou et al., 2008)."""
        return Loss(self.factors, self.reg, per_rating=True)


@dataclass(frozen=True)
class FactorModel:
    """Valid factor vectors keyed by ``user_id`` and by ``product_id``. Their dot product is the predicted score."""

    users: DataFrame
    products: DataFrame

    def in_double_precision(self) -> "FactorModel":
        """The same vectors as ``ARRAY<DOUBLE>``, the type in which they are stored and scored."""
        features = F.col("features").cast("array<double>")
        return FactorModel(
            self.users.withColumn("features", features),
            self.products.withColumn("features", features),
        )

    def attach(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_features`` and ``product_features`` onto ``pairs`` by user and product id."""
        users = self.users.select("user_id", F.col("features").alias("user_features"))
        products = self.products.select(
            "product_id", F.col("features").alias("product_features")
        )
        return salted_lookup_joins(
            pairs, {"user_id": users, "product_id": products}, how
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``. Rows with an unknown user or product are dropped."""
        return self.attach(pairs).select(
            *pairs.columns, dot("user_features", "product_features").alias("prediction")
        )


def _random_features(width: int, seed: int) -> Column:
    """Return a pseudorandom vector of roughly unit norm that depends only on ``id`` and the seed."""
    positions = F.sequence(F.lit(1), F.lit(width))
    return F.transform(
        positions,
        lambda position: (uniform_hash(seed, "id", position) - 0.5)
        * math.sqrt(12 / width),
    )


def to_factor_vectors(solution_df: DataFrame, side: str) -> DataFrame:
    """Convert solver output to ``(side, n_ratings, features)`` rows."""
    n_ratings = F.col("weight").cast("bigint").alias("n_ratings")
    return solution_df.select(F.col("id").alias(side), n_ratings, "features")


def fit_models(
    pairs: DataFrame, losses: Sequence[Loss], iterations: int, seed: int
) -> FactorModel:
    """Fit one model per loss from random product vectors, sharing every pass over the pairs.

    Equations are solved in double precision, but vectors are shuffled and returned in single precision.
    """
    blocks = BlockedPairs(
        pairs, sum(loss.width for loss in losses), single_precision=True
    )
    features_by_width = {
        width: _random_features(width, seed)
        for width in {loss.width for loss in losses}
    }
    initial_features = F.concat(*(features_by_width[loss.width] for loss in losses))
    users, products = blocks.alternate(
        blocks.members("product_id").withColumn("features", initial_features),
        losses,
        iterations,
    )
    return FactorModel(
        to_factor_vectors(users, "user_id"), to_factor_vectors(products, "product_id")
    )


def fit_explicit(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit an explicit-feedback model to the finite scores, counting duplicates as separate observations."""
    pairs = aggregate_pair_scores(ratings).drop("variance")
    return fit_models(
        pairs, [settings.loss()], settings.iterations, settings.seed
    ).in_double_precision()


def init_factors(
    blocks: BlockedPairs, side: str, vectors: DataFrame, width: int
) -> DataFrame:
    """Convert the vectors for ``side`` to the solver's input format, using zeros for ids without a vector."""
    joined_df = blocks.members(side).join(
        vectors.select(F.col(side).alias("id"), "features"), "id", "left"
    )
    return joined_df.withColumn(
        "features", F.coalesce("features", F.array_repeat(F.lit(0.0), width))
    )


def fold_in_users(
    ratings: DataFrame, products: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Solve for the vectors of the users in ``ratings``, holding the product vectors fixed."""
    join_keys = ["product_id"]
    pairs = salted_join(
        aggregate_pair_scores(ratings),
        products.select(*join_keys),
        join_keys,
        "left_semi",
        find_hot_keys(ratings, join_keys),
    )
    blocks = BlockedPairs(pairs, settings.factors)
    fixed_factors = init_factors(blocks, "product_id", products, settings.factors)
    return to_factor_vectors(
        blocks.solve("user_id", fixed_factors, [settings.loss()]), "user_id"
    )


def update_factors(
    model: FactorModel, ratings: DataFrame, side: str, prior_weight: float, width: int
) -> DataFrame:
    """Refit the vectors for the ``side`` ids in ``ratings``, regularized toward their current values.

    The current vector counts as ``prior_weight`` ratings against opposite-side vectors of typical norm. Ids not
    in the model are skipped. Residuals are computed within the solver's blocks to avoid joining vectors to ratings.
    """
    target_factors, fixed_factors = (
        (model.users, model.products)
        if side == "user_id"
        else (model.products, model.users)
    )
    known_ids = {
        "user_id": model.users.select("user_id"),
        "product_id": model.products.select("product_id"),
    }
    pairs = salted_lookup_joins(
        aggregate_pair_scores(ratings).drop("variance"), known_ids, "left_semi"
    )
    blocks, (mean_squared_norm,) = run_concurrently(
        ratings.sparkSession,
        lambda: BlockedPairs(pairs, width),
        fixed_factors.agg(F.avg(norm("features") ** 2)).first,
    )
    loss = Loss(width, prior_weight * (mean_squared_norm or 1.0))
    current_factors = target_factors.select(F.col(side).alias("id"), "features")
    deltas = blocks.solve(
        side,
        init_factors(blocks, OTHER_SIDE[side], fixed_factors, width),
        [loss],
        current_factors,
    )
    joined_df = target_factors.join(
        to_factor_vectors(deltas, side).toDF(side, "n_new", "step"), side
    )
    n_ratings = F.coalesce("n_ratings", F.lit(0)) + F.col("n_new")
    return joined_df.select(
        side, n_ratings.alias("n_ratings"), add("features", "step").alias("features")
    )


def fit_implicit(
    ratings: DataFrame, settings: AlsSettings, confidence: float
) -> FactorModel:
    """Fit an implicit-feedback model of which products users rate (Hu, Koren and Volinsky, 2008).

    A pair with ``n`` rows has weight ``1 + confidence * n`` and target 1. Unobserved pairs have
    weight 1 and target 0, and contribute only through the small Gram matrix of the fixed factors.
    """
    extra_weight = confidence * F.col("n")
    pairs = user_product_counts(ratings).withColumns(
        {"n": extra_weight, "mean": (1 + extra_weight) / extra_weight}
    )
    blocks = BlockedPairs(pairs, settings.factors, single_precision=True)

    def solve(side: str, fixed_factors: DataFrame) -> DataFrame:
        metric = gram_matrix(fixed_factors, settings.factors) + settings.reg * np.eye(
            settings.factors
        )
        return blocks.solve(
            side, fixed_factors, [Loss(settings.factors, metric=metric)]
        )

    initial_features = _random_features(settings.factors, settings.seed)
    products = checkpoint(
        blocks.members("product_id").withColumn("features", initial_features)
    )
    for _ in range(settings.iterations):
        users = solve("user_id", products)
        products = solve("product_id", users)
    n_ratings = F.rint(F.col("weight") / confidence)
    users = users.withColumn("weight", n_ratings)
    products = products.withColumn("weight", n_ratings)
    return FactorModel(
        to_factor_vectors(users, "user_id"), to_factor_vectors(products, "product_id")
    ).in_double_precision()
