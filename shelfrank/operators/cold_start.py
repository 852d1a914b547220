"""Predict a product's factor vector from its tags using ridge regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.operators import tags
from shelfrank.operators.arrays import as_list_array
from shelfrank.operators.vectors import gram_matrix

# Caps the dimension of the dense normal-equation matrix, regardless of catalog size.
MAX_BUCKETS = 2_048


def fit_mapping(
    weights: DataFrame,
    product_vectors: DataFrame,
    n_buckets: int = tags.NUM_BUCKETS,
    width: int = schemas.NUM_FACTORS,
    reg: float = 1.0,
) -> DataFrame:
    """Regress product vectors on tag bucket weights and return the coefficients as ``(bucket, features)`` rows."""
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"A dense mapping takes at most {MAX_BUCKETS} buckets, not {n_buckets}."
        )
    weight_map = F.map_from_entries(F.collect_list(F.struct("bucket", "weight"))).alias(
        "weights"
    )
    examples = (
        weights.groupBy("product_id")
        .agg(weight_map)
        .join(product_vectors, "product_id")
    )
    bucket_ids = F.sequence(F.lit(0), F.lit(n_buckets - 1))
    inputs = F.transform(
        bucket_ids,
        lambda bucket: F.coalesce(F.try_element_at("weights", bucket), F.lit(0.0)),
    )
    gram = gram_matrix(
        examples.select(F.concat(inputs, "features").alias("features")),
        n_buckets + width,
    )

    mapping = np.linalg.solve(
        gram[:n_buckets, :n_buckets] + reg * np.eye(n_buckets),
        gram[:n_buckets, n_buckets:],
    )
    table = pa.table(
        {
            "bucket": np.arange(n_buckets, dtype=np.int32),
            "features": as_list_array(mapping),
        }
    )
    return weights.sparkSession.createDataFrame(table)


def predict_factors(
    product_ids: DataFrame, weights: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Predict ``(product_id, dim, factor)`` rows for the distinct ``product_ids``. Untagged products get zeros."""
    product_weights = product_ids.join(weights, "product_id", "left").fillna(
        {"bucket": 0, "weight": 0.0}
    )
    # Safe to broadcast: the mapping has one row per bucket, so at most MAX_BUCKETS rows.
    terms = product_weights.join(F.broadcast(mapping), "bucket").select(
        "*", F.posexplode("features").alias("dim", "value")
    )
    return terms.groupBy("product_id", "dim").agg(
        F.sum(F.col("weight") * F.col("value")).alias("factor")
    )
