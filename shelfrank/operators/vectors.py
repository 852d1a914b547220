"""Operations on vector DataFrames, which have an id column and a ``features`` array column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.vectors import safe_divide, is_valid_vector, max_abs, norm
from shelfrank.operators.arrays import as_matrix, as_numpy
from shelfrank.operators.ranking import top_k
from shelfrank.scratch import dropping_shuffles


def filter_valid_vectors(
    vectors: DataFrame, width: int = schemas.NUM_FACTORS
) -> DataFrame:
    """Keep vectors that have exactly ``width`` elements, all finite."""
    return vectors.filter(is_valid_vector("features", width))


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale vectors to unit length so dot products equal cosine similarities. Zero vectors are dropped."""
    # Divide by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs_value = max_abs("features")
    scaled = vectors.filter(max_abs_value > 0).withColumn(
        "features", safe_divide("features", max_abs_value)
    )
    return scaled.withColumn("features", safe_divide("features", norm("features")))


def limit_duplicate_vectors(
    vectors: DataFrame, id_column: str, max_copies: int
) -> DataFrame:
    """Keep at most ``max_copies`` rows per distinct vector, preferring the lowest ids."""
    vector_columns = [
        column for column in ("terms", "features") if column in vectors.columns
    ]
    hashed = vectors.withColumn("hash", F.xxhash64(*vector_columns))
    return top_k(
        hashed, ["hash", *vector_columns], max_copies, [F.col(id_column)]
    ).drop("hash", "rank")


def sum_vectors(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum vectors element-wise per key, with partial aggregation before the shuffle."""
    elements = vectors.select(
        *keys, F.posexplode("features").alias("position", "value")
    )
    sums = elements.groupBy(*keys, "position").agg(F.sum("value").alias("value"))
    sorted_elements = F.sort_array(F.collect_list(F.struct("position", "value")))
    return sums.groupBy(*keys).agg(sorted_elements["value"].alias("features"))


def mean_vector(vectors: DataFrame, width: int) -> list[float]:
    """Return the element-wise mean, or a zero vector if the input is empty."""
    means = dict(
        vectors.select(F.posexplode("features")).groupBy("pos").avg("col").collect()
    )
    return [means.get(position, 0.0) for position in range(width)]


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the ``width`` x ``width`` Gram matrix: the sum of each vector's outer product with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = as_matrix(batch["features"], width)
            total += block.T @ block
        yield pa.record_batch(
            {"position": np.arange(total.size), "value": total.ravel()}
        )

    partials = vectors.select("features").mapInArrow(
        compute_partial_gram, "position BIGINT, value DOUBLE"
    )
    with dropping_shuffles(vectors.sparkSession):
        positions, sums = partials.groupBy("position").sum("value").toArrow().columns
    gram = np.zeros(width * width)
    gram[as_numpy(positions)] = as_numpy(sums)
    return gram.reshape(width, width)
