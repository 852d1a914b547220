"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard's
index and its weight. Adding a shard therefore moves records only into it, removing one moves only
its own records, and each shard's expected share of the keys is proportional to its weight.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.groups import hash_segment, with_exclusive_prefix_sum


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard for ``key`` as an index into ``weights``. A weight of zero disables a shard.

    Keys are hashed as strings, so widening an id column preserves assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive."
        )
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12).cast("double") + 0.5
        ) / 2**52
        return F.struct((-weight / F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, based on ``key``, and ``slot``, a contiguous 0-based index per shard in ``id_col`` hash order.

    Each shard is numbered in parallel segments, so large shards and skewed keys such as the source are
    supported. Rows in a shard with duplicate or null ids get adjacent slots in arbitrary order.
    """
    order_by = [F.xxhash64(id_col), id_col]
    sharded_df = df.withColumn("shard", rendezvous_shard(key, weights))
    return with_exclusive_prefix_sum(
        sharded_df, "slot", F.lit(1), ["shard"], hash_segment(df, id_col), order_by
    )


def find_reassigned_rows(
    df: DataFrame, new_weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Return the ``assign_shards`` rows that change shard under ``new_weights``, with their ``new_shard``."""
    return df.withColumn("new_shard", rendezvous_shard(key, new_weights)).filter(
        F.col("new_shard") != F.col("shard")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``."""
    sharded_df.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` use partition pruning."""
    return spark.read.schema(schema).parquet(path)
