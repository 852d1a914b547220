"""ORC storage for token ids, supporting parallel training reads and lookups by document.

Read in filename order, the files contain the documents in id order. ORC stores the ids with integer
run-length encoding, in stripes that tasks read independently. Each stripe has a row index with min/max
statistics and a Bloom filter on ``doc_id`` for every thousand rows, so a lookup skips nearly all data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import tokens
from shelfrank.llm.groups import get_partition_count, with_exclusive_prefix_sum
from shelfrank.operators.arrays import as_lists

SCHEMA = (
    "doc_id BIGINT, file_number INT, row_number BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for stripe size, indexing and compression."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1_000
    bloom_error: float = 0.01
    compression: str = "snappy"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

    A null or empty text produces only ``eos_id``. Every row is written, including duplicates: rows with
    the same id are ordered by text hash, and null ids sort first.
    Other columns are not stored.
    """

    def build_token_columns(ids: np.ndarray, counts: np.ndarray) -> dict:
        return {"n_tokens": counts, "ids": as_lists(ids, counts)}

    # Sort before tokenizing, because the texts are smaller than their token ids.
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
    )
    texts = texts.repartitionByRange(
        get_partition_count(docs), "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    position_cols = {
        "file_number": F.spark_partition_id(),
        "row_number": F.monotonically_increasing_id() % (1 << 33),
    }
    fields = "n_tokens BIGINT, ids ARRAY<INT>"
    encoded_df = tokens.encode_texts(
        texts.withColumns(position_cols).drop("tie"),
        tokenizer_path,
        eos_id,
        build_token_columns,
        fields,
    )
    encoded_df.write.options(**layout.options()).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read token files, optionally filtered to ``doc_ids`` with row index and Bloom filter pruning."""
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))


def with_token_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens before each stored row. This shuffles, so drop ``ids`` first."""
    return with_exclusive_prefix_sum(
        df, "start", F.col("n_tokens"), [], F.col("file_number"), ["row_number"]
    )
