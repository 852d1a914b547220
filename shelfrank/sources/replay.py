"""Replay archived tables as source files.

Backfills use this to run the file-based loaders and streams over historical data. Rows are not modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import files, scratch
from shelfrank.functions.numbers import uniform_hash
from shelfrank.sources.exports import LINE_END

NUM_BATCHES = 3


def _write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write lines as text, doubling U+FEFF at the start of a file because readers strip it as a byte-order mark."""
    bom = "\N{BYTE ORDER MARK}"
    indexed_df = lines.select(
        "raw_line", (F.monotonically_increasing_id() % 2**33).alias("place")
    )
    needs_bom = (F.col("place") == 0) & F.col("raw_line").startswith(bom)
    escaped_df = indexed_df.select(
        F.when(needs_bom, F.concat(F.lit(bom), "raw_line")).otherwise(F.col("raw_line"))
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(output_dir, lineSep=LINE_END)


def write_text_files(lines: DataFrame) -> str:
    """Write the ``raw_line`` column as text files and return the output directory."""
    output_dir = scratch.new_folder(lines.sparkSession, "export")
    _write_lines(lines, output_dir)
    return output_dir


def write_batches(
    df: DataFrame, num_batches: int = NUM_BATCHES, file_format: str = "parquet"
) -> str:
    """Partition a file-backed table into one subdirectory per batch and return the parent directory.

    Rows are assigned regardless of their content, so events arrive out of order and duplicates
    can land in different batches, as they may with at-least-once delivery.
    """
    output_dir = scratch.new_folder(df.sparkSession, "deliveries")
    batch_col = F.floor(uniform_hash(0, F.monotonically_increasing_id()) * num_batches)
    batched_df = df.withColumn("delivery", batch_col)
    if file_format == "text":
        for batch_id in range(num_batches):
            _write_lines(
                batched_df.filter(F.col("delivery") == batch_id),
                f"{output_dir}/delivery={batch_id}",
            )
    else:
        batched_df.write.save(output_dir, format=file_format, partitionBy="delivery")
    return output_dir


def split_into_batches(
    df: DataFrame, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` with ``write_batches`` and read each batch back as a DataFrame."""
    spark = df.sparkSession
    batch_dirs = files.glob_paths(spark, f"{write_batches(df, num_batches)}/delivery=*")
    return [spark.read.schema(df.schema).parquet(batch_dir) for batch_dir in batch_dirs]
