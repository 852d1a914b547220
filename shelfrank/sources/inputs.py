"""Read input tables from a directory that holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schemas

INPUT_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "products": schemas.PRODUCTS,
    "rating_lines": schemas.EXPORT_LINES,
    "product_lines": schemas.EXPORT_LINES,
    "rating_feed": schemas.RATING_FEED,
    "product_changes": schemas.PRODUCT_CHANGES,
    "user_vectors": schemas.USER_VECTORS,
    "product_vectors": schemas.PRODUCT_VECTORS,
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
