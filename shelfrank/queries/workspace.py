"""Shared query helpers for creating stores and loading the input factor model."""

from pyspark.sql import SparkSession

from shelfrank import scratch
from shelfrank.operators.als import FactorModel
from shelfrank.operators.vectors import filter_valid_vectors
from shelfrank.sources.inputs import input_path, read_input
from shelfrank.sources.store import Store, Table


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(spark, scratch.new_folder(spark, "store"))


def create_store_with_inputs(
    spark: SparkSession, data_dir: str, *input_tables: Table
) -> Store:
    """Create a store and attach each table to the input of the same name in ``data_dir``."""
    store = create_empty_store(spark)
    with store.update() as update:
        for table in input_tables:
            update.attach(table, input_path(data_dir, table.name))
    return store


def load_input_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a factor model from the valid vectors in the ``user_vectors`` and ``product_vectors`` input tables."""
    return FactorModel(
        *(
            filter_valid_vectors(read_input(spark, data_dir, name))
            for name in ("user_vectors", "product_vectors")
        )
    )
