"""Helpers for adding output columns to DataFrames with arbitrary existing column names."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfrank.llm.words import iter_text_chunks


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def make_text_udf(
    kernel: Callable[..., Mapping], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs ``kernel`` on chunks of text and other columns, returning ``schema_ddl`` structs."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunk_results = (kernel(*chunk) for chunk in iter_text_chunks(*columns))
        batches = [
            pa.record_batch({field.name: result[field.name] for field in arrow_type})
            for result in chunk_results
        ]
        structs = [batch.to_struct_array().cast(arrow_type) for batch in batches]
        return pa.chunked_array(structs, arrow_type).combine_chunks()

    # The UDF is deterministic; marking it nondeterministic only stops Catalyst from re-evaluating it for a filter.
    return F.arrow_udf(apply, schema).asNondeterministic()
