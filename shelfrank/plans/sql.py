"""Spark SQL interface to the rating log."""

from pyspark.sql import DataFrame

from shelfrank.functions.dates import year_month_sql
from shelfrank.plans import tables
from shelfrank.sources.store import Store


def register_views(ratings: DataFrame) -> None:
    """Register the temporary views ``ratings`` and ``rating_months`` and the function ``year_month(seconds)``.

    The function is defined in SQL, so Spark inlines it instead of calling Python.
    """
    spark = ratings.sparkSession
    ratings.createOrReplaceTempView("ratings")
    signature = "year_month(seconds BIGINT) RETURNS INT"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {year_month_sql('seconds')}"
    )
    rating_months = spark.sql(
        "SELECT product_id, score, year_month(rated_at) AS yearmonth FROM ratings"
    )
    rating_months.createOrReplaceTempView("rating_months")


def ask(store: Store, statement: str) -> DataFrame:
    """Run a SQL statement against the ``ratings`` and ``rating_months`` views of the stored rating log."""
    register_views(store.read(tables.RATINGS))
    return store.spark.sql(statement)
