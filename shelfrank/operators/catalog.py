"""Product catalog operations: extracting ids and categories, applying changes and diffing versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import trim_text
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import salted_join, salted_lookup_joins
from shelfrank.schemas import PRODUCT_TEXT_COLUMNS


def get_product_ids(products: DataFrame) -> DataFrame:
    """Return the distinct ``product_id`` values of a catalog or any other DataFrame with that column."""
    return products.select("product_id").distinct()


def filter_to_catalog(
    df: DataFrame, products: DataFrame, column: str = "product_id"
) -> DataFrame:
    """Keep the rows whose ``column`` matches a product id in the catalog."""
    return salted_lookup_joins(
        df, {column: get_product_ids(products).toDF(column)}, "left_semi"
    ).select(*df.columns)


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct ``(product_id, category)`` pairs across all rows of each product."""
    exploded = products.select(
        "product_id", F.explode(F.split("categories", r"\|")).alias("category")
    )
    return (
        exploded.withColumn("category", trim_text(F.col("category")))
        .filter(F.col("category") != "")
        .distinct()
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per product, including deletes. Ties go to the higher ``change_id``."""
    return top_k(
        changes, ["product_id"], 1, [F.desc("changed_at"), F.desc("change_id")]
    ).drop("rank")


def apply_changes(products: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``winning_changes``. Unchanged products keep all their rows."""
    unchanged = salted_join(
        products, latest_changes.select("product_id"), ["product_id"], "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~F.col("is_deleted")).select(*products.columns)
    )


def find_new_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the products that are not in the catalog and whose latest change is not a delete."""
    upserts = winning_changes(changes).filter(~F.col("is_deleted"))
    return upserts.join(get_product_ids(products), "product_id", "left_anti").select(
        *products.columns
    )


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids whose record sets differ, with ``status`` and ``tags_changed``.

    Nulls are treated as empty strings. To avoid collecting the sets, each record and then each ``tags``
    value is flagged with the catalog versions it appears in.
    """

    def with_source_flags(catalog: DataFrame, is_old: bool) -> DataFrame:
        records = catalog.select("product_id", *PRODUCT_TEXT_COLUMNS).fillna("")
        return records.withColumns(
            {"in_old": F.lit(is_old), "in_new": F.lit(not is_old)}
        )

    def any_of(condition: Column | str, name: str) -> Column:
        return F.bool_or(condition).alias(name)

    flags = (any_of("in_old", "in_old"), any_of("in_new", "in_new"))
    is_unmatched = F.col("in_old") != F.col("in_new")
    records = (
        with_source_flags(old, True)
        .unionByName(with_source_flags(new, False))
        .groupBy("product_id", *PRODUCT_TEXT_COLUMNS)
        .agg(*flags)
    )
    tag_texts = records.groupBy("product_id", "tags").agg(
        *flags, any_of(is_unmatched, "differs")
    )
    ids = tag_texts.groupBy("product_id").agg(
        *flags, any_of("differs", "differs"), any_of(is_unmatched, "tags_changed")
    )
    status = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .otherwise("changed")
    )
    return ids.filter("differs").select(
        "product_id", status.alias("status"), "tags_changed"
    )
