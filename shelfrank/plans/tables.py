"""Definitions of all tables the jobs persist: schema, file layout, and merge strategy for appended rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.operators import catalog, ratings, statistics, tuning
from shelfrank.operators.ranking import top_k
from shelfrank.schemas import RECS
from shelfrank.sources.store import PART_COLUMN, Table, Transform


def sorted_by(*keys: str) -> Transform:
    """Return a layout that range-partitions and sorts by ``keys``, so lookups can skip files using Parquet statistics.

    Each file covers a narrow range of the first key. The remaining keys, followed by the source partition ID,
    allow a skewed key to be split across multiple files.
    """

    def layout(rows: DataFrame) -> DataFrame:
        partitioned_df = rows.withColumn(
            "_source", F.spark_partition_id()
        ).repartitionByRange(*keys, "_source")
        return partitioned_df.drop("_source").sortWithinPartitions(*keys)

    return layout


def sorted_within_files(*keys: str) -> Transform:
    """Return a layout that sorts each partition by ``keys``, so a lookup can read just one page per file.

    Use this when the input is too expensive to compute twice, as ``sorted_by`` requires.
    """
    return lambda rows: rows.sortWithinPartitions(*keys)


def sum_by(*keys: str, unless_zero: str | None = None) -> Transform:
    """Return a merge function that treats appended rows as deltas and sums all non-key columns by ``keys``.

    If ``unless_zero`` names a column, rows where that column sums to 0 are dropped.
    """

    def merge(rows: DataFrame) -> DataFrame:
        sums_df = rows.groupBy(*keys).agg(
            *(
                F.sum(column).alias(column)
                for column in rows.drop(PART_COLUMN, *keys).columns
            )
        )
        return sums_df.filter(F.col(unless_zero) != 0) if unless_zero else sums_df

    return merge


def upsert_by(*keys: str) -> Transform:
    """Return a merge function that upserts appended rows, keeping the latest row for each key.

    The base part is large, so it is only filtered with an anti join and never ranked.
    """

    def merge(rows: DataFrame) -> DataFrame:
        updates_df = rows.filter(F.col(PART_COLUMN) > 0)
        unchanged_df = rows.filter(F.col(PART_COLUMN) == 0).join(
            updates_df.select(*keys), list(keys), "left_anti"
        )
        return unchanged_df.unionByName(
            top_k(updates_df, keys, 1, [F.desc(PART_COLUMN)]).select(*rows.columns)
        )

    return merge


def resolve_by(resolver: Transform, *keys: str) -> Transform:
    """Return a merge function that uses ``resolver`` to resolve conflicts between rows with the same key.

    Only keys that appear in appended parts are passed to ``resolver``.
    """

    def merge(rows: DataFrame) -> DataFrame:
        base_df, updates_df = (
            rows.filter(condition).drop(PART_COLUMN)
            for condition in (F.col(PART_COLUMN) == 0, F.col(PART_COLUMN) > 0)
        )
        matched_df, unchanged_df = (
            base_df.join(updates_df.select(*keys), list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(resolver(matched_df.unionByName(updates_df)))

    return merge


def _merge_close_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product1", "product2").agg(
        F.sum("co_count").alias("co_count"),
        F.max("last_rated_at").alias("last_rated_at"),
    )


def _recs_table(name: str, key_column: str) -> Table:
    return Table(name, f"{key_column} BIGINT, recs {RECS}", upsert_by(key_column))


def _vector_table(name: str, key_column: str) -> Table:
    schema = f"{key_column} BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>"
    return Table(name, schema, upsert_by(key_column), sorted_within_files(key_column))


# Catalog and rating log

PRODUCTS = Table("products", schemas.PRODUCTS, layout=sorted_by("product_id"))
CATALOG_EDITS = Table(
    "catalog_edits",
    schemas.PRODUCT_CHANGES,
    catalog.winning_changes,
    sorted_within_files("product_id"),
)
RATINGS = Table("ratings", schemas.RATINGS, layout=sorted_by("user_id", "product_id"))
RATINGS_BY_PRODUCT = Table(
    "ratings_by_product", schemas.RATINGS, layout=sorted_by("product_id", "user_id")
)
CURRENT_RATINGS = Table(
    "current_ratings",
    f"{schemas.RATINGS}, origin STRING",
    resolve_by(ratings.current_scores, "user_id", "product_id"),
)
RECENT_RATINGS = Table(
    "recent_ratings",
    f"{schemas.RATINGS}, event_id BIGINT, rank INT",
    ratings.recent_products,
    sorted_by("user_id"),
)
QUARANTINE = Table(
    "quarantine", f"export_name STRING, {schemas.EXPORT_LINES}, reason STRING"
)
LATE_EVENTS = Table("late_events", f"stream STRING, {schemas.RATING_FEED}")
PRODUCT_DOCUMENTS = Table(
    "product_documents",
    f"product_id BIGINT, product_name STRING, n_ratings BIGINT, avg_score DOUBLE, recs {RECS}",
    file_format="json",
)

# Statistics

RATING_COUNTS = Table(
    "rating_counts", "product_id BIGINT, n_ratings BIGINT", sum_by("product_id")
)
MONTHLY_COUNTS = Table(
    "monthly_counts",
    "product_id BIGINT, yearmonth INT, n_ratings BIGINT",
    sum_by("product_id", "yearmonth"),
)
AVERAGE_SCORES = Table(
    "average_scores",
    "product_id BIGINT, avg_score DOUBLE, n_scores BIGINT, score_sum DOUBLE",
    statistics.averages_of_totals,
    layout=lambda rows: rows.orderBy(*statistics.average_score_ordering()),
)
STATISTICS_EVENTS = Table("statistics_events", "event_id BIGINT")
CATEGORY_TOP_PRODUCTS = Table(
    "category_top_products",
    "category STRING, rank INT, product_id BIGINT, avg_score DOUBLE, n_scores BIGINT",
)
RATER_SKETCHES = Table(
    "rater_sketches",
    "product_id BIGINT, yearmonth INT, n_ratings BIGINT, raters BINARY",
)
TRENDING = Table(
    "trending",
    "window_start BIGINT, top ARRAY<STRUCT<rank: INT, product_id: BIGINT, n_ratings: BIGINT>>",
    upsert_by("window_start"),
)

# Co-occurrence

ITEM_CF_RECS = _recs_table("item_cf_recs", "product_id")
CF_HISTORIES = Table(
    "cf_histories",
    "user_id BIGINT, product_id BIGINT, n BIGINT",
    sum_by("user_id", "product_id"),
    sorted_by("user_id", "product_id"),
)
# Store each pair in both directions so that all pairs for a product are co-located.
CF_PAIRS = Table(
    "cf_pairs",
    "product_id BIGINT, rid BIGINT, co_count BIGINT",
    sum_by("product_id", "rid", unless_zero="co_count"),
    sorted_by("product_id", "rid"),
)
CF_TOTALS = Table(
    "cf_totals", "product_id BIGINT, n BIGINT", sum_by("product_id", unless_zero="n")
)
CF_EVENTS = Table("cf_events", "event_id BIGINT")
MOMENTS = Table(
    "moments",
    "user_id BIGINT, slot BIGINT, product_id BIGINT, rated_at BIGINT, n BIGINT",
    sum_by("user_id", "slot", "product_id", "rated_at"),
    sorted_by("slot", "user_id"),
)
CLOSE_PAIRS = Table(
    "close_pairs",
    "product1 BIGINT, product2 BIGINT, co_count BIGINT, last_rated_at BIGINT",
    _merge_close_pairs,
)

# Tags

CONTENT_RECS = _recs_table("content_recs", "product_id")
TAG_FREQUENCIES = Table(
    "tag_frequencies", "bucket INT, df BIGINT, n_docs BIGINT, idf DOUBLE"
)
TAG_FACTORS = Table("tag_factors", "bucket INT, features ARRAY<DOUBLE>")
PREDICTED_FACTORS = Table(
    "predicted_factors", "product_id BIGINT, dim INT, factor DOUBLE"
)

# Factor models

USER_VECTORS = _vector_table("user_vectors", "user_id")
PRODUCT_VECTORS = _vector_table("product_vectors", "product_id")
WARM_START_VECTORS = _vector_table("warm_start_vectors", "product_id")
FORECAST_USERS = _vector_table("forecast_users", "user_id")
FORECAST_PRODUCTS = _vector_table("forecast_products", "product_id")
IMPLICIT_USERS = _vector_table("implicit_users", "user_id")
IMPLICIT_PRODUCTS = _vector_table("implicit_products", "product_id")
USER_RECS = _recs_table("user_recs", "user_id")
IMPLICIT_RECS = _recs_table("implicit_recs", "user_id")
LIVE_USER_RECS = _recs_table("live_user_recs", "user_id")
FACTOR_RECS = Table(
    "factor_recs",
    f"product_id BIGINT, first_rank INT, recs {RECS}",
    upsert_by("product_id", "first_rank"),
    sorted_within_files("product_id"),
)
LISTABLE_PRODUCTS = Table("listable_products", "product_id BIGINT")
LEARNED_USERS = Table(
    "learned_users", "user_id BIGINT", layout=sorted_within_files("user_id")
)
TUNING_GRID = Table("tuning_grid", tuning.GRID_SCHEMA)
SEGMENT_MEANS = Table(
    "segment_means", "segment INT, n_users BIGINT, features ARRAY<DOUBLE>"
)
USER_SEGMENTS = Table("user_segments", "user_id BIGINT, segment INT, distance DOUBLE")
DAILY_ERRORS = Table(
    "daily_errors",
    "received_day DATE, n_events BIGINT, n_cold_user BIGINT, n_cold_product BIGINT, n_scored BIGINT, "
    "error_sum DOUBLE, squared_error_sum DOUBLE",
    sum_by("received_day"),
)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
