"""Registry that maps each CLI command to its job function and options."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schemas
from shelfrank.cli.options import OptionGroup, Option
from shelfrank.operators.als import AlsSettings
from shelfrank.operators.neighbours import SIMILAR_COSINE
from shelfrank.operators.ranking import NEIGHBOUR_TOP_K, USER_TOP_K
from shelfrank.operators.ratings import SEED
from shelfrank.operators.segments import NUM_SEGMENTS
from shelfrank.operators.statistics import TOP_K_PER_CATEGORY
from shelfrank.operators.tags import NUM_BUCKETS
from shelfrank.operators.tuning import GRID_FACTORS, GRID_REGS
from shelfrank.plans import (
    catalog,
    catalog_lists,
    content,
    current_ratings,
    exchange,
    factors,
    ingest,
    item_cf,
    purge,
    rebuild,
    sql,
    statistics,
    tables,
    tuning,
)
from shelfrank.queries.registry import QUERIES
from shelfrank.sources import exports
from shelfrank.sources.store import Store
from shelfrank.streaming.catalog import follow_changes
from shelfrank.streaming.cooccurrence import follow_close_pairs
from shelfrank.streaming.ingest import follow_rating_files
from shelfrank.streaming.model import follow_and_learn, follow_error
from shelfrank.streaming.popularity import follow_statistics, follow_trending
from shelfrank.streaming.runner import Inbox
from shelfrank.streaming.users import follow_recent_ratings, follow_user_recs


def _run_query(name: str, data_dir: str, output: str | None) -> DataFrame | None:
    """Run a predefined query on a directory of input tables."""
    result_df = QUERIES[name](SparkSession.active(), data_dir)
    return result_df.write.parquet(output) if output else result_df


def _list_unused_folders(store: Store) -> list[str]:
    """List directories no longer referenced by any table, which can be deleted once they have no active readers."""
    return store.unused_folders()


def _parquet_reader(schema: str) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: spark.read.schema(schema).parquet(path)


def _list_length_option(default: int) -> Option:
    return Option("k", "--list-length", "entries per list", default)


def _als_options(defaults: AlsSettings) -> OptionGroup:
    options = FACTORS, Option("reg", "--reg", "regularization"), ITERATIONS, RANDOM_SEED
    return OptionGroup(
        "settings",
        AlsSettings,
        [replace(opt, default=getattr(defaults, opt.parameter)) for opt in options],
    )


STORE = Option("store", "--store", "the store's folder", opener=Store)
TABLE = Option(
    "name", "--table", "the table's name", choices=sorted(tables.TABLES_BY_NAME)
)
RUN_ID = Option(
    "run_id",
    "--run-id",
    "a name such as the date; repeat it to resume an interrupted run",
)
EXPORTS = (
    Option("products_path", "--products", "the catalog export"),
    Option("ratings_path", "--ratings", "the rating export"),
    Option(
        "mode",
        "--mode",
        "whether a bad line fails the load or is quarantined",
        "strict",
        exports.MODES,
    ),
)
EXTERNAL_SOURCE = (
    Option("source", "--format", "a Spark data source, such as json, jdbc or mongodb"),
    Option("options", "--options", "options of the data source", {}),
)
RATING_FEED = Option(
    "delivery",
    "--delivery",
    "Parquet files of the rating feed",
    opener=_parquet_reader(schemas.RATING_FEED),
)
PRODUCT_CHANGES = Option(
    "changes",
    "--delivery",
    "Parquet files of catalog edits",
    opener=_parquet_reader(schemas.PRODUCT_CHANGES),
)
RECALL = Option(
    "recall",
    "--recall",
    "the share of the exact entries to find; less than 1 is cheaper",
    1.0,
)
TAG_BUCKETS = Option("buckets", "--buckets", "hash buckets for tag words", NUM_BUCKETS)
MIN_COSINE = Option(
    "least",
    "--least-cosine",
    "the cosine from which products are similar",
    SIMILAR_COSINE,
)
FACTORS = Option("factors", "--factors", "numbers per vector", AlsSettings.factors)
ITERATIONS = Option(
    "iterations", "--iterations", "passes over both sides", AlsSettings.iterations
)
RANDOM_SEED = Option("seed", "--seed", "seed of all random choices", SEED)
INBOX = OptionGroup(
    "inbox",
    Inbox,
    [
        Option("path", "--inbox", "the folder in which files arrive"),
        Option(
            "files_per_batch",
            "--files-per-batch",
            "the most files that one batch takes",
            Inbox.files_per_batch,
        ),
        Option(
            "interval",
            "--interval",
            "keep watching at this interval, such as '1 minute'",
            None,
        ),
        Option(
            "horizon",
            "--horizon",
            "how late an event can come, such as '30 days'; bounds stream state",
            None,
        ),
    ],
)

COMMANDS = {
    # Ingestion and export
    "rebuild": (rebuild.rebuild, STORE, RUN_ID, *EXPORTS),
    "load": (ingest.load_exports, STORE, *EXPORTS),
    "validate": (
        ingest.validate_exports,
        STORE,
        Option(
            "product_lines",
            "--products",
            "the catalog export",
            opener=exports.read_lines,
        ),
        Option(
            "rating_lines", "--ratings", "the rating export", opener=exports.read_lines
        ),
    ),
    "audit": (ingest.audit, STORE),
    "merge-catalog": (catalog.merge_changes, STORE, PRODUCT_CHANGES),
    "merge-catalog-and-lists": (
        catalog_lists.merge_changes,
        STORE,
        PRODUCT_CHANGES,
        _list_length_option(USER_TOP_K),
        Option(
            "neighbours",
            "--neighbours",
            "entries per list of tag neighbours",
            NEIGHBOUR_TOP_K,
        ),
        TAG_BUCKETS,
    ),
    "purge-users": (
        purge.purge_users,
        STORE,
        Option(
            "users",
            "--users",
            "Parquet files with a column user_id",
            opener=_parquet_reader("user_id BIGINT"),
        ),
    ),
    "import-table": (
        exchange.import_table,
        STORE,
        replace(TABLE, choices=sorted(exchange.IMPORTERS)),
        *EXTERNAL_SOURCE,
        Option("renames", "--rename", "the other system's column names and ours", {}),
    ),
    "export-table": (
        exchange.export_table,
        STORE,
        TABLE,
        *EXTERNAL_SOURCE,
        Option(
            "mode",
            "--mode",
            "what to do if the destination exists",
            "errorifexists",
            exchange.EXPORT_MODES,
        ),
    ),
    "export-documents": (catalog.export_documents, STORE),
    "show": (exchange.read_table, STORE, TABLE),
    "sql": (sql.ask, STORE, Option("statement", "--statement", "the SQL text")),
    "unused-folders": (_list_unused_folders, STORE),
    "query": (
        _run_query,
        Option("name", "--name", "the query", choices=sorted(QUERIES)),
        Option("data_dir", "--data", "the folder of input tables"),
        Option(
            "output",
            "--output",
            "a new folder for the result, instead of printing its first rows",
            None,
        ),
    ),
    # Statistics
    "statistics": (statistics.refresh, STORE),
    "merge-statistics": (statistics.merge_delivery, STORE, RATING_FEED),
    "category-tops": (
        statistics.refresh_category_tops,
        STORE,
        _list_length_option(TOP_K_PER_CATEGORY),
    ),
    "rater-sketches": (statistics.refresh_rater_sketches, STORE),
    "current-ratings": (current_ratings.build, STORE),
    "merge-current-ratings": (current_ratings.upsert, STORE, RATING_FEED),
    # Item-based collaborative filtering and tag similarity
    "item-cf": (item_cf.refresh, STORE, _list_length_option(NEIGHBOUR_TOP_K)),
    "item-cf-with-counts": (
        item_cf.refresh_with_counts,
        STORE,
        _list_length_option(NEIGHBOUR_TOP_K),
    ),
    "merge-item-cf": (item_cf.merge_delivery, STORE, RATING_FEED),
    "content": (
        content.refresh,
        STORE,
        _list_length_option(NEIGHBOUR_TOP_K),
        TAG_BUCKETS,
    ),
    "tag-frequencies": (content.fit_frequencies, STORE, TAG_BUCKETS),
    "vectors-from-tags": (content.vectors_from_tags, STORE, TAG_BUCKETS),
    # Factor models
    "factors": (
        factors.refresh,
        STORE,
        _als_options(AlsSettings()),
        _list_length_option(USER_TOP_K),
        MIN_COSINE,
    ),
    "train": (factors.train, STORE, _als_options(AlsSettings())),
    "tune": (
        tuning.tune,
        STORE,
        Option("factor_counts", "--factors", "factor counts to try", GRID_FACTORS),
        Option("regs", "--regs", "regularizations to try", GRID_REGS),
        ITERATIONS,
        RANDOM_SEED,
    ),
    "warm-start": (factors.warm_start, STORE, RUN_ID, _als_options(AlsSettings())),
    "implicit": (
        factors.refresh_implicit,
        STORE,
        _als_options(factors.IMPLICIT_SETTINGS),
        Option(
            "confidence",
            "--confidence",
            "weight of a rating",
            factors.IMPLICIT_CONFIDENCE,
        ),
        _list_length_option(USER_TOP_K),
    ),
    "forecaster": (tuning.train_forecaster, STORE, RANDOM_SEED),
    "import-model": (
        factors.import_model,
        STORE,
        Option(
            "user_vectors",
            "--users",
            "Parquet files of vectors",
            opener=_parquet_reader(schemas.USER_VECTORS),
        ),
        Option(
            "product_vectors",
            "--products",
            "Parquet files of vectors",
            opener=_parquet_reader(schemas.PRODUCT_VECTORS),
        ),
        FACTORS,
    ),
    "fold-in": (factors.fold_in, STORE, RATING_FEED),
    "user-lists": (
        factors.refresh_user_lists,
        STORE,
        _list_length_option(USER_TOP_K),
        RECALL,
    ),
    "similar-lists": (factors.refresh_similar_lists, STORE, MIN_COSINE, RECALL),
    "segments": (
        factors.refresh_segments,
        STORE,
        Option("k", "--segments", "how many", NUM_SEGMENTS),
        RANDOM_SEED,
    ),
    # Streaming jobs
    "follow-rating-files": (follow_rating_files, STORE, INBOX),
    "follow-catalog": (follow_changes, STORE, INBOX),
    "follow-statistics": (follow_statistics, STORE, INBOX),
    "follow-trending": (follow_trending, STORE, INBOX),
    "follow-recent-ratings": (follow_recent_ratings, STORE, INBOX),
    "follow-user-recs": (
        follow_user_recs,
        STORE,
        INBOX,
        _list_length_option(USER_TOP_K),
    ),
    "follow-close-pairs": (follow_close_pairs, STORE, INBOX),
    "follow-model-error": (follow_error, STORE, INBOX),
    "follow-model-learning": (
        follow_and_learn,
        STORE,
        INBOX,
        _list_length_option(USER_TOP_K),
    ),
}
