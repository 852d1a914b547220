"""Streaming updates of each user's recent ratings and the recommendations based on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank import limits, schemas
from shelfrank.operators.catalog import filter_to_catalog
from shelfrank.operators.personal import from_neighbours
from shelfrank.operators.ranking import (
    USER_TOP_K,
    flatten,
    collect_lists,
    with_empty_lists,
)
from shelfrank.operators.ratings import RECENT_PRODUCTS, recent_products, get_user_ids
from shelfrank.operators.vectors import limit_duplicate_vectors
from shelfrank.plans import tables
from shelfrank.plans.catalog import read_catalog
from shelfrank.plans.factors import read_vectors
from shelfrank.sources.store import Store, Update
from shelfrank.streaming.runner import Inbox, start_stream

LISTABLE_NOTE = "listable_products_of"


def _upsert_histories(update: Update, events: DataFrame) -> DataFrame:
    """Upsert and return the rating histories of the batch's users. Reprocessing an event is idempotent."""
    existing = update.store.lookup(tables.RECENT_RATINGS, events.select("user_id"))
    return update.append(
        tables.RECENT_RATINGS,
        recent_products(existing.unionByName(events, allowMissingColumns=True)),
    )


def follow_recent_ratings(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that maintains each user's twenty most recently rated products, regardless of arrival order."""
    store.declare(tables.RECENT_RATINGS)
    return start_stream(
        store,
        "recent_ratings",
        inbox,
        inbox.records(store.spark, schemas.RATING_FEED),
        _upsert_histories,
    )


def _get_eligible_products(update: Update, k: int) -> DataFrame:
    """Return the catalog products eligible for recommendation, cached per catalog and model version.

    Products with identical vectors tie for every user, so only the lowest ids are kept: enough to
    fill a top-k list even when the user's own recently rated products are among them.
    """
    store = update.store
    source_tables = (tables.PRODUCTS, tables.CATALOG_EDITS, tables.PRODUCT_VECTORS)
    version = [
        k,
        *(store.folders(table) for table in source_tables if store.has(table)),
    ]
    if store.note(LISTABLE_NOTE) != version:
        vectors = filter_to_catalog(
            read_vectors(store, tables.PRODUCT_VECTORS), read_catalog(store)
        )
        update.replace(
            tables.LISTABLE_PRODUCTS,
            limit_duplicate_vectors(vectors, "product_id", k + RECENT_PRODUCTS),
        )
        update.note(LISTABLE_NOTE, version)
    return update.read(tables.LISTABLE_PRODUCTS)


def follow_user_recs(store: Store, inbox: Inbox, k: int = USER_TOP_K) -> StreamingQuery:
    """Start a stream that refreshes a user's recommendations whenever they rate a product.

    Candidates are the stored nearest neighbours of the user's recently rated products.
    """

    def refresh_recs(update: Update, events: DataFrame) -> None:
        histories = _upsert_histories(update, events)
        seed_products = histories.select(
            "user_id", "product_id", F.col("score").alias("weight")
        )
        seed_products = seed_products.repartition(
            limits.get_task_count(seed_products), "user_id"
        )
        neighbours = flatten(
            store.lookup(tables.FACTOR_RECS, histories.select("product_id")),
            "product_id",
        )
        recs = from_neighbours(
            seed_products,
            filter_to_catalog(neighbours, _get_eligible_products(update, k), "rid"),
            k,
        )
        update.append(
            tables.LIVE_USER_RECS,
            with_empty_lists(collect_lists(recs, "user_id"), get_user_ids(histories)),
        )

    store.declare(tables.RECENT_RATINGS, tables.LIVE_USER_RECS)
    return start_stream(
        store,
        "user_recs",
        inbox,
        inbox.records(store.spark, schemas.RATING_FEED),
        refresh_recs,
    )
