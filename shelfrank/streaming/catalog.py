"""Apply a stream of product changes to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank import schemas
from shelfrank.operators import catalog, tags
from shelfrank.plans import content, tables
from shelfrank.plans.catalog import FREQUENCIES_CURRENT_NOTE, read_catalog
from shelfrank.sources.store import Store, Update
from shelfrank.streaming.runner import Inbox, start_stream


def _load_or_fit_frequencies(store: Store, num_buckets: int) -> DataFrame:
    """Load the saved tag frequencies, or refit them if a batch job has since changed the catalog."""
    if store.note(FREQUENCIES_CURRENT_NOTE):
        return store.read(tables.TAG_FREQUENCIES)
    return tags.fit_frequencies(tags.tokenize_tags(read_catalog(store)), num_buckets)


def _merge_changes(update: Update, changes: DataFrame) -> None:
    store = update.store
    product_ids = changes.select("product_id")
    stored_changes = store.lookup(tables.CATALOG_EDITS, product_ids)
    old_products = catalog.apply_changes(
        store.lookup(tables.PRODUCTS, product_ids), stored_changes
    )
    latest_changes = update.append(
        tables.CATALOG_EDITS,
        catalog.winning_changes(stored_changes.unionByName(changes)),
    )
    removed = tags.tokenize_tags(old_products)
    added = tags.tokenize_tags(latest_changes.filter(~F.col("is_deleted")))

    num_buckets = store.note(content.BUCKETS_NOTE, tags.NUM_BUCKETS)
    frequencies = tags.update_frequencies(
        _load_or_fit_frequencies(store, num_buckets), removed, added, num_buckets
    )
    content.save_frequencies(update, frequencies, num_buckets)


def follow_changes(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that merges product changes into the catalog and keeps tag frequencies in sync.

    Each batch subtracts its products' old documents from the frequencies and adds the new ones.
    A stale or duplicate change subtracts and adds the same document, so it has no net effect.
    """
    if not store.note(FREQUENCIES_CURRENT_NOTE):
        content.fit_frequencies(
            store, store.note(content.BUCKETS_NOTE, tags.NUM_BUCKETS)
        )
    store.declare(tables.CATALOG_EDITS)
    return start_stream(
        store,
        "catalog_changes",
        inbox,
        inbox.records(store.spark, schemas.PRODUCT_CHANGES),
        _merge_changes,
    )
