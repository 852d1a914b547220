"""Jobs that update the stored catalog and export it for a document store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators import catalog, statistics
from shelfrank.operators.ranking import with_empty_lists
from shelfrank.plans import tables
from shelfrank.sources.store import Store, Update

# Metadata flag that is true while the stored tag frequencies are up to date with the catalog.
FREQUENCIES_CURRENT_NOTE = "tag_frequencies_current"


def read_catalog(store: Store) -> DataFrame:
    """Read the catalog snapshot with all subsequent changes applied."""
    products = store.read(tables.PRODUCTS)
    if not store.has(tables.CATALOG_EDITS):
        return products
    return catalog.apply_changes(products, store.read(tables.CATALOG_EDITS))


def add_changes(update: Update, changes: DataFrame) -> DataFrame:
    """Stage a batch of changes and return the catalog as it will be after the commit."""
    update.append(tables.CATALOG_EDITS, catalog.winning_changes(changes))
    update.note(FREQUENCIES_CURRENT_NOTE, False)
    return catalog.apply_changes(
        update.read(tables.PRODUCTS), update.read(tables.CATALOG_EDITS)
    )


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Merge a batch of upserts and deletes. The cost depends only on the batch.

    The latest change per product is retained, including tombstones, so batches can safely arrive out of
    order or more than once.
    """
    with store.update() as update:
        add_changes(update, changes)


def export_documents(store: Store) -> None:
    """Write one JSON line per catalog product with its statistics and stored co-occurrence recommendations."""
    names = (
        read_catalog(store)
        .groupBy("product_id")
        .agg(F.max("product_name").alias("product_name"))
    )
    rating_stats = statistics.product_rating_stats(store.read(tables.RATINGS))
    recs = with_empty_lists(store.read(tables.ITEM_CF_RECS), names.select("product_id"))
    documents = (
        names.join(rating_stats, "product_id", "left")
        .fillna(0, ["n_ratings"])
        .join(recs, "product_id")
    )
    store.replace(tables.PRODUCT_DOCUMENTS, documents)
