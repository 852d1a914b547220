"""Job that purges abusive or closed accounts from the store."""

from pyspark.sql import DataFrame

from shelfrank import scratch
from shelfrank.operators.catalog import get_product_ids
from shelfrank.operators.ratings import get_user_ids
from shelfrank.operators.skew import salted_join
from shelfrank.plans import item_cf, statistics, tables
from shelfrank.sources.store import Store


@scratch.tidy()
def purge_users(store: Store, users: DataFrame) -> None:
    """Delete ``users`` from every table and subtract their ratings from the popularity and co-occurrence tables.

    Product pairs are generated only for these users. Their rows are deleted in the same commit, so the purge
    is idempotent. Incrementally updated popularity tables must be rebuilt first, because they do not track
    which user each merged event came from. Unreferenced data files are not deleted.
    """
    if store.has(tables.STATISTICS_EVENTS):
        raise LookupError(
            "The popularity tables hold events that are not in the log; rewrite them first."
        )
    if store.has(tables.ITEM_CF_RECS) and not store.note(item_cf.COUNTS_NOTE):
        raise LookupError(
            "The stored lists have no counts behind them; run refresh_with_counts first."
        )
    users = scratch.materialize(get_user_ids(users))
    user_tables = [
        table
        for table in tables.TABLES_BY_NAME.values()
        if store.has(table) and "user_id" in table.column_types
    ]
    with store.update() as update:
        update.replace_all(
            {
                table: salted_join(store.read(table), users, ["user_id"], "left_anti")
                for table in user_tables
            }
        )
        if store.has(tables.RATING_COUNTS):
            statistics.recount_products(
                update,
                scratch.materialize(
                    get_product_ids(store.lookup(tables.RATINGS, users))
                ),
            )
        if store.has(tables.ITEM_CF_RECS):
            item_cf.withdraw_users(update, users)
