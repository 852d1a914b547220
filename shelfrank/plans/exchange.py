"""Table import and export between the store and external systems, using any Spark data source.

``source`` is a format name available to the session: 'json', 'orc', 'jdbc', or a connector on
the classpath, such as 'mongodb'. ``options`` are passed to the data source unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfrank import scratch
from shelfrank.plans import catalog, ingest, tables
from shelfrank.sources.store import Store

IMPORTERS = {
    tables.PRODUCTS.name: ingest.store_catalog,
    tables.RATINGS.name: ingest.store_ratings,
}

# Exports must never overwrite or delete existing data at the destination.
EXPORT_MODES = ("errorifexists", "append")


@scratch.tidy()
def import_table(
    store: Store,
    name: str,
    source: str,
    options: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the catalog or ratings table with data from an external system.

    ``renames`` maps source column names to target column names. The source is read only once, and the
    import fails if a value cannot be cast to its declared type.
    """
    source_df = (
        store.spark.read.format(source)
        .options(**options)
        .load()
        .withColumnsRenamed(dict(renames or {}))
    )
    IMPORTERS[name](
        store, scratch.materialize(tables.TABLES_BY_NAME[name].conform(source_df))
    )


def export_table(
    store: Store,
    name: str,
    source: str,
    options: Mapping[str, str],
    mode: str = EXPORT_MODES[0],
) -> None:
    """Export a stored table to an external system, such as the recommendation serving database."""
    if mode not in EXPORT_MODES:
        raise ValueError(f"mode must be one of {EXPORT_MODES}, not {mode!r}")
    read_table(store, name).write.format(source).options(**options).mode(mode).save()


def read_table(store: Store, name: str) -> DataFrame:
    """Read a stored table by name. The catalog is returned with its changes applied."""
    return (
        catalog.read_catalog(store)
        if name == tables.PRODUCTS.name
        else store.read(tables.TABLES_BY_NAME[name])
    )
