"""Jobs that maintain the latest rating per user and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ratings import current_scores
from shelfrank.plans import tables
from shelfrank.sources.store import Store


def build(store: Store) -> None:
    """Rebuild the current ratings table from the stored rating log."""
    rating_log = store.read(tables.RATINGS).withColumn("origin", F.lit("log"))
    store.replace(tables.CURRENT_RATINGS, current_scores(rating_log))


def upsert(store: Store, delivery: DataFrame) -> None:
    """Upsert a batch from the rating feed, keeping the latest rating regardless of arrival order or redelivery."""
    with store.update() as update:
        update.append(
            tables.CURRENT_RATINGS,
            current_scores(delivery.withColumn("origin", F.lit("feed"))),
        )
