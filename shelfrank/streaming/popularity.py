"""Streaming popularity statistics from the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank import schemas
from shelfrank.operators.statistics import TOP_K_PER_PERIOD, top_by_rating_count
from shelfrank.plans import tables
from shelfrank.plans.statistics import add_events
from shelfrank.sources.store import Store, Update
from shelfrank.streaming.runner import Inbox, start_stream, start_event_stream


def follow_statistics(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that updates the stored counts, monthly counts and mean scores from the rating feed.

    Processed events are tracked in the store, so any that a batch job has already merged are skipped.
    """
    store.declare(tables.RATING_COUNTS, tables.MONTHLY_COUNTS, tables.AVERAGE_SCORES)
    return start_stream(
        store,
        "statistics",
        inbox,
        inbox.records(store.spark, schemas.RATING_FEED),
        add_events,
    )


def follow_trending(
    store: Store,
    inbox: Inbox,
    k: int = TOP_K_PER_PERIOD,
    length: str = "24 hours",
    every: str = "6 hours",
) -> StreamingQuery:
    """Start a stream that maintains the ``k`` most rated products per sliding window over ``received_at``.

    Counts only increase, so a window's new top-k can be computed from its previous top-k and the
    counts that the batch changed.
    """

    def count_by_window(events: DataFrame) -> DataFrame:
        grouped = events.groupBy(F.window("received_at", length, every), "product_id")
        counts = grouped.agg(F.count("*").alias("n_ratings"))
        return counts.select(
            F.unix_seconds("window.start").alias("window_start"),
            "product_id",
            "n_ratings",
        )

    def rerank(update: Update, new_counts: DataFrame) -> None:
        old_top = _entries(
            store.lookup(tables.TRENDING, new_counts.select("window_start"))
        ).drop("rank")
        counts = (
            old_top.union(new_counts)
            .groupBy("window_start", "product_id")
            .agg(F.max("n_ratings").alias("n_ratings"))
        )
        top = F.sort_array(
            F.collect_list(F.struct("rank", "product_id", "n_ratings"))
        ).alias("top")
        update.append(
            tables.TRENDING,
            top_by_rating_count(counts, "window_start", k)
            .groupBy("window_start")
            .agg(top),
        )

    store.declare(tables.TRENDING)
    return start_event_stream(store, "trending", inbox, rerank, count_by_window)


def _entries(trending_df: DataFrame) -> DataFrame:
    return trending_df.select("window_start", F.inline("top"))


def read_trending(store: Store) -> DataFrame:
    """Read the trending products as ``(window_start, rank, product_id, n_ratings)`` rows."""
    return _entries(store.read(tables.TRENDING))
