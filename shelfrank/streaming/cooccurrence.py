"""Streaming co-occurrence counts for products rated by the same user within a time window."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.cooccurrence import (
    windowed_pair_count_deltas,
    expand_to_adjacent_slots,
    bucket_events_by_time,
)
from shelfrank.plans import tables
from shelfrank.scratch import materialize
from shelfrank.session import run_concurrently
from shelfrank.sources.store import Store, Update
from shelfrank.streaming.runner import Inbox, start_event_stream

# Two ratings by the same user co-occur if they are at most this many seconds apart.
GAP_SECONDS = 3_600


def follow_close_pairs(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that counts product pairs rated by one user within an hour, regardless of arrival time.

    A stream-stream join would keep all of a user's events under one state key. Instead, earlier
    events are stored in a table, and each batch looks up only its own and adjacent hourly buckets.
    """

    def update_pair_counts(update: Update, events: DataFrame) -> None:
        bucketed_events = bucket_events_by_time(events, GAP_SECONDS)
        nearby_events = store.lookup(
            tables.MOMENTS,
            expand_to_adjacent_slots(bucketed_events).select("slot", "user_id"),
        )
        new_events, stored_events = run_concurrently(
            store.spark,
            lambda: update.append(tables.MOMENTS, bucketed_events),
            lambda: materialize(nearby_events),
        )
        update.append(
            tables.CLOSE_PAIRS,
            windowed_pair_count_deltas(new_events, stored_events, GAP_SECONDS),
        )

    store.declare(tables.MOMENTS, tables.CLOSE_PAIRS)
    return start_event_stream(store, "close_pairs", inbox, update_pair_counts)
