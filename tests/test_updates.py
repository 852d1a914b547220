"""Batch and streaming updates tolerate duplicates, out-of-order delivery and interruptions."""

import os
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank import schemas
from shelfrank.operators.ranking import flatten
from shelfrank.plans import (
    tables,
)
from shelfrank.sources import replay
from shelfrank.streaming.ingest import follow_rating_files
from shelfrank.streaming.popularity import follow_trending, read_trending
from shelfrank.streaming.runner import Inbox
from tests import made_up_shop
from tests.stops import inject_commit_failure

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def merge_with_unreliable_delivery(merge, store, df, monkeypatch):
    """Merge two batches out of order: apply the second, fail the first before commit, retry it, then replay the second."""
    first_batch, second_batch = replay.split_into_batches(df, 2)
    merge(store, second_batch)
    inject_commit_failure(monkeypatch, 1, published=False)
    with pytest.raises(InterruptedError):
        merge(store, first_batch)
    merge(store, first_batch)
    merge(store, second_batch)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_ingests_file_with_old_modification_time(store, inbox):
    for name, modified_at in (("new", NOON), ("old", NOON - timedelta(days=1_000))):
        (inbox / name).write_text("1,2,3,4")
        os.utime(inbox / name, (modified_at.timestamp(),) * 2)
        follow_rating_files(store, Inbox(str(inbox))).awaitTermination()
    assert store.read(tables.RATINGS).count() == 2


def test_stream_fails_when_checkpoint_is_behind_store(store, inbox):
    (inbox / "ratings").write_text("1,2,3,4")
    with store.update() as update:
        update.note("last_batch_of_rating_files", 5)
    with pytest.raises(StreamingQueryException, match="behind the store"):
        follow_rating_files(store, Inbox(str(inbox))).awaitTermination()


def test_watermark_evicts_old_state_and_still_deduplicates(store, inbox):
    older_event = (1, 7, 1, 4.0, 0, NOON)
    newer_event = (2, 7, 2, 4.0, 0, NOON + timedelta(days=30))
    for batch_id, events in enumerate(([older_event], [older_event, newer_event])):
        pq.write_table(
            made_up_shop.to_arrow_table(events, schemas.RATING_FEED),
            inbox / f"{batch_id}.parquet",
        )
        stream = follow_trending(store, Inbox(str(inbox), horizon="2 days"))
        stream.awaitTermination()
    assert (
        sorted(read_trending(store).select("product_id", "n_ratings").collect())
        == [(1, 1)] * 4 + [(2, 1)] * 4
    )
    assert sorted(
        state.numRowsTotal for state in stream.lastProgress.stateOperators
    ) == [1, 4]
    assert any(
        "rocksdb" in metric
        for metric in stream.lastProgress.stateOperators[0].customMetrics
    )


def test_event_older_than_watermark_is_routed_to_late_events(store, inbox):
    on_time_event = (2, 7, 2, 4.0, 0, NOON + timedelta(days=30))
    late_event = (1, 7, 1, 4.0, 0, NOON)
    for batch_id, event in enumerate((on_time_event, late_event)):
        pq.write_table(
            made_up_shop.to_arrow_table([event], schemas.RATING_FEED),
            inbox / f"{batch_id}.parquet",
        )
        follow_trending(store, Inbox(str(inbox), horizon="2 days")).awaitTermination()
    assert store.read(tables.LATE_EVENTS).select("stream", "event_id").collect() == [
        ("trending", 1)
    ]
