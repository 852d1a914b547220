"""Streaming ingestion of rating text files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.plans import tables
from shelfrank.plans.ingest import RATINGS_BY
from shelfrank.sources.exports import (
    RATING_EXPORT,
    get_rejected_lines,
    get_valid_records,
    parse_lines,
)
from shelfrank.sources.store import Store, Update
from shelfrank.streaming.runner import Inbox, start_stream


def follow_rating_files(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that appends valid records to the rating tables and quarantines malformed lines."""

    def ingest_batch(update: Update, parsed_df: DataFrame) -> None:
        ratings_by_table = dict.fromkeys(
            RATINGS_BY.values(), get_valid_records(parsed_df, RATING_EXPORT, "drop")
        )
        update.append_all(
            ratings_by_table
            | {tables.QUARANTINE: get_rejected_lines(parsed_df, RATING_EXPORT)}
        )

    store.declare(*RATINGS_BY.values(), tables.QUARANTINE)
    return start_stream(
        store,
        "rating_files",
        inbox,
        parse_lines(inbox.lines(store.spark), RATING_EXPORT),
        ingest_batch,
    )
