"""Read a directory as a stream and apply each micro-batch to the store exactly once."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfrank import files, schemas, scratch
from shelfrank.plans import tables
from shelfrank.session import set_defaults
from shelfrank.sources import exports, replay
from shelfrank.sources.store import Store, Transform, Update

# By default Spark ignores a file that is a week older than the newest, which would drop late-arriving files.
MAX_FILE_AGE = "36500d"

# Use RocksDB because streaming state can outgrow the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[Update, DataFrame], None]


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by event id to limit shuffle skew; streaming deduplication has no map-side step."""
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


@dataclass(frozen=True)
class Inbox:
    """A landing directory that is scanned recursively for new files.

    With a trigger ``interval`` such as '1 minute', the query keeps polling. Without one, it processes
    the available files and stops, and the next run picks up those that have arrived since.

    ``horizon`` is the watermark delay, such as '30 days': the longest an event may lag its ``received_at``.
    An event that arrives later may go uncounted, and is recorded in the ``late_events`` table.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    horizon: str | None = None

    @classmethod
    def replaying(
        cls,
        df: DataFrame,
        file_format: str = "parquet",
        batches: int = replay.NUM_BATCHES,
    ) -> "Inbox":
        """Create an inbox that replays an archived table in several batches."""
        replay_dir = replay.write_batches(df, batches, file_format)
        n_files = len(files.glob_paths(df.sparkSession, f"{replay_dir}/*/part-*"))
        return cls(replay_dir, max(math.ceil(n_files / batches), 1))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a stream of lines."""
        return exports.to_raw_lines(
            self._reader(spark).text(self.path, lineSep=exports.LINE_END)
        )

    def records(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream of records."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=MAX_FILE_AGE,
            recursiveFileLookup=True,
        )


def start_stream(
    store: Store, name: str, inbox: Inbox, stream_df: DataFrame, handler: BatchHandler
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df``, read from ``inbox``, to the store.

    The batch id is committed atomically with the batch's writes. If Spark replays a batch after a
    restart, the id shows whether it has already been applied.
    """
    last_batch_note = f"last_batch_of_{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(last_batch_note, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {name!r} is behind the store, which has batch {last_batch_id}."
            )
        with scratch.tidy():
            # Even a replayed batch must be computed so that Spark commits the query's own state.
            materialized_df = scratch.materialize(batch_df, store.spark)
            if batch_id > last_batch_id:
                with store.update() as update:
                    handler(update, materialized_df)
                    update.note(last_batch_note, batch_id)

    set_defaults(store.spark, STATE_DEFAULTS)
    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def _record_late_events(
    update: Update, name: str, events: DataFrame, watermark_delay: str
) -> None:
    """Record events at or behind the watermark set by earlier batches, then advance the watermark."""
    watermark_note = f"watermark_of_{name}"
    watermark = F.lit(update.store.note(watermark_note)).cast("bigint")
    is_late = F.unix_micros("received_at") <= watermark
    batch_watermark = F.unix_micros(
        F.max("received_at") - F.expr(f"INTERVAL '{watermark_delay}'")
    )
    any_late, next_watermark = events.agg(
        F.bool_or(is_late), F.greatest(batch_watermark, watermark)
    ).first()
    if any_late:
        update.append(
            tables.LATE_EVENTS,
            events.filter(is_late).distinct().withColumn("stream", F.lit(name)),
        )
    update.note(watermark_note, next_watermark)


def start_event_stream(
    store: Store,
    name: str,
    inbox: Inbox,
    handler: BatchHandler,
    transform: Transform = lambda events: events,
) -> StreamingQuery:
    """Deduplicate the rating feed, apply the streaming ``transform`` and run the result with ``start_stream``.

    Spark's state store tracks the event ids, partitioned by id. Without ``inbox.horizon`` an event may be
    redelivered after any delay, so the deduplication state is never evicted.
    """
    feed = inbox.records(store.spark, schemas.RATING_FEED).mapInArrow(
        _deduplicate_locally, schemas.RATING_FEED
    )
    if inbox.horizon is None:
        return start_stream(
            store, name, inbox, transform(feed.dropDuplicates(["event_id"])), handler
        )

    def handle_with_late_events(update: Update, batch_df: DataFrame) -> None:
        handler(update, batch_df.filter(F.isnull("arrival")).drop("arrival"))
        _record_late_events(
            update,
            name,
            batch_df.filter(F.isnotnull("arrival")).select("arrival.*"),
            inbox.horizon,
        )

    # Spark drops late rows silently, so a copy of every event bypasses the stateful operators.
    on_time_df = transform(
        feed.withWatermark("received_at", inbox.horizon).dropDuplicates(
            ["event_id", "received_at"]
        )
    )
    combined_df = on_time_df.unionByName(
        feed.select(F.struct("*").alias("arrival")), allowMissingColumns=True
    )
    return start_stream(store, name, inbox, combined_df, handle_with_late_events)
