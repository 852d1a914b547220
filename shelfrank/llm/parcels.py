"""Shuffle one small record per word without the overhead of one Spark row per word.

Documents are hash-partitioned into batches by content. A batch sends its records to hash buckets as one
message row per bucket, buckets reply in the same format, and a cogroup joins the replies to the texts.
Batches send each key once, so even a hot key found in a third of all documents causes little skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.llm.groups import get_partition_count
from shelfrank.llm.words import find_run_starts
from shelfrank.operators.arrays import as_numpy

# Target bytes of text per batch. A task needs about twenty times as much memory.
BATCH_BYTES = limits.Limit("spark.shelfrank.textBatchBytes", 6_000_000)

SCHEMA = "address INT, sender INT, payload BINARY"


def pack(sender: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize records into one message row per address, using a byte-plane layout that compresses well."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    byte_planes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    run_starts = np.flatnonzero(find_run_starts(addresses[order]))
    payloads = [
        byte_planes[start:end].T.tobytes()
        for start, end in zip(run_starts, [*run_starts[1:], len(order)])
    ]
    return pa.table(
        {
            "address": addresses[order[run_starts]].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of all ``messages`` into one array, in message order."""
    payloads = [b"", *messages["payload"].to_pylist()]
    byte_planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in payloads
        ]
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def get_sender_ids(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the sender id of each record from ``unpack_records``."""
    return np.repeat(
        as_numpy(messages["sender"]),
        as_numpy(pc.binary_length(messages["payload"])) // dtype.itemsize,
    )


def with_bucket_prefix(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its bucket id, so only the lower 32 need to be shuffled."""
    return (
        (hashes >> 32) * np.uint64(n_buckets) & np.uint64(0xFFFFFFFF << 32)
    ) | hashes.astype(np.uint32)


@dataclass(frozen=True)
class Batches:
    """Documents partitioned into ``count`` batches, which send records to the same number of buckets."""

    docs: DataFrame
    count: int
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Batches":
        """Hash-partition rows by ``doc_id`` and ``text``. Batches are deterministic across task retries."""
        total_bytes = (
            docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
                0
            ]
            or 0
        )
        n_partitions = get_partition_count(docs)
        n_batches = max(math.ceil(total_bytes / BATCH_BYTES.of(docs)), n_partitions)
        batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches)).cast("int")
        return cls(
            docs.withColumn("batch", batch_id).repartition(n_partitions, "batch"),
            n_batches,
            n_partitions,
        )

    def send(
        self, map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Build the messages of all batches. ``map_fn`` returns a batch's bucket ids and records."""
        return self.docs.groupBy("batch").applyInArrow(
            lambda key, docs: pack(key[0].as_py(), *map_fn(docs)), SCHEMA
        )

    def answer(
        self,
        messages: DataFrame,
        dtype: np.dtype,
        reduce_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Build each bucket's replies. ``reduce_fn`` returns which records get a reply, and the reply values."""

        def build_replies(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
            selected, replies = reduce_fn(unpack_records(received, dtype))
            return pack(
                key[0].as_py(),
                get_sender_ids(received, dtype)[selected],
                replies[selected],
            )

        return (
            messages.repartition(self.tasks, "address")
            .groupBy("address")
            .applyInArrow(build_replies, SCHEMA)
        )

    def receive(
        self,
        replies: DataFrame,
        apply_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Run ``apply_fn`` on each batch and its replies. The batch's rows are sorted for a deterministic order."""

        def sort_and_apply(docs: pa.Table, received: pa.Table) -> pa.Table:
            return apply_fn(
                docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]), received
            )

        by_batch = self.docs.toDF(*self.docs.columns).groupBy("batch")
        return by_batch.cogroup(
            replies.repartition(self.tasks, "address").groupBy("address")
        ).applyInArrow(sort_and_apply, schema)
