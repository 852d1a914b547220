"""Storage for intermediate results in the shared checkpoint directory, ``spark.checkpoint.dir``.

Lineage is truncated only by writing to this directory, so results survive executor loss.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank import files

FOLDER_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Plain encoding is faster to write and keeps a table's on-disk size close to its in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_setup_lock = threading.Lock()
_written_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def _run_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, initializing it if needed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(FOLDER_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {FOLDER_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfrank-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session already configures it.

    Otherwise, shuffle files remain until the driver runs garbage collection. The setting is only temporary,
    because collecting a DataFrame twice would require recomputing its shuffle files.
    """
    with _setup_lock:
        if (
            manages_setting := spark in _cleanup_ref_counts
            or spark.conf.get(CLEANUP_SETTING, None) is None
        ):
            spark.conf.set(CLEANUP_SETTING, True)
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _setup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(CLEANUP_SETTING)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` in Spark's internal row format, which suits array columns and iterative state."""
    _run_folder(df.sparkSession)
    with dropping_shuffles(df.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one with select("*").
        checkpointed = df.select("*").checkpoint()
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    _written_folders.get([]).append((df.sparkSession, path))
    return checkpointed


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving the optimizer accurate size statistics.

    The result is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    path = new_folder(spark, "step")
    _written_folders.get([]).append((spark, path))
    with dropping_shuffles(df.sparkSession):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the values of ``aggregates``, observed during the write."""
    observation = Observation()
    named_aggs = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in named_aggs.items()),
        )
    )
    metrics = observation.get
    return materialized, [metrics[name] for name in named_aggs]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized, (count,) = materialize_with_metrics(df, F.count("*"))
    return materialized, count


def _delete_folders(tracked_paths: list[tuple[SparkSession, str]]) -> None:
    for spark, path in tracked_paths:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def tidy() -> Iterator[None]:
    """On exit, delete the files written directly by ``materialize`` and ``checkpoint`` within the block.

    Intended for jobs and micro-batches that commit their results to the store before exiting.
    """
    tracked_paths: list[tuple[SparkSession, str]] = []
    token = _written_folders.set(tracked_paths)
    try:
        yield
    finally:
        _written_folders.reset(token)
        _delete_folders(tracked_paths)


class RollingCheckpoint:
    """Checkpoint storage for an iterative computation that retains only the latest result."""

    def __init__(self):
        self._held: list[tuple[SparkSession, str]] = []

    def empty(self) -> None:
        """Delete the current result. It must not be read afterwards."""
        _delete_folders(self._held)
        self._held = []

    @contextmanager
    def refilled(self) -> Iterator[None]:
        """On entry, delete the files written by ``materialize`` and ``checkpoint`` in the previous block."""
        self.empty()
        token = _written_folders.set(self._held)
        try:
            yield
        finally:
            _written_folders.reset(token)
            _written_folders.get([]).extend(self._held)
