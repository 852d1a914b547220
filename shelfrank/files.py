"""Small-file I/O on any Hadoop file system that Spark is configured for."""

import uuid
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# A DataFrame with more input files than this is treated as large without checking file sizes.
MAX_FILES_TO_STAT = 64


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


@lru_cache(maxsize=4_096)
def _get_file_size(spark: SparkSession, path: str) -> int:
    """Return a data file's size in bytes. Safe to cache because data files are immutable."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame's input files are known to total at most ``max_bytes``."""
    # The public inputFiles() would copy every path from the JVM, however many there are.
    input_files = df._jdf.inputFiles()
    return (
        0 < len(input_files) <= MAX_FILES_TO_STAT
        and sum(_get_file_size(df.sparkSession, unquote(path)) for path in input_files)
        <= max_bytes
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
