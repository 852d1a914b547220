"""A file-based table store with atomic overwrites and appends across tables.

Spark writes every batch of rows to a new folder. A numbered JSON file in ``_commits`` then records
which folders make up each table, and readers use the latest commit. A job that fails before it
commits therefore changes nothing, and a job can safely read the table that it overwrites.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank import files
from shelfrank.operators.skew import filter_by_keys
from shelfrank.scratch import dropping_shuffles
from shelfrank.session import run_concurrently, create_small_dataframe

# The column that gives a table's merge function the zero-based index of the part a row came from.
PART_COLUMN = "_part"

# A table that has reached this many parts is compacted at its next append.
MAX_PARTS = 16

# After this many appends, compaction also rewrites the first part, which is usually by far the largest.
APPENDS_PER_FULL_COMPACTION = 64

# Maximum number of keys a lookup pushes down to the file reader. More would touch nearly every page anyway.
MAX_PUSHDOWN_KEYS = 500

_commit_lock = threading.RLock()

Transform = Callable[[DataFrame], DataFrame]


class ConflictError(RuntimeError):
    """Another job modified a table while this one was writing it. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema.

    ``merge`` combines the rows of several appends on read, for example by summing
    counts. ``layout`` partitions or sorts rows before they are written.
    """

    name: str
    schema: str
    merge: Transform | None = None
    layout: Transform | None = None
    file_format: str = "parquet"

    @property
    def unmerged(self) -> "Table":
        """The same table without merge-on-read, for callers that filter rows before merging them."""
        return replace(self, merge=None)

    @cached_property
    def column_types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.column_types.items()
            )
        )


class Store:
    """The tables under the folder ``root``, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._newest = {"number": 0, "tables": {}, "notes": {}}
        if latest_path := files.find_last_path(spark, f"{self.root}/_commits/*.json"):
            self._newest = json.loads(files.read_text(spark, latest_path))

    def has(self, table: Table) -> bool:
        """Return whether the table exists and has at least one part."""
        return bool(self._head()["tables"].get(table.name))

    def declare(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        with self.update() as update:
            existing_tables = self._head()["tables"]
            for table in tables:
                if table.name not in existing_tables:
                    update.clear(table)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, oldest first."""
        parts = self._head()["tables"].get(table.name)
        if parts is None:
            raise LookupError(f"The store at {self.root} has no table {table.name!r}.")
        return _resolve_part_paths(self.root, parts)

    def read(self, table: Table) -> DataFrame:
        """Read the whole table with its declared schema."""
        return _scan(self.spark, table, self.folders(table))

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``. Only these are merged, not the whole table.

        If the table is sorted by the first column of ``keys``, looking up a few keys skips most of the data.
        """
        return _scan(self.spark, table, self.folders(table), keys)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a model's settings."""
        return deepcopy(self._head()["notes"].get(name, default))

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage writes and commit them atomically if the block exits without an error.

        Updates of different tables may run concurrently. If two write the same table, the one that
        finishes later raises ``ConflictError``.
        """
        snapshot = self._head()["tables"]
        update = Update(self, snapshot)
        yield update
        with _commit_lock:
            head = self._head()
            if conflicts := [
                name
                for name in update.tables
                if head["tables"].get(name) != snapshot.get(name)
            ]:
                raise ConflictError(
                    f"Another job has changed {', '.join(conflicts)} in {self.root}."
                )
            commit = {
                "number": head["number"] + 1,
                "tables": head["tables"] | update.tables,
                "notes": head["notes"] | update.notes,
            }
            files.publish_text(
                self.spark,
                self._commit_path(commit["number"]),
                json.dumps(commit, indent=1),
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and return the written rows."""
        with self.update() as update:
            return update.replace(table, df)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. Deletion is left to the caller, as readers may still be using them."""
        referenced = {
            part.get("folder")
            for parts in self._head()["tables"].values()
            for part in parts
        }
        all_folders = files.glob_paths(self.spark, f"{self.root}/*/write-*")
        return [
            folder
            for folder in all_folders
            if "/".join(folder.split("/")[-2:]) not in referenced
        ]

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _head(self) -> dict:
        """Return the latest commit, reading forward from the cached one to avoid listing the commit log."""
        with _commit_lock:
            while files.exists(
                self.spark, next_path := self._commit_path(self._newest["number"] + 1)
            ):
                self._newest = json.loads(files.read_text(self.spark, next_path))
            return self._newest


class Update:
    """Staged writes that are invisible to other readers until ``Store.update`` commits them."""

    def __init__(self, store: Store, snapshot: Mapping[str, list[dict]]):
        self.store = store
        self.tables: dict[str, list[dict]] = {}
        self.notes: dict[str, Any] = {}
        self._before = snapshot

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self.replace_piecewise(table, [df])

    def replace_piecewise(self, table: Table, pieces: Iterable[DataFrame]) -> DataFrame:
        """Overwrite the table with one or more DataFrames, writing each before requesting the next."""
        return self._write(table, pieces, after=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows. Rows within ``df`` must already be merged."""
        if len(self._parts(table)) >= MAX_PARTS:
            self._compact(table)
        return self._write(table, [df], after=self._parts(table))

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.store.spark,
            *(partial(self.replace, *item) for item in table_dfs.items()),
        )

    def append_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Append to several tables concurrently."""
        return run_concurrently(
            self.store.spark,
            *(partial(self.append, *item) for item in table_dfs.items()),
        )

    def attach(self, table: Table, path: str) -> None:
        """Register existing files as the table without copying them. They are never modified."""
        self.tables[table.name] = [{"attached": path}]

    def clear(self, table: Table) -> None:
        """Truncate the table without deleting its files."""
        self.tables[table.name] = []

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this update's staged writes."""
        return _scan(
            self.store.spark,
            table,
            _resolve_part_paths(self.store.root, self._parts(table)),
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Look up rows like ``Store.lookup``, including this update's staged writes."""
        return _scan(
            self.store.spark,
            table,
            _resolve_part_paths(self.store.root, self._parts(table)),
            keys,
        )

    def note(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value to be committed with the tables."""
        self.notes[name] = value

    def _parts(self, table: Table) -> list[dict]:
        return self.tables.get(table.name, self._before.get(table.name, []))

    def _compact(self, table: Table) -> None:
        """Compact the newest parts into one.

        Except in a full compaction, skip the first part, then keep skipping while a part holds
        more writes than all later parts combined.
        """
        parts = self._parts(table)
        writes = [part.get("writes", 1) for part in parts]
        start = next(
            (i for i in range(1, len(parts)) if writes[i] <= sum(writes[i + 1 :])),
            len(parts) - 2,
        )
        if sum(writes[1:]) >= APPENDS_PER_FULL_COMPACTION:
            start = 0
        merged_df = _scan(
            self.store.spark, table, _resolve_part_paths(self.store.root, parts[start:])
        )
        self._write(table, [merged_df], after=parts[:start], writes=sum(writes[start:]))

    def _write(
        self,
        table: Table,
        pieces: Iterable[DataFrame],
        after: list[dict],
        writes: int = 1,
    ) -> DataFrame:
        folder = f"{table.name}/write-{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        for df in map(table.conform, pieces):
            with dropping_shuffles(df.sparkSession):
                (table.layout(df) if table.layout else df).write.save(
                    path, table.file_format, mode="append"
                )
        self.tables[table.name] = [*after, {"folder": folder, "writes": writes}]
        return _scan(self.store.spark, table, [path])


def _resolve_part_paths(root: str, parts: list[dict]) -> list[str]:
    return [part.get("attached") or f"{root}/{part['folder']}" for part in parts]


def _build_pushdown_filter(keys: DataFrame) -> str:
    """Build a predicate on the first key column (an integer) that the reader can check against file statistics."""
    key_col = keys.columns[0]
    values = [
        int(row[0])
        for row in keys.select(key_col)
        .dropna()
        .distinct()
        .orderBy(key_col)
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return f"{key_col} >= {values[0]}"
    return f"{key_col} IN ({', '.join(map(str, values))})" if values else "false"


def _scan(
    spark: SparkSession, table: Table, folders: list[str], keys: DataFrame | None = None
) -> DataFrame:
    """Read and merge the rows in ``folders``, optionally filtered to those that match ``keys``."""
    if not folders:
        return create_small_dataframe(spark, [], table.schema)
    reader = spark.read.format(table.file_format).schema(table.schema)
    pushdown_filter = None if keys is None else _build_pushdown_filter(keys)

    def apply_key_filter(df: DataFrame) -> DataFrame:
        return (
            df
            if keys is None
            else filter_by_keys(df.filter(pushdown_filter), keys.distinct())
        )

    if table.merge is None or len(folders) == 1:
        return apply_key_filter(reader.load(folders))
    parts = (
        reader.load(folder).selectExpr("*", f"{number} AS {PART_COLUMN}")
        for number, folder in enumerate(folders)
    )
    return table.merge(apply_key_filter(reduce(DataFrame.union, parts))).selectExpr(
        *table.column_types
    )
