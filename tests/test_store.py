from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfrank import files, scratch
from shelfrank.plans.tables import sum_by, upsert_by
from shelfrank.session import run_concurrently, create_small_dataframe
from shelfrank.sources import store as store_module
from shelfrank.sources.store import ConflictError, Store, Table

SCHEMA = "key BIGINT, n BIGINT"
PLAIN_TABLE = Table("plain", SCHEMA)
SUM_TABLE = Table("sums", SCHEMA, sum_by("key"))
UPSERT_TABLE = Table("latest", SCHEMA, upsert_by("key"))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, store):
    store.replace(PLAIN_TABLE, create_small_dataframe(spark, [(1, 1)], SCHEMA))
    original_df = store.read(PLAIN_TABLE)
    store.replace(PLAIN_TABLE, original_df.withColumn("n", F.col("n") + 1))
    assert collect_sorted_rows(Store(spark, store.root).read(PLAIN_TABLE)) == [(1, 2)]
    assert collect_sorted_rows(original_df) == [(1, 1)]
    assert len(store.unused_folders()) == 1


def test_interrupted_update_leaves_tables_unchanged(spark, store):
    store.replace(PLAIN_TABLE, create_small_dataframe(spark, [(1, 1)], SCHEMA))
    with pytest.raises(InterruptedError), store.update() as update:
        update.replace_all(
            dict.fromkeys(
                [PLAIN_TABLE, SUM_TABLE],
                create_small_dataframe(spark, [(2, 2)], SCHEMA),
            )
        )
        update.note("done", True)
        raise InterruptedError
    assert collect_sorted_rows(store.read(PLAIN_TABLE)) == [(1, 1)]
    assert not store.has(SUM_TABLE) and store.note("done") is None


def test_concurrent_updates_to_different_tables_both_commit(spark, store):
    df = create_small_dataframe(spark, [(1, 1)], SCHEMA)
    with store.update() as update:
        update.append(SUM_TABLE, df)
        Store(spark, store.root).replace(PLAIN_TABLE, df)
    assert (
        collect_sorted_rows(store.read(SUM_TABLE))
        == collect_sorted_rows(store.read(PLAIN_TABLE))
        == [(1, 1)]
    )


def test_concurrent_update_to_same_table_raises_conflict(spark, store):
    with pytest.raises(ConflictError, match="sums"), store.update() as update:
        update.append(SUM_TABLE, create_small_dataframe(spark, [(1, 1)], SCHEMA))
        Store(spark, store.root).replace(
            SUM_TABLE, create_small_dataframe(spark, [(2, 2)], SCHEMA)
        )
    assert collect_sorted_rows(store.read(SUM_TABLE)) == [(2, 2)]


def test_reading_missing_table_raises_until_declared(store):
    with pytest.raises(LookupError, match="sums"):
        store.read(SUM_TABLE)
    store.declare(SUM_TABLE)
    assert collect_sorted_rows(store.read(SUM_TABLE)) == []


def test_compaction_preserves_merge_semantics(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    for step in range(8):
        with store.update() as update:
            update.append_all(
                dict.fromkeys(
                    [PLAIN_TABLE, SUM_TABLE, UPSERT_TABLE],
                    create_small_dataframe(spark, [(step % 3, step)], SCHEMA),
                )
            )
    assert all(
        len(store.folders(table)) <= 4
        for table in (PLAIN_TABLE, SUM_TABLE, UPSERT_TABLE)
    )
    assert store.read(PLAIN_TABLE).count() == 8
    assert collect_sorted_rows(store.read(SUM_TABLE)) == [(0, 9), (1, 12), (2, 7)]
    assert collect_sorted_rows(store.read(UPSERT_TABLE)) == [(0, 6), (1, 7), (2, 5)]
    assert collect_sorted_rows(
        store.lookup(
            SUM_TABLE, create_small_dataframe(spark, [(1,), (1,), (5,)], "key BIGINT")
        )
    ) == [(1, 12)]


def test_full_compaction_rewrites_base_part_after_many_appends(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    monkeypatch.setattr(store_module, "APPENDS_PER_FULL_COMPACTION", 3)
    store.replace(UPSERT_TABLE, create_small_dataframe(spark, [(0, 0), (1, 0)], SCHEMA))
    (base_part_dir,) = store.folders(UPSERT_TABLE)
    for step in range(4):
        with store.update() as update:
            update.append(
                UPSERT_TABLE, create_small_dataframe(spark, [(1, step)], SCHEMA)
            )
    assert base_part_dir not in store.folders(UPSERT_TABLE) and collect_sorted_rows(
        store.read(UPSERT_TABLE)
    ) == [(0, 0), (1, 3)]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    written_paths = [
        urlparse(path).path for path in scratch.materialize(spark.range(3)).inputFiles()
    ]
    scratch_dir = urlparse(
        spark.conf.get(scratch.FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    assert written_paths and all(
        Path(path).is_relative_to(scratch_dir) for path in written_paths
    )


def test_cluster_uses_configured_scratch_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={scratch.FOLDER_SETTING: "hdfs:///shared"}
    )
    assert scratch.new_folder(cluster_session, "step").startswith(
        "hdfs:///shared/step-"
    )


def test_cluster_requires_configured_scratch_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=scratch.FOLDER_SETTING):
        scratch.new_folder(cluster_session, "step")


def test_cleanup_removes_only_files_written_within_context(spark):
    def write_scratch_file():
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    existing_path = write_scratch_file()
    with scratch.tidy():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)


def test_cleanup_removes_checkpoints(spark):
    with scratch.tidy():
        scratch.checkpoint(spark.range(1))
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        latest_checkpoint = max(
            checkpoint_dir.glob("rdd-*"),
            key=lambda path: int(path.name.removeprefix("rdd-")),
        )
    assert not latest_checkpoint.exists()
