import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    read_shards,
    rendezvous_shard,
    write_shards,
)
from tests.llm.made_up_texts import (
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
)

NUM_KEYS = 40_000


def assert_contiguous(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.fixture(scope="module")
def placed(spark):
    return (
        spark.range(NUM_KEYS)
        .toDF("doc_id")
        .withColumn("shard", rendezvous_shard("doc_id", [1, 2, 0, 5]))
    )


def test_shard_sizes_are_proportional_to_weights(placed):
    shard_fractions = {
        shard: count / NUM_KEYS
        for shard, count in placed.groupBy("shard").count().collect()
    }
    assert shard_fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 3: 5 / 8}, abs=0.01)


def test_adding_or_removing_a_shard_reassigns_only_its_rows(placed):
    reassigned = find_reassigned_rows(placed, [1, 2, 0, 5, 2]).collect()
    assert {row.new_shard for row in reassigned} == {4} and len(
        reassigned
    ) / NUM_KEYS == pytest.approx(0.2, abs=0.01)
    assert {
        row.shard for row in find_reassigned_rows(placed, [1, 0, 0, 5]).collect()
    } == {1}


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows() + [(doc_id, "a copy") for doc_id in range(200)]]
)
def test_rows_are_written_once_with_contiguous_slots(strained, tmp_path, rows):
    sharded_df = assign_shards(make_documents(strained, rows), [1, 1, 1])
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = read_shards(
        strained, str(tmp_path / "shards"), sharded_df.schema
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous(actual)
    assert all(map(has_extras, actual))


def test_hot_key_maps_to_one_shard_with_slots_assigned_across_partitions(strained):
    skewed_df = strained.range(900).toDF("doc_id").withColumn("source", F.lit("hot"))
    actual = (
        assign_shards(skewed_df, [1, 1], key="source")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in actual}) == 1 < len({row.task for row in actual})
    assert_contiguous(actual)


def test_assignments_are_independent_of_shuffle_partition_count(spark):
    def collect_assignments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        sharded_df = assign_shards(session.range(500).toDF("doc_id"), [1, 2])
        return sorted(sharded_df.select("doc_id", "shard", "slot").collect())

    assert collect_assignments(2) == collect_assignments(77)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard("doc_id", weights)


def test_query_round_trips_every_document(spark, sample_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_corpus(spark, sample_dir, "documents").collect()
    }
    actual = queries.rendezvous_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
    assert_contiguous(actual)
