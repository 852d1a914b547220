"""Small lookups and incremental batches scan only a small fraction of the stored tables."""

import pytest
from pyspark.sql import functions as F
from shelfrank.plans import tables
from shelfrank.session import create_small_dataframe
from shelfrank.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with eight files per table, with AQE disabled so that plans expose their scan nodes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return Store(session, str(tmp_path / "store"))


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "parquet" in leaves.apply(index).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "table", [tables.CF_HISTORIES, tables.USER_VECTORS], ids=lambda table: table.name
)
def test_single_key_lookup_prunes_most_rows(store, table):
    constant_columns = {
        "product_id": F.lit(1),
        "n": F.lit(1),
        "n_ratings": F.lit(1),
        "features": F.lit([1.0]),
    }
    df = (
        store.spark.range(1_200_000, numPartitions=2)
        .select(F.xxhash64("id").alias("user_id"))
        .withColumns(constant_columns)
    )
    store.replace(table, df)
    result_df = store.lookup(
        table,
        create_small_dataframe(store.spark, [(df.first().user_id,)], "user_id BIGINT"),
    )
    assert result_df.count() == 1 and 0 < count_scanned_rows(result_df) < 1_200_000 / 5
