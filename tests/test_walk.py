"""Tests for PageRank overhead beyond the iterations themselves."""

from shelfrank.operators import graph
from shelfrank.session import create_small_dataframe


def test_pagerank_computes_nodes_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    nodes_df = (
        spark.range(3).toDF("product_id").mapInArrow(count_rows, "product_id BIGINT")
    )
    edges_df = create_small_dataframe(
        spark, [(0, 1, 1.0), (1, 0, 1.0)], "product_id BIGINT, rid BIGINT, r DOUBLE"
    )
    assert (
        len(graph.compute_pagerank(nodes_df, edges_df, steps=2).collect())
        == rows_read.value
        == 3
    )
