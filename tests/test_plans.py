"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from shelfrank.operators import als
from shelfrank.plans import tables
from shelfrank.queries import popularity
from shelfrank.queries.workspace import create_store_with_inputs
from shelfrank.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rating_counts_uses_column_pruning_and_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(popularity.rating_counts(spark, odd_dir))
    assert "ReadSchema: struct<product_id:bigint>" in plan and "partial_count" in plan


def test_sql_month_function_is_inlined(spark, odd_dir, plan_of):
    plan = plan_of(popularity.sql_monthly_scores(spark, odd_dir))
    assert "date_from_unix_date" in plan and "Python" not in plan


def test_small_batch_lookup_uses_broadcast_semi_join(spark, odd_dir, plan_of):
    users_df = read_input(spark, odd_dir, "rating_feed").select("user_id")
    plan = plan_of(
        create_store_with_inputs(spark, odd_dir, tables.RATINGS).lookup(
            tables.RATINGS, users_df
        )
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [popularity.best_rated])
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(query(spark, odd_dir)),
    )


def test_size_estimates_stay_bounded_when_fitting_hot_keys(strained, odd_dir):
    model = als.fit_explicit(
        read_input(strained, odd_dir, "ratings"), als.AlsSettings(iterations=2)
    )
    assert (
        model.products._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**100
    )
