"""Tests for connected components, random walks and user segmentation."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfrank import schemas
from shelfrank.operators import graph, segments
from shelfrank.session import create_small_dataframe


def test_connected_components_handles_long_chains_and_large_stars(either):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = (
        list(zip(chain, chain[1:]))
        + [(50, leaf) for leaf in range(10, 40)]
        + [(-(2**63), 2**63 - 1)] * 2
    )
    random.Random(1).shuffle(edges)
    roots = dict(
        graph.connected_components(
            create_small_dataframe(either, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(11, 40), 50], 10)
        | {2**63 - 1: -(2**63)}
    )
    assert roots == expected


def test_segment_count_is_capped_at_distinct_vector_count(spark):
    users_df = create_small_dataframe(
        spark,
        [(user, [float(min(user, 2))]) for user in range(50)],
        schemas.USER_VECTORS,
    )
    members = segments.segment_users(users_df, k=5).members.collect()
    assert sorted(Counter(row.segment for row in members).values()) == [1, 1, 48]
    assert {row.distance for row in members} == {0.0}


def test_identical_user_vectors_form_one_segment(spark):
    users_df = create_small_dataframe(
        spark, [(user, [0.0, 1.0]) for user in range(3)], schemas.USER_VECTORS
    )
    assert sorted(segments.segment_users(users_df).members.collect()) == [
        (user, 0, 0.0) for user in range(3)
    ]


def test_filling_empty_segments_keeps_identical_vectors_together(spark):
    rows = [(user, 0, [float(user // 2)]) for user in range(8)]
    assigned_df = create_small_dataframe(
        spark, rows, "user_id BIGINT, segment INT, features ARRAY<DOUBLE>"
    )
    filled_df = segments._fill_empty_segments(assigned_df, 3)
    assert Counter(row.segment for row in filled_df.collect()) == {0: 4, 1: 2, 2: 2}
