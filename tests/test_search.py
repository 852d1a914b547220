import tracemalloc
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.arrays import as_list_array
from shelfrank.operators.ranking import flatten
from shelfrank.operators.search import kernel
from shelfrank.operators.search.cells import (
    build_cross_join_tiles,
    build_self_join_tiles,
)
from shelfrank.operators.search.exact import (
    Candidates,
    find_top_k_matches,
    find_similar_pairs,
)
from shelfrank.operators.search.kernel import (
    NO_MIN_SCORE,
    MIN_POSITIVE_SCORE,
    MatchCriteria,
    match_table,
)
from shelfrank.operators.search.terms import WHOLE_INDEX
from tests.brute_force import assert_entries, top_k_entries, directions
from tests.shuffles import measure_shuffle_bytes

DENSE_SCHEMA = "id BIGINT, features ARRAY<DOUBLE>"

NO_BROADCAST = {limits.BROADCAST_VECTORS: 0, limits.SEARCH_TILE_ROWS: 200}


def dense_table(vectors):
    return pa.table(
        {
            "id": list(vectors),
            "features": [vector.tolist() for vector in vectors.values()],
        }
    )


def sparse_table(vectors):
    terms = [np.flatnonzero(vector) for vector in vectors.values()]
    weights = [vector[indices] for vector, indices in zip(vectors.values(), terms)]
    return pa.table({"id": list(vectors), "terms": terms, "features": weights})


def generate_tied_vectors(rng, count, width, lowest):
    """Generate sparse vectors of small integers, so that many scores tie."""
    values = rng.integers(lowest, 3, (count, width)) * (
        rng.random((count, width)) < 1 / np.arange(1, width + 1)
    )
    return dict(zip(rng.permutation(count).tolist(), values.astype(float)))


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    sizes=st.tuples(st.integers(1, 40), st.integers(1, 40) | st.integers(700, 900)),
    k=st.none() | st.integers(1, 8),
    least=st.sampled_from([MIN_POSITIVE_SCORE, NO_MIN_SCORE, 2.0]),
    as_table=st.sampled_from([dense_table, sparse_table]),
)
def test_single_task_search_matches_brute_force(seed, sizes, k, least, as_table):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        generate_tied_vectors(
            rng, size, 30, lowest=-2 if as_table is dense_table else 0
        )
        for size in sizes
    )
    excluded = [rng.integers(-5, 500, rng.integers(0, 200)).tolist() for _ in queries]
    excluded_pairs = {
        (query_id, rid)
        for query_id, rids in zip(queries, excluded)
        for rid in [query_id, *rids]
    }

    exclusions = pa.array([rids or None for rids in excluded], pa.list_(pa.int64()))
    query_table = as_table(queries).append_column("excluded", exclusions)
    recommendations = match_table(
        query_table, as_table(candidates), MatchCriteria(k, least, skip_self=True)
    ).to_pylist()
    actual = [
        (row["id"], rank, *entry.values())
        for row in recommendations
        for rank, entry in enumerate(row["recs"], 1)
    ]
    assert sorted(actual) == top_k_entries(
        queries, candidates, k, least, excluded_pairs
    )


def test_tiled_search_returns_negative_and_zero_scores(strained):
    rng = np.random.default_rng(0)
    queries = generate_tied_vectors(rng, 30, 3, lowest=-2)
    candidates = generate_tied_vectors(rng, 150, 3, lowest=0)
    candidate_set = Candidates.of(strained.createDataFrame(dense_table(candidates)))
    recommendations_df = find_top_k_matches(
        strained.createDataFrame(dense_table(queries)),
        candidate_set,
        MatchCriteria(4, NO_MIN_SCORE),
    )
    assert_entries(
        flatten(recommendations_df, "id"),
        top_k_entries(queries, candidates, 4, NO_MIN_SCORE),
    )


def test_term_length_counts_towards_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES.setting, 1_000)
    for length, should_broadcast in ((10, True), (2_000, False)):
        vectors = pa.table({"id": [1], "terms": [["x" * length]], "features": [[1.0]]})
        assert (
            Candidates.of(session.createDataFrame(vectors)).fit_broadcast
            == should_broadcast
        )


def test_cross_join_tiles_are_bounded_and_cover_each_pair_once(strained):
    pairs_df = build_cross_join_tiles(
        strained.range(60), 60, strained.range(300), 300
    ).join(F.lit(True))
    rows = pairs_df.select("a.id", "b.id", "_left_strip", "_right_strip").collect()
    assert sorted(row[:2] for row in rows) == list(product(range(60), range(300)))
    assert max(Counter(row[2:] for row in rows).values()) < len(rows) / 5


def test_self_join_scores_half_the_pairs_and_returns_no_duplicates(strained):
    vectors = generate_tied_vectors(np.random.default_rng(1), 200, 4, lowest=-2)
    df = strained.createDataFrame(dense_table(vectors))
    assert build_self_join_tiles(df, 200).join(F.lit(True)).count() < 0.6 * 200**2
    expected_pairs = [
        (a, b, score)
        for a, b in combinations(range(200), 2)
        if (score := vectors[a] @ vectors[b]) >= 4
    ]
    assert sorted(find_similar_pairs(df, 4.0).collect()) == expected_pairs


def test_term_index_prunes_pairs_sharing_only_a_frequent_term(strained):
    rng = np.random.default_rng(0)
    matrix = np.hstack(
        [rng.uniform(0.05, 0.3, (300, 1)), np.repeat(np.eye(100), 3, axis=0)]
    )
    candidate_set = Candidates.of(
        strained.createDataFrame(sparse_table(directions(dict(enumerate(matrix)))))
    )
    remaining_queries_df, _ = candidate_set.index().remainder(
        candidate_set.vectors.withColumn("floor", F.lit(0.5))
    )
    assert remaining_queries_df.isEmpty()


def test_term_index_is_exact_for_pruned_and_full_scans(strained):
    rng = np.random.default_rng(0)
    sparse_vectors = rng.random((900, 40)) * (
        rng.random((900, 40)) < 0.6 / np.arange(1, 41)
    )
    candidates = directions(dict(enumerate(sparse_vectors)))
    queries = directions(
        dict(enumerate([*sparse_vectors[:80] ** 2, *rng.random((10, 40))]))
    )
    queries_df = strained.createDataFrame(sparse_table(queries))
    candidate_set = Candidates.of(strained.createDataFrame(sparse_table(candidates)))

    remaining_queries_df, _ = candidate_set.index().remainder(
        queries_df.withColumn("floor", F.lit(0.3))
    )
    assert {row.cells == [WHOLE_INDEX] for row in remaining_queries_df.collect()} == {
        True,
        False,
    }
    assert_entries(
        flatten(find_top_k_matches(queries_df, candidate_set, MatchCriteria(3)), "id"),
        top_k_entries(queries, candidates, 3, 1e-9),
    )


def make_vector_table(matrix):
    return pa.table({"id": np.arange(len(matrix)), "features": as_list_array(matrix)})


def flatten_recommendations(recommendations):
    return sorted(
        (row["id"], rank, *entry.values())
        for row in recommendations
        for rank, entry in enumerate(row["recs"], 1)
    )


def test_search_peak_memory_is_below_candidate_matrix_size():
    matrix = np.random.default_rng(0).normal(size=(200_000, 50))
    queries = make_vector_table(matrix[:300])
    candidates = make_vector_table(matrix)
    tracemalloc.start()
    try:
        assert len(match_table(queries, candidates, MatchCriteria(20))) == 300
        assert tracemalloc.get_traced_memory()[1] < matrix.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("as_table", [dense_table, sparse_table])
@pytest.mark.parametrize(
    ("k", "least"),
    [
        (5, MIN_POSITIVE_SCORE),
        (20, NO_MIN_SCORE),
        (2_000, MIN_POSITIVE_SCORE),
        (None, 6.0),
    ],
)
def test_multi_block_search_matches_brute_force(as_table, k, least, monkeypatch):
    monkeypatch.setattr(kernel, "MOST_CONTENDERS", 5_000)
    rng = np.random.default_rng(0)
    min_value = -2 if as_table is dense_table else 0
    queries, candidates = (
        generate_tied_vectors(rng, size, 30, min_value) for size in (12, 17_001)
    )
    excluded = [rng.integers(-5, 17_001, 3_000).tolist() for _ in queries]
    excluded_pairs = {
        (query_id, rid)
        for query_id, rids in zip(queries, excluded)
        for rid in [query_id, *rids]
    }
    query_table = as_table(queries).append_column("excluded", pa.array(excluded))
    recommendations = match_table(
        query_table, as_table(candidates), MatchCriteria(k, least, skip_self=True)
    )
    assert flatten_recommendations(recommendations.to_pylist()) == top_k_entries(
        queries, candidates, k, least, excluded_pairs
    )


def test_large_search_shuffles_each_vector_once(spark):
    matrix = np.random.default_rng(0).normal(size=(3_000, 50))

    def search(session):
        candidate_set = Candidates.of(
            session.createDataFrame(make_vector_table(matrix))
        )
        return find_top_k_matches(
            candidate_set.vectors, candidate_set, MatchCriteria(20)
        )

    assert measure_shuffle_bytes(spark, search, NO_BROADCAST) < 3 * matrix.nbytes


@pytest.mark.parametrize("n_barred", [0, 20_000])
def test_merges_top_k_results_across_candidate_partitions(strained, n_barred):
    rng = np.random.default_rng(0)
    queries = generate_tied_vectors(rng, 30, 8, lowest=-2)
    candidates = generate_tied_vectors(rng, 1_600, 8, lowest=-2)
    pairs = {
        "id": rng.integers(30, size=n_barred).tolist(),
        "rid": rng.integers(1_700, size=n_barred).tolist(),
    }
    excluded_df = strained.createDataFrame(pa.table(pairs)) if n_barred else None
    candidate_set = Candidates.of(strained.createDataFrame(dense_table(candidates)))
    recommendations_df = find_top_k_matches(
        strained.createDataFrame(dense_table(queries)),
        candidate_set,
        MatchCriteria(4, NO_MIN_SCORE),
        excluded_df,
    )
    assert_entries(
        flatten(recommendations_df, "id"),
        top_k_entries(queries, candidates, 4, NO_MIN_SCORE, set(zip(*pairs.values()))),
    )


def test_low_norm_candidates_are_pruned_before_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20, 10))
    candidates = rng.normal(size=(50_000, 10)) * rng.pareto(1, (50_000, 1))
    original_rough = kernel.DenseScorer.rough
    pair_counts = []

    def spy_rough(*args, out):
        pair_counts.append(out.size)
        return original_rough(*args, out=out)

    monkeypatch.setattr(kernel.DenseScorer, "rough", spy_rough)
    recommendations = match_table(
        make_vector_table(queries),
        make_vector_table(candidates),
        MatchCriteria(20, NO_MIN_SCORE),
    ).to_pylist()
    assert [
        entry[2] for entry in flatten_recommendations(recommendations)
    ] == np.argsort(-queries @ candidates.T)[:, :20].ravel().tolist()
    assert sum(pair_counts) < len(queries) * len(candidates) / 4


def test_matches_are_sorted_by_rounded_score_then_id():
    rng = np.random.default_rng(0)
    query_indices = rng.integers(70, size=5_000) * 1_000
    rids = rng.permutation(5_000)
    scores = rng.integers(-40, 40, 5_000)
    ranked_matches = kernel.Matches.best_of(
        [
            kernel.Matches(
                query_indices, rids, scores + rng.uniform(-1e-11, 1e-11, 5_000)
            )
        ],
        None,
    )
    assert ranked_matches.rid.tolist() == [
        rid for *_, rid in sorted(zip(query_indices, -scores, rids))
    ]
