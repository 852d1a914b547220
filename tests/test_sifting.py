"""Once a query has a score threshold, its scores are filtered in small chunks instead of being fully materialized."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators.arrays import as_list_array
from shelfrank.operators.search.kernel import MatchCriteria, match_table
from shelfrank.operators.search.scorers import CANDIDATE_BLOCK_SIZE, DenseScorer


@pytest.fixture
def whole_blocks(monkeypatch):
    """Record the candidate blocks whose approximate scores were fully materialized."""
    original_rough = DenseScorer.rough
    materialized_blocks = []

    def spy_rough(scorer, prepared, selected, block, out):
        materialized_blocks.extend([block] * (len(out) == CANDIDATE_BLOCK_SIZE))
        original_rough(scorer, prepared, selected, block, out)

    monkeypatch.setattr(DenseScorer, "rough", spy_rough)
    return materialized_blocks


def generate_unit_vectors(count):
    matrix = np.random.default_rng(count).normal(size=(count, 50))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_recommended_ids(queries, candidates, **columns):
    query_columns, candidate_columns = (
        {"id": np.arange(len(matrix)), "features": as_list_array(matrix)}
        for matrix in (queries, candidates)
    )
    recommendations = match_table(
        pa.table(query_columns | columns),
        pa.table(candidate_columns),
        MatchCriteria(20),
    )
    return [
        [entry["rid"] for entry in recs] for recs in recommendations["recs"].to_pylist()
    ]


def test_only_first_block_scores_are_fully_materialized(whole_blocks):
    queries = generate_unit_vectors(50)
    candidates = generate_unit_vectors(50_001)
    assert (
        get_recommended_ids(queries, candidates)
        == np.argsort(-queries @ candidates.T)[:, :20].tolist()
    )
    assert len(whole_blocks) == 1


def test_excluded_candidates_are_filtered_without_raising_threshold(whole_blocks):
    queries = generate_unit_vectors(50)
    candidates = generate_unit_vectors(50_001)
    ranked_ids = np.argsort(-queries @ candidates.T)
    assert (
        get_recommended_ids(
            queries, candidates, excluded=as_list_array(ranked_ids[:, :100])
        )
        == ranked_ids[:, 100:120].tolist()
    )
    assert len(whole_blocks) == 1


def test_initial_threshold_avoids_materializing_full_blocks(whole_blocks):
    queries = generate_unit_vectors(50)
    candidates = generate_unit_vectors(20_001)
    scores = queries @ candidates.T
    thresholds = np.sort(scores)[:, -7] - 1e-12
    assert (
        get_recommended_ids(queries, candidates, floor=thresholds)
        == np.argsort(-scores)[:, :7].tolist()
    )
    assert not whole_blocks
