"""Large batches of dense queries use an integer-quantized prefilter that skips most scoring without changing results."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators.arrays import as_list_array
from shelfrank.operators.search import kernel, scorers
from shelfrank.operators.search.kernel import MatchCriteria, match_table

NUM_QUERIES = 2_600


def make_vector_table(matrix, **columns):
    return pa.table(
        {"id": np.arange(len(matrix)), "features": as_list_array(matrix), **columns}
    )


def get_recommended_ids(queries, candidates, criteria):
    recommendations = match_table(
        queries, make_vector_table(candidates), criteria
    ).to_pylist()
    return {
        row["id"]: [entry["rid"] for entry in row["recs"]] for row in recommendations
    }


@pytest.fixture
def scored(monkeypatch):
    """Record the number of pairs scored by each single-precision matrix multiplication."""
    original_rough = scorers.DenseScorer.rough
    pair_counts = []

    def spy_rough(*args, out):
        pair_counts.append(out.size)
        original_rough(*args, out=out)

    monkeypatch.setattr(scorers.DenseScorer, "rough", spy_rough)
    return pair_counts


def test_prefilter_skips_most_pairs_and_returns_exact_results(scored):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(NUM_QUERIES, 50))
    candidates = rng.normal(size=(50_001, 50))
    expected = {
        query_id: [np.argmax(candidates @ query)]
        for query_id, query in enumerate(queries)
    }
    assert (
        get_recommended_ids(make_vector_table(queries), candidates, MatchCriteria(1))
        == expected
    )
    assert sum(scored) < len(queries) * len(candidates) / 4


def test_prefilter_respects_exclusions_ties_and_positive_score_threshold(
    scored, monkeypatch
):
    # Raise the pass-rate limit, or the many ties would trigger the fallback to chunked score filtering.
    monkeypatch.setattr("shelfrank.operators.search.screen.MOST_PASSING", 0.1)
    rng = np.random.default_rng(1)
    queries, candidates = (
        rng.choice([-1.0, 1.0], size=(count, 50)) for count in (NUM_QUERIES, 25_001)
    )
    queries[::100], candidates[::7] = 0, candidates[0]
    ranked_ids = np.array(
        [
            np.argsort((candidates @ -query).astype(np.int8), kind="stable")[:8].copy()
            for query in queries
        ]
    )
    actual = get_recommended_ids(
        make_vector_table(queries, excluded=as_list_array(ranked_ids[:, :3])),
        candidates,
        MatchCriteria(5, round_scores=True),
    )
    assert actual == {
        query_id: top_ids[3:]
        for query_id, top_ids in enumerate(ranked_ids.tolist())
        if query_id % 100
    }
    assert sum(scored) < len(queries) * len(candidates) / 2


@pytest.mark.parametrize("width", [1, 3, 50, 200])
@pytest.mark.parametrize("offset, tail", [(0, 0), (30, 0), (0, 5)])
def test_prefilter_keeps_all_pairs_meeting_threshold(monkeypatch, width, offset, tail):
    monkeypatch.setattr("shelfrank.operators.search.screen.MOST_PASSING", 1)
    rng = np.random.default_rng(width)
    candidates = (offset + rng.normal(size=(701, width))) * rng.lognormal(
        0, tail, (701, 1)
    )
    queries = np.vstack([candidates[:150], -candidates[:149]])
    scorer = scorers.DenseScorer(make_vector_table(candidates))
    block = slice(0, len(candidates))
    prepared, scale, _ = scorer.prepare(make_vector_table(queries))
    scores = queries @ candidates[scorer.order].T / scale[:, None]
    thresholds = np.sort(scores)[:, -20]
    query_indices, candidate_indices, _ = scorer.screened(
        prepared, scorer.pack(prepared), block, scorer.less_error(thresholds)
    )
    pass_counts = np.zeros(scores.shape, int)
    np.add.at(pass_counts, (query_indices, candidate_indices), 1)
    assert (pass_counts[scores >= thresholds[:, None]] == 1).all()


def test_prefilter_falls_back_for_near_identical_candidates():
    candidates = 1e7 + np.random.default_rng(0).normal(size=(701, 50))
    scorer = scorers.DenseScorer(make_vector_table(candidates))
    prepared, scale, _ = scorer.prepare(make_vector_table(candidates))
    thresholds = scorer.less_error(np.sort(candidates @ candidates.T)[:, -20] / scale)
    assert (
        scorer.screened(
            prepared, scorer.pack(prepared), slice(0, len(candidates)), thresholds
        )
        is None
    )
