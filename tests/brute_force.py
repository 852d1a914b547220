"""Brute-force, single-machine reference implementations used to verify the library's results."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfrank.sources.inputs import input_path

Vectors = dict[int, np.ndarray]


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def read_unique_events(data_dir: str) -> list[dict]:
    return list(
        {row["event_id"]: row for row in read_rows(data_dir, "rating_feed")}.values()
    )


def valid_rating_triples(rows: list[dict]) -> list[tuple]:
    triples = ((row["user_id"], row["product_id"], row["score"]) for row in rows)
    return [
        triple
        for triple in triples
        if triple[2] is not None and math.isfinite(triple[2])
    ]


def read_valid_vectors(data_dir: str, name: str) -> Vectors:
    vectors = {
        key: np.array(features, float)
        for key, features in map(dict.values, read_rows(data_dir, name))
    }
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 50 and np.isfinite(vector).all()
    }


def collect_vectors(vectors: DataFrame) -> Vectors:
    return {row[0]: np.array(row.features) for row in vectors.collect()}


def solve_least_squares(
    triples: list[tuple], fixed_factors: Vectors, reg: float
) -> Vectors:
    """Fit each first id's factors by regularized least squares, holding the second ids' factors fixed."""
    grouped = defaultdict(list)
    for target_id, fixed_id, score in triples:
        grouped[target_id].append((fixed_factors[fixed_id], score))
    factors = {}
    for target_id, rows in grouped.items():
        design, scores = map(np.array, zip(*rows))
        penalty = reg * len(rows) * np.eye(design.shape[1])
        factors[target_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ scores
        )
    return factors


def run_als_iteration(
    triples: list[tuple], products: Vectors, reg: float
) -> tuple[Vectors, Vectors]:
    users = solve_least_squares(triples, products, reg)
    return users, solve_least_squares(
        [(product, user, score) for user, product, score in triples], users, reg
    )


def rmse(triples: list[tuple], users: Vectors, products: Vectors) -> float:
    scorable = [
        triple for triple in triples if triple[0] in users and triple[1] in products
    ]
    return math.sqrt(
        np.mean(
            [
                (score - users[user] @ products[product]) ** 2
                for user, product, score in scorable
            ]
        )
    )


def directions(vectors: Vectors) -> Vectors:
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


def top_k_entries(
    queries: Vectors,
    candidates: Vectors,
    k: int | None,
    min_score: float,
    excluded=frozenset(),
) -> list[tuple]:
    """Score every pair and return each query's top ``k`` as sorted ``(query_id, rank, rid, r)`` rows."""
    ids = list(candidates)
    matrix = np.array(list(candidates.values()))
    entries = []
    for query_id in sorted(queries):
        scores = zip(ids, (matrix @ queries[query_id]).round(9).tolist())
        ranked = sorted(
            (-r, rid)
            for rid, r in scores
            if r >= min_score and (query_id, rid) not in excluded
        )
        entries += [
            (query_id, rank, rid, -neg_score)
            for rank, (neg_score, rid) in enumerate(ranked[:k], 1)
        ]
    return entries


def assert_entries(
    actual: DataFrame, expected: list[tuple], tolerance: float = 2e-9
) -> None:
    rows = sorted(map(tuple, actual.collect()))
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in rows], [row[-1] for row in expected], rtol=0, atol=tolerance
    )
