import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import hyperminhash, queries
from shelfrank.llm.hyperminhash import ShingleSets
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.near_dedup import SimilaritySettings, group_near_duplicates
from shelfrank.llm.prefix_filter import find_cross_component_candidates
from shelfrank.session import create_small_dataframe
from tests.llm.made_up_texts import (
    ascii_lower,
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def brute_force(rows, width, threshold_percent):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    neighbours = defaultdict(set)
    for (a, set_a), (b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if 100 * min(len(set_a), len(set_b)) >= threshold_percent * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap):
                neighbours[a].add(b)
                neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_clusters_chains_boilerplate_and_edge_cases(strained):
    rng = random.Random(3)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    chain_words = random_text(rng, 160).split()
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(120)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(4, 20))}" for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 70, 10)]
    texts += [
        "Two words",
        "two  WORDS",
        "two words more",
        "a b c d e f g h",
        "a b c d e f g h i",
        "É",
        "é",
    ]
    rows = [*zip(rng.sample(range(1_000), len(texts)), texts), *edge_case_rows()]
    actual = group_near_duplicates(make_documents(strained, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, 5, 80))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.minhash_near_dedup(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, 3, 85))


def test_cluster_with_outliers_yields_few_candidate_pairs(spark):
    rng = random.Random(4)
    original = random_text(rng, 200)
    rows = [
        (doc_id, apply_random_edits(rng, original, 1), 0, 300) for doc_id in range(300)
    ]
    rows += [
        (doc_id, apply_random_edits(rng, original, 8), doc_id, 1)
        for doc_id in range(300, 400)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, component BIGINT, members BIGINT"
    )
    assert find_cross_component_candidates(
        docs_df, 5, SimilaritySettings().fraction
    ).count() < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = 3 << 56 | 0b1_0000000101_11 << 38
    registers = ShingleSets(
        np.array([min_hash, min_hash | 1 << 52], np.uint64), np.array([2])
    ).registers()
    assert (
        np.flatnonzero(registers).tolist() == [3]
        and registers[0, 3] == (2 + 1) << 10 | 0b0000000101
    )


def make_sketch_pairs(size, overlap, num_pairs):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 2 * size - overlap), np.uint64
    )
    sizes = np.full(num_pairs, size)
    left, right = (
        ShingleSets(side.ravel(), sizes).registers()
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    return left, right, sizes, sizes


@pytest.mark.parametrize(
    ("size", "shared", "error"), [(9, 8, 5e-3), (900, 800, 3e-3), (1_000, 0, 5e-5)]
)
def test_jaccard_estimate_is_unbiased_even_for_disjoint_sets(size, shared, error):
    estimates, _ = hyperminhash.estimate_jaccard(
        *make_sketch_pairs(size, shared, 3_000)
    )
    assert estimates.mean() == pytest.approx(shared / (2 * size - shared), abs=error)


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_an_lsh_band(size):
    sketches = make_sketch_pairs(size, size // 9 * 8, 2_000)[:2]
    left_keys, right_keys = (
        hyperminhash.band_keys(side, hyperminhash.band_length(0.8)) for side in sketches
    )
    assert (left_keys == right_keys).any(axis=1).all() and not (
        left_keys[1:] == right_keys[:-1]
    ).any()


def test_shingles_do_not_cross_document_boundaries():
    shingle_sets = ShingleSets.of(pa.array(["a b", None, "c d e f", "", "A B"]), 3)
    assert (
        shingle_sets.sizes.tolist() == [1, 0, 2, 0, 1]
        and shingle_sets.hashes[0] == shingle_sets.hashes[-1]
    )
