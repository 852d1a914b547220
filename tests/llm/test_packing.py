import math
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing, queries
from shelfrank.llm.packing_plan import plan_sequences
from shelfrank.llm.tokens import get_tokenizer_path
from shelfrank.session import create_small_dataframe
from tests.llm.made_up_texts import (
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_extra_columns,
)


def best_fit_decreasing(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(histogram):
    patterns = plan_sequences(histogram, 40)
    packed_counts = Counter()
    for free_capacity, lengths, copies in patterns:
        assert copies > 0 and 0 <= free_capacity == 40 - sum(lengths)
        packed_counts.update(
            {length: count * copies for length, count in Counter(lengths).items()}
        )
    assert packed_counts == histogram and len(patterns) <= 400


def test_complementary_lengths_use_fewer_sequences_than_best_fit():
    lengths = [51, 27, 26, 23, 23] * 2 + [51, 26, 23] * 4 + [27, 27, 23, 23]
    assert (
        sum(pattern.copies for pattern in plan_sequences(Counter(lengths), 100))
        == sum(lengths) / 100
    )
    assert best_fit_decreasing(lengths, 100) > sum(lengths) / 100


@pytest.mark.parametrize("typical", [60, 300, 900])
def test_sequence_count_is_within_tolerance_of_best_fit_decreasing_or_lower(typical):
    doc_lengths = np.random.default_rng(typical).lognormal(
        math.log(typical), 0.9, 20_000
    )
    lengths = (doc_lengths.astype(int) % 2_048 + 1).tolist()
    num_sequences = sum(
        pattern.copies for pattern in plan_sequences(Counter(lengths), 2_048)
    )
    assert num_sequences <= 1.001 * best_fit_decreasing(lengths, 2_048)


def test_sequences_contain_every_piece_exactly_once(strained):
    rng = random.Random(9)
    path = get_tokenizer_path(queries.WORD_VOCABULARY)
    rows = [
        (doc_id, random_text(rng, rng.randrange(90)) if doc_id % 3 else "a hot length")
        for doc_id in range(150)
    ]
    rows += edge_case_rows()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        ]

    packed_df = packing.pack(
        with_extra_columns(
            packing.tokenize_into_pieces(make_documents(strained, rows), path, 0, 128)
        ),
        128,
    )
    pieces = packed_df.collect()
    assert sorted_rows(
        (row.doc_id, row.piece, row.start, row.ids) for row in pieces
    ) == sorted_rows(expected)
    assert_contiguous(pieces, 128)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        and has_extras(row)
        for row in pieces
    )


def test_query_packing_overhead_is_under_one_percent(spark, sample_dir):
    pieces = queries.best_fit_packing(spark, sample_dir).collect()
    assert_contiguous(pieces, 2_048)
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.01 * sum(piece.length for piece in pieces) / 2_048
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = packing.tokenize_into_pieces(
        make_documents(spark, []), get_tokenizer_path(queries.WORD_VOCABULARY), 0
    )
    assert packing.assemble_sequences(packing.pack(pieces_df)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id BIGINT, piece INT, length BIGINT"
            ),
            10,
        )
