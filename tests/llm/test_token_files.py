import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, normalizers

from shelfrank.llm import queries, tokens
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from tests.llm.made_up_texts import (
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_text,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x00",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "the",
    "Σ",
    "à",
    "\N{COMBINING TILDE}",
    "12",
    ".",
    "中",
    "\N{GRINNING FACE}",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [",", "?!", " word", "\nLine", " İki"]


def load_tokenizer(name=queries.BYTE_VOCABULARY):
    return Tokenizer.from_file(tokens.get_tokenizer_path(name))


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def write_test_token_files(spark, rows, output_dir, layout=OrcLayout()):
    write_token_files(
        make_documents(spark, rows),
        str(output_dir),
        tokens.get_tokenizer_path(queries.BYTE_VOCABULARY),
        2,
        layout,
    )
    return str(output_dir)


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 200)
    tokenizer = load_tokenizer(name)
    encoder = tokens.CachingEncoder(tokenizer.to_str())

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()), 2)
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    assert_matches_reference()


def test_context_dependent_normalizer_falls_back_to_full_text_encoding():
    tokenizer = load_tokenizer()
    tokenizer.normalizer = normalizers.Prepend("_")
    ids, _ = tokens.CachingEncoder(tokenizer.to_str()).encode(
        pa.array(["one two three"]), 2
    )
    assert ids.tolist() == reference_token_ids(tokenizer, "one two three")


def test_added_token_with_punctuation_falls_back_to_full_text_encoding():
    tokenizer = load_tokenizer()
    tokenizer.add_tokens(["e.g."])
    ids, _ = tokens.CachingEncoder(tokenizer.to_str()).encode(
        pa.array(["fruit, e.g. pears"]), 2
    )
    assert ids.tolist() == reference_token_ids(tokenizer, "fruit, e.g. pears")


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
def test_many_uncached_words_match_reference_when_lowercasing_splits_a_word(name):
    rng = random.Random(3)
    tokenizer = load_tokenizer(name)
    words = [
        "".join(rng.choices("abcdeÉßж中", k=rng.randint(1, 12)))
        for _ in range(3 * tokens.WORDS_PER_CALL)
    ]
    text = "".join(
        rng.choice(" \n") + word + rng.choice(["", "", ",", "."])
        for word in [*words, "aİb"]
    )
    ids, _ = tokens.CachingEncoder(tokenizer.to_str()).encode(pa.array([text]), 2)
    assert ids.tolist() == reference_token_ids(tokenizer, text)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = edge_case_rows()
    tokenizer = load_tokenizer()
    output_dir = write_test_token_files(spark, rows, tmp_path / "ids")
    stored = [
        row
        for path in sorted(tmp_path.glob("ids/*.orc"))
        for row in orc.read_table(path).to_pylist()
    ]
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert sorted_rows((row["doc_id"], row["ids"]) for row in stored) == sorted_rows(
        expected
    )
    assert [row["doc_id"] for row in stored] == [None] * 4 + sorted(
        row[0] for row in rows if row[0] is not None
    )

    offsets = (
        with_token_offsets(read_token_files(spark, output_dir).drop("ids"))
        .select("start", "doc_id")
        .collect()
    )
    expected_offsets = accumulate((len(row["ids"]) for row in stored), initial=0)
    assert sorted(offsets) == [
        (start, row["doc_id"]) for start, row in zip(expected_offsets, stored)
    ]


def rows_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_row_indexes_and_bloom_filters_prune_lookups(spark, tmp_path):
    rng = random.Random(8)
    rows = [(2 * i, random_text(rng, 30)) for i in range(32_000)]
    output_dir = write_test_token_files(
        spark, rows, tmp_path / "ids", OrcLayout(stripe_bytes=1 << 16)
    )
    assert all(orc.ORCFile(path).nstripes > 1 for path in tmp_path.glob("ids/*.orc"))

    matched_df = read_token_files(spark, output_dir, [30_500])
    assert [row.doc_id for row in matched_df.select("doc_id").collect()] == [30_500]
    assert 0 < rows_scanned(matched_df) <= 1_000
    # An odd-numbered ID is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert (
        min(
            rows_scanned(read_token_files(spark, output_dir, [missing_id]))
            for missing_id in (30_501, 40_501)
        )
        == 0
    )


def test_repeated_token_ids_are_run_length_encoded(spark, tmp_path):
    write_test_token_files(
        spark, [(1, " the" * 200_000)], tmp_path / "ids", OrcLayout(compression="none")
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("ids/*.orc")) < 10_000


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        with_token_offsets(
            read_token_files(spark, write_test_token_files(spark, [], tmp_path / "ids"))
        ).collect()
        == []
    )


def test_query_returns_expected_offsets_and_checksums(spark, sample_dir):
    tokenizer = load_tokenizer()
    expected = []
    start = 0
    for doc in sorted(read_corpus(spark, sample_dir, "documents").collect()):
        ids = np.array(reference_token_ids(tokenizer, doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.orc_token_ids(spark, sample_dir).collect()) == expected
