import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import decontamination
from shelfrank.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_hit_spans,
)
from shelfrank.session import create_small_dataframe
from tests.llm.made_up_texts import (
    ascii_lower,
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
    random_text,
)


def items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id BIGINT, text STRING")


def normalize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows, benchmark, width):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = normalize_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + width], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = normalize_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES.default, 1_200])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set(decontamination.BLOCK_BYTES.setting, block_bytes)
    # The benchmark is synthetic test data.
    benchmark = [
        (item_id, random_text(rng, rng.choice([3, 9, 10, 11, 25])))
        for item_id in range(14)
    ]
    benchmark += [
        (100, benchmark[2][1]),
        benchmark[3],
        (3, "Word"),
        (None, "tail, too"),
        (20, None),
        (21, "?!"),
    ]
    rows = []
    for doc_id in range(80):
        leaked_words = (rng.choice(benchmark)[1] or "").split()[doc_id % 2 :]
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 4)} {rng.choice([' ', ', ', '_']).join(leaked_words).title()}! {random_text(rng, 3)}",
            )
        )
    rows += [(90, " ".join(text or "" for _, text in benchmark)), *edge_case_rows()]

    actual = find_contamination(
        make_documents(session, rows), items(session, benchmark)
    ).collect()
    summary = (
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in actual
    )
    assert sorted_rows(summary) == sorted_rows(brute_force(rows, benchmark, 10))
    assert all(map(has_extras, actual))


def test_removes_spans_or_documents(spark):
    rows = [
        (1, "Keep this. What is TWO plus two? And this."),
        (2, "two plus two"),
        (3, None),
    ]
    flagged_df = find_contamination(
        make_documents(spark, rows),
        items(spark, [(7, "what is two plus two")]),
        width=4,
    )
    cleaned_df = remove_hit_spans(flagged_df).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == [(1, "Keep this. And this."), *rows[1:]]
    assert sorted(
        row.doc_id for row in remove_contaminated_documents(flagged_df).collect()
    ) == [2, 3]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, width: np.zeros_like(hashes)
    )
    index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    starts, _ = decontamination._find_ngram_matches(
        decontamination._normalize_words(pa.array(["x y c d a c"])), index
    )
    assert starts.tolist() == [2]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, [(1, "a b")]), items(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
