import random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.parcels import BATCH_BYTES
from shelfrank.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up_texts import (
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force(rows, width):
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(text if doc_id is not None else None):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        remaining_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, text is None, remaining_words, len(split_words(text)), len(
            removed
        )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_brute_force_at_every_alignment(spark, width):
    session = spark.newSession()
    rng = random.Random(width)
    session.conf.set(BATCH_BYTES.setting, 40_000)
    passage = random_text(rng, 40).split()
    rows = []
    for doc_id in rng.sample(range(1_000), 200):
        start = rng.randrange(30)
        parts = [
            random_text(rng, rng.randrange(9)),
            *passage[start : start + rng.randrange(9, 18)],
            random_text(rng, doc_id % 3),
        ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(parts)))
    rows += [(2_000, "a b " * 30), (2_001, "b a " * 9), *edge_case_rows()]

    docs_df = make_documents(session, rows).withColumn("N_Words", F.lit("replaced"))
    actual = remove_repeated_passages(docs_df, width).collect()
    summary = (
        (
            row.doc_id,
            row.text is None,
            split_words(row.text),
            row.n_words,
            row.n_removed,
        )
        for row in actual
    )
    assert sorted_rows(summary) == sorted_rows(brute_force(rows, width))
    assert all(map(has_extras, actual))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e f"), (2, "Title\n\n b c d e f\nown  words\ta b c")]
    first, second = sorted(
        remove_repeated_passages(make_documents(spark, rows), 3).collect()
    )
    assert first.text == rows[0][1]
    assert (second.text, list(map(tuple, second.removed_spans))) == (
        "Title\n\n own  words\t",
        [(1, 5), (8, 3)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert (
        sorted(
            remove_repeated_passages(make_documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )
