import random
from collections import Counter
from os.path import commonprefix

import pytest

from shelfrank.llm import queries
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.suffix_array import build_suffix_array
from shelfrank.session import create_small_dataframe
from tests.llm.made_up_texts import (
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
    random_text,
)

WHITESPACE = " \t\n\v\f\r"


def split_lines(text):
    """Split text into lines, attaching blank lines to the preceding line."""
    lines = []
    for line in text.split("\n") if text else []:
        if lines and not line.strip(WHITESPACE):
            lines[-1] += f"\n{line}"
        else:
            lines.append(line)
    return lines


def brute_force(rows, min_lines, min_chars):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None and row[1]}):
        lines, removed = split_lines(text), set()
        keys = [line.strip(WHITESPACE) or object() for line in lines]
        for start, key in enumerate(keys):
            for length in (
                {min_lines, 1}
                if isinstance(key, str) and len(key) >= min_chars
                else {min_lines}
            ):
                run = tuple(keys[start : start + length])
                if len(run) == length:
                    removed.update(range(start, start + length) if run in seen else ())
                    seen.add(run)
        results[doc_id, text] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return [
        (doc_id, *results.get((doc_id, text), (text, 0)), len(split_lines(text)))
        for doc_id, text in rows
    ]


def test_suffix_array_is_sorted_with_exact_lcp_values(strained):
    rng = random.Random(1)
    base = rng.choices(range(3), k=21)
    sequences = [base, base, base[:13] + [7, 7], base[5:] + [99] + base[:11], [1] * 19]
    sequences += [rng.choices(range(3), k=rng.randrange(1, 12)) for _ in range(20)]
    rows = [
        (doc_id, 0, pos, value, 0)
        for doc_id, values in enumerate(sequences)
        for pos, value in enumerate(values)
    ]
    symbols_df = create_small_dataframe(
        strained,
        rows,
        "doc_id BIGINT, variant BIGINT, pos INT, head BIGINT, tail BIGINT",
    )

    actual = sorted(build_suffix_array(symbols_df).collect(), key=lambda row: row.slot)
    suffixes = [sequences[row.doc_id][row.pos : row.stop] for row in actual]
    assert len(actual) == len(rows) - 1 and not any(99 in suffix for suffix in suffixes)
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in actual] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_matches_brute_force_on_edge_cases_and_skewed_lines(strained):
    rng = random.Random(2)
    line_pool = [
        "}",
        "  }",
        "yes",
        "no",
        "",
        " \r",
        *(random_text(rng, 12) for _ in range(6)),
    ]
    rows = [
        (doc_id, "\n".join(["header", *rng.choices(line_pool, k=rng.randrange(7))]))
        for doc_id in range(90)
    ]
    rows += [(100, "\n\nyes\nno\n}\n"), (101, "\n\nyes\nno\n}\n"), *edge_case_rows()]
    result_df = remove_repeated_lines(
        make_documents(strained, rows), min_lines=3, min_chars=30
    )
    actual = result_df.collect()

    expected = brute_force(rows, 3, 30)
    assert sorted_rows(
        (row.doc_id, row.text, row.n_removed, row.n_lines) for row in actual
    ) == sorted_rows(expected)
    assert Counter(n_removed > 0 for _, _, n_removed, _ in expected)[True] > 40
    assert all(map(has_extras, actual))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_reports_maximal_runs_with_their_source(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny\na")]
    first, second = sorted(remove_repeated_lines(make_documents(spark, rows)).collect())
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert (second.text, list(map(tuple, second.removed_runs))) == (
        "x\ny",
        [(1, 3, 1, 1), (5, 1, 1, 0)],
    )


def test_short_duplicate_line_is_kept_only_in_first_document(spark):
    rows = [
        (doc_id, f"top {doc_id}\nShare this\nmiddle {doc_id}\n}}\nend {doc_id}")
        for doc_id in range(40)
    ]
    excerpt_row = (40, "Share this\nmiddle 7")
    first, *later, last = sorted(
        remove_repeated_lines(make_documents(spark, [*rows, excerpt_row])).collect()
    )
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert [row.text for row in later] == [
        f"top {doc_id}\nmiddle {doc_id}\nend {doc_id}" for doc_id in range(1, 40)
    ]
    assert all(
        list(map(tuple, row.removed_runs)) == [(1, 1, 0, 1), (3, 1, 0, 3)]
        for row in later
    )
    assert (last.text, list(map(tuple, last.removed_runs))) == ("", [(0, 2, 7, 1)])


def test_query_keeps_only_first_occurrence_of_each_line(spark, sample_dir):
    rows = list(
        map(
            tuple,
            read_corpus(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    actual = (
        queries.line_dedup(spark, sample_dir)
        .select("doc_id", "text", "n_removed", "n_lines")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, 1, 1))


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_lines(make_documents(spark, []))
        .select("text", "n_removed")
        .collect()
        == []
    )


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError):
        remove_repeated_lines(make_documents(spark, []), min_lines=0)
