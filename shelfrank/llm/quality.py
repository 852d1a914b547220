"""Quality filtering: two fixed rules, then an isolation forest on text statistics, calibrated on labels."""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import uniform_hash
from shelfrank.llm.columns import make_text_udf, with_struct_fields
from shelfrank.llm.isolation_forest import IsolationForest
from shelfrank.llm.words import (
    WHITESPACE,
    Words,
    byte_mask,
    coverage_mask,
    mix64,
    find_run_starts,
    window_hashes,
)
from shelfrank.operators.arrays import as_matrix, as_numpy, list_parent_indices
from shelfrank.scratch import materialize_with_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Scores are rounded to this many decimals before a threshold is chosen, which bounds the histogram size.
SCORE_DECIMALS = 4

_CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITESPACE and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_WORD_COUNTS = [
    "n_words",
    "n_short_words",
    "n_marked_words",
    "n_stutters",
    "n_repeat_words",
]
STATISTICS = [*_WORD_COUNTS, *_CHARACTER_CLASSES, "n_lines", "n_dup_lines"]
_STATISTICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in STATISTICS)

# The forest's features are all ratios, so that length alone does not make a text anomalous. Repetition is left
# to the base rule, because within that limit it is a reason to deduplicate a text, not to reject it.
RATIOS = [
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_marked_words", "n_words"),
    ("n_stutters", "n_words"),
]

# Ratios are smoothed with a prior of this many typical words; otherwise noise would make short texts look anomalous.
PRIOR_WORDS = 30


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = (
        as_numpy(pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten()))) > 0
    )
    rows = list_parent_indices(lines)[has_word]
    line_ids = as_numpy(lines.flatten().dictionary_encode().indices)[has_word]
    n_lines, n_distinct = (
        np.bincount(indices, minlength=len(texts))
        for indices in (rows, np.unique(rows << 32 | line_ids) >> 32)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    # Salt word hashes with the row index, so the whole batch can be searched at once without matching across texts.
    hashes = mix64(words.hashes() + words.rows.view(np.uint64))
    starts = words.window_starts(REPEAT_WINDOW)
    windows = window_hashes(hashes, REPEAT_WINDOW)[starts]
    sorted_windows = np.sort(windows)
    repeat_starts = starts[
        as_numpy(
            pc.is_in(
                windows, pa.array(sorted_windows[~find_run_starts(sorted_windows)])
            )
        )
    ]
    is_punctuation = byte_mask(words.data, _CHARACTER_CLASSES["n_punctuation"])
    return {
        **_compute_line_statistics(texts),
        **{
            name: np.add.reduceat(
                byte_mask(words.data, class_bytes), words.offsets[:-1], dtype=np.uint32
            )
            for name, class_bytes in _CHARACTER_CLASSES.items()
        },
        "n_words": words.counts,
        "n_short_words": words.per_text(np.flatnonzero(words.ends - words.starts <= 3)),
        "n_marked_words": words.per_text(np.flatnonzero(is_punctuation[words.starts])),
        "n_stutters": words.per_text(np.flatnonzero(~find_run_starts(hashes))),
        "n_repeat_words": words.per_text(
            np.flatnonzero(
                coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)
            )
        ),
    }


def _with_base_rules(doc_stats: DataFrame) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return doc_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed`` for each text. Words are separated by ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_short_words`` the words of up to three bytes,
    ``n_marked_words`` those that begin with punctuation, and ``n_stutters`` those that repeat the previous
    word. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in five-word windows that occur more than once in the text.

    A text fails the base rules if it has fewer than ten words or over 20% of them are repeated. For a null
    or empty text all counts are 0. Rows are processed independently, so ids do not matter.
    """
    return _with_base_rules(
        with_struct_fields(
            docs, make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)("text")
        )
    )


def _compute_smoothed_ratios(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute the ``RATIOS`` for rows of ``STATISTICS``, after adding the ``prior`` pseudocounts to each."""
    numerators, denominators = (
        [STATISTICS.index(name) for name in names] for names in zip(*RATIOS)
    )
    return (counts + prior)[:, numerators] / np.maximum(
        (counts + prior)[:, denominators], 1
    )


def _sample_statistics(
    doc_stats: DataFrame, n_rows: int, sample_size: int, seed: int
) -> np.ndarray:
    """Collect ``STATISTICS`` for at most ``sample_size`` of ``n_rows`` rows, sorting only about twice the sample."""
    sample_hash = uniform_hash(seed, "doc_id")
    sample = (
        doc_stats.filter(sample_hash * n_rows < 2 * sample_size)
        .orderBy(sample_hash, *STATISTICS)
        .limit(sample_size)
    )
    return np.column_stack(
        [as_numpy(column) for column in sample.select(*STATISTICS).toArrow().columns]
    )


def _find_best_threshold(
    scores: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> float:
    """Return the midpoint between ascending ``scores`` with the fewest misclassifications. Ties keep more rows."""
    gains = np.append(np.cumsum((bad_counts - good_counts)[::-1])[::-1], 0)
    first_rejected = np.flatnonzero(gains == gains.max())[-1]
    return float(np.mean([0.0, *scores, math.inf][first_rejected : first_rejected + 2]))


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest, its smoothing prior, and the anomaly score above which a text is rejected."""

    forest: IsolationForest
    prior: np.ndarray
    threshold: float

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add the ``anomaly`` score and the ``kept`` flag to the output of ``with_statistics``."""

        @F.arrow_udf("double")
        def score(counts: pa.Array) -> pa.Array:
            return pa.array(self._scores(as_matrix(counts)))

        return self._with_verdict(
            doc_stats.withColumn(
                "anomaly", score.asNondeterministic()(F.array(*STATISTICS))
            )
        )

    def judge_texts(self, docs: DataFrame) -> DataFrame:
        """Combine ``with_statistics`` and ``judge`` in one UDF, using one Python worker per task instead of two."""

        def compute_stats_and_scores(texts: pa.Array) -> dict[str, np.ndarray]:
            counts = _compute_statistics(texts)
            return {
                **counts,
                "anomaly": self._scores(
                    np.column_stack([counts[name] for name in STATISTICS])
                ),
            }

        scored = with_struct_fields(
            docs,
            make_text_udf(
                compute_stats_and_scores, f"{_STATISTICS_SCHEMA}, anomaly DOUBLE"
            )("text"),
        )
        return self._with_verdict(_with_base_rules(scored))

    def _scores(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.scores(_compute_smoothed_ratios(counts, self.prior)).round(
            SCORE_DECIMALS
        )

    def _with_verdict(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") <= self.threshold)
        )


def fit_model(
    doc_stats: DataFrame, labels: DataFrame, sample_rows: int = 25_600, seed: int = 42
) -> QualityModel:
    """Fit a model on the ``with_statistics`` rows that pass the base rules and have a ``quality`` label of 0 or 1.

    The forest is trained on at most ``sample_rows`` good rows, sampled by hash. The threshold is then
    calibrated on all labelled rows. Labels with a null id or quality are ignored, and a document with
    conflicting labels counts as bad. If either class has no rows, the forest rejects nothing.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    passing = doc_stats.select("doc_id", *STATISTICS, "base_failed").filter(
        ~F.col("base_failed")
    )
    labelled, (n_good,) = materialize_with_metrics(
        passing.join(doc_labels, "doc_id"), F.sum("quality")
    )
    sample = _sample_statistics(
        labelled.filter(F.col("quality") == 1), n_good or 0, sample_rows, seed
    )
    prior = (
        PRIOR_WORDS
        * sample.sum(axis=0)
        / max(sample[:, STATISTICS.index("n_words")].sum(), 1)
    )
    uncalibrated_model = QualityModel(
        IsolationForest.fit(_compute_smoothed_ratios(sample, prior), seed=seed),
        prior,
        math.inf,
    )
    if len(sample) < 2:
        return uncalibrated_model

    by_score = uncalibrated_model.judge(labelled).groupBy("anomaly")
    histogram = by_score.agg(F.sum("quality"), F.sum(1 - F.col("quality"))).collect()
    return replace(
        uncalibrated_model,
        threshold=_find_best_threshold(*np.array(sorted(histogram)).T),
    )
