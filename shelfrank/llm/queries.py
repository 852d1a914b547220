"""Queries that run each corpus operator with its production settings, given a session and a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import scratch
from shelfrank.llm import packing, sharding, token_files
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.html_text import extract_text
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.near_dedup import SimilaritySettings, group_near_duplicates
from shelfrank.llm.quality import fit_model, with_statistics
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.tokens import get_tokenizer_path
from shelfrank.operators.arrays import as_numpy, flatten_lists

SHARDS = 16

# Vocabulary files and their end-of-document token ids.
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 0


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document, and report where they came from."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving paragraphs, lists and tables."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def _ids_crc32(column: str) -> Column:
    def compute_checksums(ids: pa.Array) -> pa.Array:
        ids_per_row = np.split(
            flatten_lists(ids).astype("<u4"), np.cumsum(as_numpy(ids.value_lengths()))
        )
        return pa.array(map(zlib.crc32, ids_per_row[:-1]), pa.int64())

    return F.arrow_udf(compute_checksums, "bigint")(column)


def orc_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC files, then read back each document's start offset, token count and checksum."""
    output_dir = scratch.new_folder(spark, "tokens")
    docs = read_corpus(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_VOCABULARY), BYTE_END_ID
    )
    stored = (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", _ids_crc32("ids"))
        .drop("ids")
    )
    return token_files.with_token_offsets(stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its anomaly score, and whether it passes the quality filter."""
    doc_stats = scratch.materialize(
        with_statistics(read_corpus(spark, data_dir, "documents")).drop("text")
    )
    scored = fit_model(doc_stats, read_corpus(spark, data_dir, "labels")).judge(
        doc_stats
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 16 shards, then read back each one's shard and slot, plus its shard when scaled to 17."""
    output_dir = scratch.new_folder(spark, "shards")
    assigned = sharding.assign_shards(
        read_corpus(spark, data_dir, "documents"), [1] * SHARDS
    )
    sharding.write_shards(assigned, output_dir)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.read_shards(spark, output_dir, assigned.schema).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard("doc_id", [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting long ones, and return each piece's placement."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_VOCABULARY), WORD_END_ID
    )
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


REMAINING_WORDS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
later AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT doc_id, place + range AS place FROM later, range(13)) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word windows shared with the benchmark, and summarize the matched items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_HITS_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, * FROM benchmark)
),
placed AS (SELECT *, unnest(range(1, len(words) + 1)) AS place, least(len(words), 10) AS width FROM split),
grams AS (
    SELECT CAST(id AS VARCHAR) AS item, width, words[place : place + width - 1] AS gram
    FROM placed WHERE is_item AND place + width - 1 <= len(words)
),
hits AS (
    SELECT id, count(DISTINCT place + range) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT id, place, words[place : place + sizes.width - 1] AS gram
        FROM placed, (SELECT DISTINCT width FROM grams) sizes WHERE NOT is_item
    ) JOIN grams USING (gram), range(10)
    WHERE range < width GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )
