"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, regardless of their names. Null, empty and
duplicate rows are handled as documented by the operators in ``shelfrank.llm``.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import files
from shelfrank.llm import packing
from shelfrank.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.near_dedup import remove_near_duplicates
from shelfrank.llm.quality import fit_model, with_statistics
from shelfrank.llm.queries import WORD_END_ID, WORD_VOCABULARY
from shelfrank.llm.tokens import get_tokenizer_path
from shelfrank.scratch import materialize, new_folder, tidy
from shelfrank.session import start_session


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the rest of the row in a struct to avoid collisions with operator output columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the isolation forest, including those with null or empty text."""
    # Recomputing the text statistics is cheaper than shuffling the texts to join them with their predictions.
    stats_df = materialize(with_statistics(docs.select("doc_id", "text")).drop("text"))
    model = fit_model(stats_df, read_corpus(spark, sf_dir, "labels"))
    return _unpack_rows(model.judge_texts(_pack_rows(docs)).filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each duplicate line, update ``n_chars``, and drop documents that lose every line."""
    deduped_df = remove_repeated_lines(_pack_rows(docs))
    is_changed = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(
            is_changed, F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn(
            "row",
            F.col("row").withField("n_chars", n_chars.otherwise(F.col("row.n_chars"))),
        )
    return _unpack_rows(
        deduped_df.filter(~is_changed | (F.col("n_removed") < F.col("n_lines")))
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    contamination_df = find_contamination(
        _pack_rows(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(remove_contaminated_documents(contamination_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    packed_df = packing.pack(
        packing.tokenize_into_pieces(
            docs, get_tokenizer_path(WORD_VOCABULARY), WORD_END_ID
        )
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output under ``output_dir``.

    Each completed stage writes a ``<stage>.json`` manifest that points to its Parquet table. An
    interrupted run resumes after the last completed stage. The input tables must not change in between.
    Raises ``ValueError`` if ``output_dir`` contains checkpoints from a different source.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    source = str(sf_dir).rstrip("/")
    for name, stage in STAGES:
        manifest_path = f"{output_dir}/{name}.json"
        if not files.exists(spark, manifest_path):
            table = f"{name}-{uuid.uuid4().hex}"
            with tidy():
                stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{table}")
            files.publish_text(
                spark, manifest_path, json.dumps({"source": source, "table": table})
            )
        manifest = json.loads(files.read_text(spark, manifest_path))
        if manifest["source"] != source:
            raise ValueError(
                f"{manifest_path} was made from {manifest['source']}, not from {source}. Choose a new folder."
            )
        source = manifest["table"]
        docs = spark.read.parquet(f"{output_dir}/{source}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call ``run_pipeline`` with a new output directory under ``spark.checkpoint.dir``."""
    return run_pipeline(spark, sf_dir, new_folder(spark, "pipeline"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents. Run it again to resume."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run_pipeline(start_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
