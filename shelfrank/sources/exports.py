"""Parsers for the product and rating exports: delimited UTF-8 text without a header or quoting.

Spark's CSV reader would interpret quotes and accept numbers such as ``7.0`` or ``NaN``, so the
lines are read as text and split with column expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import parse_decimal, parse_integer, trim_text

# How to handle a malformed line: fail the load, or drop the line.
MODES = ("strict", "drop")

# Only a line feed ends a line. A preceding carriage return is trimmed from the last field.
LINE_END = "\n"


@dataclass(frozen=True)
class Field:
    """A column and its position in a line. If ``parse`` returns null, ``fault`` is the rejection reason."""

    column: str
    position: int
    parse: Callable[[Column], Column] | None = None
    fault: str | None = None


@dataclass(frozen=True)
class ExportFormat:
    """An export's delimiter, minimum field count and the fields to extract."""

    name: str
    separator_pattern: str
    width: int
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


# id ^ title ^ category numbers ^ item code ^ image URL ^ categories ^ tags
PRODUCT_EXPORT = ExportFormat(
    name="products",
    separator_pattern=r"\^",
    width=7,
    fields=(
        Field("product_id", 0, parse_integer, "bad_product_id"),
        Field("product_name", 1),
        Field("categories", 5),
        Field("image_url", 4),
        Field("tags", 6),
    ),
)

# user , product , score , epoch seconds
RATING_EXPORT = ExportFormat(
    name="ratings",
    separator_pattern=",",
    width=4,
    fields=(
        Field("user_id", 0, parse_integer, "bad_user_id"),
        Field("product_id", 1, parse_integer, "bad_product_id"),
        Field("score", 2, parse_decimal, "bad_score"),
        Field("rated_at", 3, parse_integer, "bad_time"),
    ),
)


def to_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, raw_line)`` from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(file_name, raw_line)`` rows."""
    return to_raw_lines(spark.read.text(path, lineSep=LINE_END))


def parse_lines(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Add the export's typed columns and ``reason``: the first validation error, or null for a valid line."""
    # The explode blocks predicate pushdown, which would repeat the split in downstream filters.
    tokens = F.split("raw_line", export.separator_pattern, export.width + 1)
    split_df = lines.withColumn("pieces", F.explode(F.array(tokens)))

    columns = {}
    reason = F.when(trim_text(F.col("raw_line")) == "", "blank").when(
        F.size("pieces") < export.width, "too_few_fields"
    )
    for field in export.fields:
        text = trim_text(F.get("pieces", field.position))
        columns[field.column] = field.parse(text) if field.parse else text
        if field.fault:
            reason = reason.when(F.isnull(field.column), field.fault)
    return split_df.withColumns(columns).withColumn("reason", reason).drop("pieces")


def get_valid_records(
    parsed_df: DataFrame, export: ExportFormat, mode: str = "strict"
) -> DataFrame:
    """Return the valid records. In strict mode, the first malformed line fails the Spark action."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    is_valid = F.isnull("reason")
    if mode == "strict":
        message = F.format_string(
            f"Bad {export.name} line in %s (%s): %s", "file_name", "reason", "raw_line"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return parsed_df.filter(is_valid).select(*export.columns)


def get_rejected_lines(parsed_df: DataFrame, export: ExportFormat) -> DataFrame:
    """Return the rejected lines with their reasons. ``line_id`` is null if the input lacks that column."""
    line_id = (
        F.col("line_id")
        if "line_id" in parsed_df.columns
        else F.lit(None).cast("bigint")
    )
    return parsed_df.filter(F.isnotnull("reason")).select(
        F.lit(export.name).alias("export_name"),
        line_id.alias("line_id"),
        "file_name",
        "raw_line",
        "reason",
    )


def load_export(
    spark: SparkSession, path: str, export: ExportFormat, mode: str = "strict"
) -> DataFrame:
    """Read the text files at ``path`` as typed records."""
    return get_valid_records(parse_lines(read_lines(spark, path), export), export, mode)
