"""String trimming, strict number parsing, tag tokenization and feature hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from a field: U+0000 through U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Tag token delimiters: the pipe and ASCII whitespace.
TAG_SEPARATORS = "| \t\n\v\f\r"

# Number formats allowed in exports. Spark's casts alone are more permissive.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim_text(text: Column) -> Column:
    """Strip ``TRIM_CHARS`` from both ends. ``F.trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, returning null for invalid input."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def _strip_trailing_separators(column: str) -> Column:
    return F.rtrim(F.coalesce(column, F.lit("")), F.lit(TAG_SEPARATORS))


def has_words(column: str) -> Column:
    """Return whether a pipe-delimited string contains any non-separator characters."""
    return _strip_trailing_separators(column) != ""


def tag_text(column: str) -> Column:
    """Convert pipe-delimited tags to space-delimited text for search indexing."""
    return F.translate(column, "|", " ")


def tag_words(column: str) -> Column:
    """Split a tag string into lowercase tokens. Empty tokens are preserved, except trailing ones."""
    words = F.split(F.lower(_strip_trailing_separators(column)), f"[{TAG_SEPARATORS}]")
    return F.when(has_words(column), words).otherwise(F.array().cast("array<string>"))


def hash_bucket(word: Column | str, num_buckets: Column | int) -> Column:
    """Return the word's MurmurHash3 bucket.

    Spark SQL's ``hash`` produces the same buckets as Spark 2's ``HashingTF``. The current ``HashingTF``
    handles trailing bytes differently and would assign most words to different buckets.
    """
    return F.pmod(F.hash(word), F.lit(num_buckets))
