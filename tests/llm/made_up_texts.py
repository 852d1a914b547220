"""Synthetic text and document rows for tests."""

import random
import re
import string
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import create_small_dataframe

_VOCABULARY = list(
    map(
        "".join,
        product(
            "bcdfglmnprstž", ("a", "e", "i", "ö", "ou"), ("", "n", "st", "mentary")
        ),
    )
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "record _record salt batch pos variant owner cuts lines segment carried seat earlier others root".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, k=n_words))


def edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, unusual characters, duplicate rows and ids, and null ids."""
    rng = random.Random(first_id)
    dup_text, null_id_text = (
        f"{random_text(rng, 20)}\n{random_text(rng, 20)}" for _ in range(2)
    )
    texts = [
        None,
        "",
        " \t\n\r\n ",
        "word",
        "x" * 70_000,
        random_text(rng, 120_000),
        "É\N{NO-BREAK SPACE}é\N{EM SPACE} 中文 \N{GRINNING FACE}\x00\x0b\x1c tail\N{LINE SEPARATOR}end\r\n",
    ]
    unique_id_rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    dup_id_rows = [
        (2**62, dup_text),
        (2**62, dup_text),
        (-5, random_text(rng, 30)),
        (-5, random_text(rng, 30)),
    ]
    return [
        *unique_id_rows,
        *dup_id_rows,
        (None, null_id_text),
        (None, null_id_text),
        (None, dup_text),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns whose names collide or need quoting."""
    docs = create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).repartition(3, "doc_id")
    return with_extra_columns(docs)


def with_extra_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]})


def has_extras(row) -> bool:
    return all(row[name] == name for name in [*CONFLICTING_COLUMNS, "a.b"])


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
