"""Render conversations as training text that is guaranteed to parse back into the same turns.

The grammar, in terms of the ``ChatTemplate`` strings::

    conversation = { opening field separator field closing newline }
    field        = { escape escape | escape delimiter | any character that does not start a delimiter }

The delimiters are ``opening`` and ``closing``, plus ``separator`` within the role. An escape character
followed by anything else is literal text, so most turns, including code, need no escaping.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.columns import make_text_udf, with_struct_fields

TURNS_PER_PART = 256
ROWS_PER_BATCH = 64

_PAGE_SCHEMA = (
    "conv_id BIGINT, part BIGINT, page BIGINT, is_whole BOOLEAN, text STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
)
_DIGEST_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose messages the model is trained on."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    trained_role: str = "assistant"


class TurnCodec:
    """Renders and parses conversation turns using a ``ChatTemplate``."""

    def __init__(self, template: ChatTemplate):
        delimiters = template.opening, template.separator, template.closing
        if (
            len(template.escape) != 1
            or not all(delimiters)
            or any(template.escape in delimiter for delimiter in delimiters)
        ):
            raise ValueError(
                "Control strings must not be empty or hold the escape, which is a single character."
            )
        self._template = template
        opening, separator, closing, escape = map(
            re.escape, (*delimiters, template.escape)
        )
        text_delims = f"{opening}|{closing}"
        role_delims = f"{text_delims}|{separator}"
        role, text = (
            rf"((?:{escape}(?:{escape}|{delims})|(?!{delims}).)*+)"
            for delims in (role_delims, text_delims)
        )
        self._turn = re.compile(
            rf"{opening}{role}{separator}{text}{closing}\n", re.DOTALL
        )
        self._escaped_role, self._escaped_text = (
            re.compile(f"{escape}({escape}|{delims})")
            for delims in (role_delims, text_delims)
        )
        # Role and text patterns for each escaping level, tried in order: nothing, delimiters, delimiters and escapes.
        escape_levels = [
            ("(?!)", "(?!)"),
            (role_delims, text_delims),
            (f"{escape}|{role_delims}", f"{escape}|{text_delims}"),
        ]
        self._attempts = [
            tuple(map(re.compile, patterns)) for patterns in escape_levels
        ]

    def unescape(self, text: str) -> str:
        return self._escaped_text.sub(r"\1", text)

    def parse(self, rendered: str) -> list[tuple[str, str]] | None:
        """Parse ``(role, text)`` turns in one pass without backtracking. Return None for malformed input."""
        turns, pos = [], 0
        while match := self._turn.match(rendered, pos):
            turns.append(
                (self._escaped_role.sub(r"\1", match[1]), self.unescape(match[2]))
            )
            pos = match.end()
        return turns if pos == len(rendered) else None

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """Render a turn with the least escaping that round-trips. Return it with its body's offset and length."""
        template = self._template
        for patterns in self._attempts:
            escaped_role, body = (
                pattern.sub(lambda match: template.escape + match[0], field)
                for pattern, field in zip(patterns, (role, text))
            )
            header = template.opening + escaped_role + template.separator
            rendered = f"{header}{body}{template.closing}\n"
            if self.parse(rendered) == [(role, text)]:
                return rendered, len(header), len(body)
        raise ValueError(
            f"{template} is ambiguous: its control strings overlap with the ends of a turn's content."
        )

    def render_all(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the concatenated rendered turns and the ``(start, length)`` loss spans for the trained role."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            rendered, start, length = self.render(role, text)
            if role == self._template.trained_role:
                spans.append((offset + start, length))
            rendered_turns.append(rendered)
            offset += len(rendered)
        return "".join(rendered_turns), spans


def _map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[..., Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each group through ``func``, sorted by ``sort_cols`` with nulls last, without holding it in memory."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*group_cols),
        )
        results = (
            result for key, group_rows in groups for result in func(key, group_rows)
        )
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *map(F.asc_nulls_last, sort_cols)
    )
    return sorted_df.mapInArrow(map_partition, schema)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, page, is_whole, text, loss_spans)``.

    ``loss_spans`` holds the ``start`` and ``length``, in code points, of the trained role's messages.
    Turns 0 to ``turns_per_part - 1`` form part 0, and so on, which spreads long conversations across
    tasks. If duplicate turn numbers push a part over that size, it overflows into additional pages.
    Concatenating the pages in order gives the full text; ``is_whole`` is true when page 0 of part 0
    contains the entire conversation.

    A null role or text is treated as empty. Every row counts as a turn, including duplicates. Ties on
    turn number are broken by role and text, and null turn numbers sort last, in a null part. Rows with
    a null ``conv_id`` form a single conversation. Other input columns are dropped.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive.")
    codec = TurnCodec(template)

    def render_pages(key: tuple[int, int], rows: Iterator[dict]) -> Iterator[tuple]:
        (conv_id, part), page_number = key, 0
        next_page = list(islice(rows, turns_per_part))
        while page := next_page:
            next_page = list(islice(rows, turns_per_part))
            if page_turns := [
                (row["role"], row["text"]) for row in page if row["role"] is not None
            ]:
                is_whole = (
                    part == page_number == 0
                    and len(page_turns) == len(page)
                    and not next_page
                )
                yield conv_id, part, page_number, is_whole, *codec.render_all(
                    page_turns
                )
            page_number += 1

    cleaned_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    parts_df = turns_df.select(
        F.col("conv_id").cast("bigint"), part, "turn", *cleaned_cols
    )
    # Add a sentinel row with a null role to part 0 to signal that the conversation has other parts.
    sentinels_df = (
        parts_df.where(~F.col("part").eqNullSafe(0))
        .select("conv_id", F.lit(0).alias("part"))
        .distinct()
    )
    parts_df = parts_df.unionByName(sentinels_df, allowMissingColumns=True)
    return _map_sorted_groups(
        parts_df,
        ["conv_id", "part"],
        ["turn", "role", "text"],
        render_pages,
        _PAGE_SCHEMA,
    )


def summarize_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output, direct or persisted, into per-conversation counts and checksums.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. A malformed page fails the job.

    Pages are parsed map-side, so ``is_whole`` conversations shuffle digests instead of text. SHA-256
    digests cannot be merged, so the parsed pages of a longer conversation stream through a single task.
    """
    codec = TurnCodec(template)

    def parse_page(text: str, spans: list[dict]) -> tuple[int, str, str]:
        if (turns := codec.parse(text)) is None:
            raise ValueError(f"A page is not in the format of {template}.")
        loss_texts = (
            codec.unescape(text[span["start"] : span["start"] + span["length"]])
            for span in spans
        )
        return (
            len(turns),
            "".join(f"{role}\n{content}\n" for role, content in turns),
            "".join(loss_texts),
        )

    def parse_batch(texts: pa.Array, spans: pa.Array) -> dict:
        return dict(
            zip(
                ("n_turns", "turns", "trained"),
                zip(*map(parse_page, texts.to_pylist(), spans.to_pylist())),
            )
        )

    def summarize_pages(conv_id: int, pages: Iterator[dict]) -> Iterator[tuple]:
        hashers = {"turns": hashlib.sha256(), "trained": hashlib.sha256()}
        totals = dict.fromkeys(("n_turns", "loss_chars", "chars"), 0)
        for page in pages:
            for name, hasher in hashers.items():
                hasher.update(page[name].encode())
            for name in totals:
                totals[name] += page[name]
        turns_sha256, loss_sha256 = (
            page[name] if page["is_whole"] else hasher.hexdigest()
            for name, hasher in hashers.items()
        )
        yield conv_id, totals["n_turns"], turns_sha256, totals[
            "loss_chars"
        ], loss_sha256, totals["chars"]

    parsed_col = make_text_udf(
        parse_batch, "n_turns BIGINT, turns STRING, trained STRING"
    )("text", "loss_spans")
    length_cols = F.length("trained").alias("loss_chars"), F.length("text").alias(
        "chars"
    )
    payload_cols = (
        F.expr(f"if(is_whole, sha2({name}, 256), {name})").alias(name)
        for name in ("turns", "trained")
    )
    parsed_df = with_struct_fields(formatted_df, parsed_col).select(
        "conv_id", "part", "page", "is_whole", "n_turns", *length_cols, *payload_cols
    )
    return _map_sorted_groups(
        parsed_df, ["conv_id"], ["part", "page"], summarize_pages, _DIGEST_SCHEMA
    )
