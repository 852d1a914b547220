"""Pack documents into fixed-capacity training sequences without splitting those that fit."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import tokens
from shelfrank.llm.columns import unique_column_name
from shelfrank.llm.groups import hash_segment, with_exclusive_prefix_sum
from shelfrank.llm.packing_plan import PackingPattern, plan_sequences
from shelfrank.llm.words import concat_ranges
from shelfrank.operators.arrays import as_binary_array, as_lists
from shelfrank.scratch import materialize
from shelfrank.session import create_small_dataframe

MAX_SEQUENCE_LENGTH = 2_048

_PIECES_SCHEMA = (
    "pieces ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids: BINARY>>"
)
_PLACEMENT_SCHEMA = "length BIGINT, first_turn BIGINT, last_turn BIGINT, first_sequence BIGINT, first_offset BIGINT, each BIGINT"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split those over ``capacity`` into full pieces and a remainder.

    Returns only ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, and its ``ids``
    as little-endian 32-bit integers. A null or empty text yields one piece containing just the end id.
    Every row yields its own pieces, even if its id is duplicated or null.
    """

    def split_into_pieces(token_ids: np.ndarray, token_counts: np.ndarray) -> dict:
        n_pieces = -(-token_counts // capacity)
        piece_indices = concat_ranges(np.zeros_like(token_counts), n_pieces)
        lengths = np.minimum(
            np.repeat(token_counts, n_pieces) - piece_indices * capacity, capacity
        )
        fields = [
            piece_indices,
            piece_indices * capacity,
            lengths,
            as_binary_array(token_ids.astype("<u4"), lengths),
        ]
        return {
            "pieces": as_lists(
                pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]),
                n_pieces,
            )
        }

    encoded = tokens.encode_texts(
        docs.select("doc_id", "text"),
        tokenizer_path,
        end_id,
        split_into_pieces,
        _PIECES_SCHEMA,
    )
    return encoded.select("doc_id", F.inline("pieces"))


def _compute_placements(patterns: list[PackingPattern]) -> list[tuple[int, ...]]:
    """Map rank ranges of equal-length pieces to sequences and adjacent offsets, as ``_PLACEMENT_SCHEMA`` rows."""
    placements = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(sorted(pattern.lengths, reverse=True)):
            per_sequence = len(list(group))
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * pattern.copies - 1,
                    next_sequence_id,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += per_sequence * pattern.copies
            offset += per_sequence * length
        next_sequence_id += pattern.copies
    return placements


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    The whole table is packed with one plan, built from its length histogram. Pieces of each length are
    then ranked in hash order, across many segments in parallel. Rows with the same id, piece and length
    get distinct positions, in no particular order. Raises ``ValueError`` if a length is null or out of
    range.
    """
    pieces = materialize(pieces)
    # Clamp invalid lengths so that the histogram size stays bounded by the capacity.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    patterns = plan_sequences(
        dict(pieces.groupBy(clamped_length).count().collect()), capacity
    )

    rank_col = unique_column_name(pieces, "turn")
    placement_col = unique_column_name(pieces, "seat")
    placements = create_small_dataframe(
        pieces.sparkSession, _compute_placements(patterns), _PLACEMENT_SCHEMA
    ).select(F.struct("*").alias(placement_col))
    key_cols = "doc_id", "piece"
    ranked = with_exclusive_prefix_sum(
        pieces,
        rank_col,
        F.lit(1),
        ["length"],
        hash_segment(pieces, *key_cols),
        [F.xxhash64(*key_cols), *key_cols],
    )

    placement = F.col(placement_col)
    join_condition = (F.col("length") == placement["length"]) & F.col(rank_col).between(
        placement["first_turn"], placement["last_turn"]
    )
    relative_rank = F.col(rank_col) - placement["first_turn"]
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + F.floor(relative_rank / placement["each"]),
        "offset": placement["first_offset"]
        + relative_rank % placement["each"] * placement["length"],
    }
    return (
        ranked.join(F.broadcast(placements), join_condition)
        .withColumns(output_columns)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
