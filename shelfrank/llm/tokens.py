"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfrank.llm.words import (
    byte_mask,
    hash_byte_ranges,
    concat_ranges,
    iter_text_chunks,
)
from shelfrank.operators.arrays import as_numpy, chunk_slices

# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
CHUNK_BYTES = 1 << 20

# Tokenizer output takes about a kilobyte per word, so limit the batch size to bound memory use.
WORDS_PER_CALL = 1_000

# The tokenizer's per-text overhead is as high as the cost of encoding a word, so join plain words into lines.
WORDS_PER_LINE = 64
_PLAIN_WORD = r"^[ \n]\pL+$"

# The symbols for space and line feed in byte-level vocabularies.
_SPACE_SYMBOLS = "Ġ", "Ċ"

# Trailing punctuation is split off so that a word is not cached separately for each punctuation mark.
_PUNCTUATION = ".,;:!?"

# A worker clears its cache when it exceeds this many words or token ids.
MEMO_WORDS = 1_400_000
MAX_CACHED_IDS = 8_000_000

# The cache is sorted by a 64-bit word hash. Entries hold a second hash to detect collisions, and the range of the word's ids.
_CACHE_ENTRY_DTYPE = np.dtype([("check", "u8"), ("first", "u4"), ("count", "u4")])

# The second-to-last UTF-8 byte of every non-ASCII Unicode space is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Word-by-word encoding is enabled only if it matches whole-text encoding on this sample.
_PROBE_TEXT = "One of the  two,\nit's in the 12 345\n\n  ΣΑΣ \N{COMBINING TILDE}e\N{EM SPACE}  中文 <|endoftext|> ? \t end \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_word_starts(data: bytes) -> np.ndarray:
    """Find boundaries that no token spans: spaces and line feeds after non-whitespace, and punctuation after a letter."""
    byte_values = np.frombuffer(data, np.uint8)
    space_offsets = (
        np.flatnonzero(byte_mask(data, b" \n")[1:] & (byte_values[:-1] > ord(" "))) + 1
    )
    space_offsets = space_offsets[
        (byte_values[space_offsets - 1] < 0x80)
        | ~np.isin(byte_values[space_offsets - 2], _WIDE_SPACE_BYTES)
    ]
    is_punctuation = (
        byte_mask(data, _PUNCTUATION.encode())[1:]
        & byte_mask(data, string.ascii_letters.encode())[:-1]
    )
    return np.append(space_offsets, np.flatnonzero(is_punctuation) + 1)


def _build_token_mask(
    vocabulary: Mapping[str, int], holds: Callable[[str], bool]
) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that satisfy the predicate ``holds``."""
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[[token_id for token, token_id in vocabulary.items() if holds(token)]] = True
    return mask


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode``, caching the result for each distinct word."""

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._opens_word = _build_token_mask(
            vocabulary, lambda token: token.startswith(_SPACE_SYMBOLS)
        )
        self._ends_word = _build_token_mask(
            vocabulary, lambda token: bool(suffix) and token.endswith(suffix)
        )
        self._by_word = not re.search(f"[A-Za-z][{_PUNCTUATION}]", " ".join(vocabulary))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word &= self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() == [
            *expected_ids,
            0,
        ]

    def _forget(self) -> None:
        self._keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, _CACHE_ENTRY_DTYPE)
        self._ids = array("i")

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated ids and per-text token counts."""
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_in_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words joined into lines, falling back to ``_encode_each`` if word boundaries are ambiguous."""
        ids, _ = self._encode_each(
            [
                "".join(words[line])
                for line in chunk_slices(len(words), 1, WORDS_PER_LINE)
            ]
        )
        boundaries = (
            np.flatnonzero(self._ends_word[ids[:-1]] | self._opens_word[ids[1:]]) + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._encode_each(words)
        return ids, np.diff(boundaries, prepend=0, append=len(ids))

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words, append their ids to the cache, and return each word's offset and token count."""
        id_offsets, counts = np.empty((2, len(words)), np.int64)
        is_plain = (
            as_numpy(
                pc.match_substring_regex(words.view(pa.large_string()), _PLAIN_WORD)
            )
            & self._by_word
        )
        for mask, encode in (
            (is_plain, self._encode_in_lines),
            (~is_plain, self._encode_each),
        ):
            indices = np.flatnonzero(mask)
            for batch_slice in chunk_slices(len(indices), 1, WORDS_PER_CALL):
                batch_indices = indices[batch_slice]
                ids, counts[batch_indices] = encode(
                    [
                        word.decode("utf-8", "replace")
                        for word in as_numpy(words.take(batch_indices))
                    ]
                )
                id_offsets[batch_indices] = (
                    len(self._ids)
                    + np.cumsum(counts[batch_indices])
                    - counts[batch_indices]
                )
                self._ids.frombytes(ids.tobytes())
        return id_offsets, counts

    def _look_up(
        self, words: pa.Array, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return cache entries for the distinct ``words`` at the given ranges of ``data``, encoding any cache misses."""
        if len(self._keys) > MEMO_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        keys, checksums = (
            hash_byte_ranges(data, starts, ends, seed) for seed in (0, 1)
        )
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self._keys, keys[order])
        entries = self._entries.take(positions)

        misses = order[
            ((self._keys[positions] != keys) | (entries["check"] != checksums))[order]
        ]
        entries["check"][misses] = checksums[misses]
        entries["first"][misses], entries["count"][misses] = self._learn(
            words.take(misses)
        )
        self._keys = np.insert(self._keys, positions[misses], keys[misses])
        self._entries = np.insert(
            self._entries.view("V16"), positions[misses], entries.view("V16")[misses]
        ).view(_CACHE_ENTRY_DTYPE)
        return entries

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the per-text token counts."""
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"".join([*text_bytes, bytes(8)])
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(data), bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        word_codes = as_numpy(words.dictionary_encode().indices).astype(np.int64)
        unique_indices = np.empty(word_codes.max(initial=-1) + 1, np.int64)
        unique_indices[word_codes] = np.arange(len(word_codes))

        entries = self._look_up(
            words.take(unique_indices),
            data,
            boundaries[unique_indices],
            boundaries[unique_indices + 1],
        )
        id_offsets, counts = (
            entries[field].astype(np.int64)[word_codes] for field in ("first", "count")
        )
        token_bounds = np.append(0, np.cumsum(counts))[
            np.searchsorted(boundaries, text_offsets)
        ]
        ids = np.frombuffer(self._ids, np.int32)[concat_ranges(id_offsets, counts)]
        return np.insert(ids, token_bounds[1:], eos_id), np.diff(token_bounds) + 1


def encode_texts(
    df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    build_columns: Callable[[np.ndarray, np.ndarray], Mapping],
    fields: str,
) -> DataFrame:
    """Replace ``text`` with the ``fields`` that ``build_columns`` derives from ``CachingEncoder.encode``, preserving row order.

    Workers emit token ids one chunk at a time. Only the driver needs the vocabulary file at ``tokenizer_path``.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so the encoder's cache is reused too.
        worker_state = broadcast_state.value
        for batch in batches:
            if "encoder" not in worker_state:
                worker_state["encoder"] = CachingEncoder(worker_state["definition"])
            for texts, passthrough in iter_text_chunks(
                batch["text"], batch.drop_columns("text"), size=CHUNK_BYTES
            ):
                token_cols = build_columns(
                    *worker_state["encoder"].encode(texts, eos_id)
                )
                yield pa.record_batch(
                    {
                        **dict(zip(passthrough.column_names, passthrough.columns)),
                        **token_cols,
                    }
                ).cast(arrow_schema)

    return df.mapInArrow(encode_batches, schema)
