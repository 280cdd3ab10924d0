"""Vectorized word tokenization of a block of texts, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from reelkin.llm.arrays import to_binary_array, flatten_strings, get_run_offsets

_SPACE_BYTE = 0x20


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and then maps separators to spaces."""
    return bytes(
        _SPACE_BYTE if byte in separators else byte
        for byte in bytes(range(256)).lower()
    )


# Tokenization modes: split on ASCII whitespace, or on every non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``ids`` into a ``vocabulary``, with per-text offsets (``bounds``)."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> TokenizedTexts:
    """Split UTF-8 texts into words, lowercasing ASCII letters."""
    data, bounds = flatten_strings(texts)
    normalized = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
    in_word = normalized != _SPACE_BYTE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    words = to_binary_array(
        normalized[in_word], get_run_offsets(is_word_start[in_word])
    ).dictionary_encode()
    word_bounds = np.searchsorted(np.flatnonzero(is_word_start), bounds)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), word_bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


def word_block(rows: pa.RecordBatch) -> dict:
    """Return a block's columns with ``text`` replaced by word ``ids``, ``hashes`` and ``bounds``."""
    tokens = split_words(rows["text"])
    other_columns = {name: rows[name] for name in rows.schema.names if name != "text"}
    hashes = hash_strings(tokens.vocabulary)
    return other_columns | {
        "ids": tokens.ids,
        "hashes": hashes,
        "bounds": tokens.bounds,
    }
