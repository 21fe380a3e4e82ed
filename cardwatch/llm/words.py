"""Batch word tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardwatch.llm import ragged

# Byte translation tables, applied before splitting on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE_TABLE = IDENTITY_TABLE.lower()
LOWER_CASE_UNPUNCTUATED_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWER_CASE_TABLE
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored as a ragged array of indices into a shared vocabulary."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, offsets = ragged.to_ragged_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    parts = pc.ascii_split_whitespace(
        ragged.as_binary(translated, offsets).view(pa.large_string())
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.view(pa.large_binary()).filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        ragged.lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        encoded.dictionary,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, yield the n-gram hash ending at each token and a mask of n-grams within one text."""
    hashes, valid = tokens, np.ones(len(tokens), bool)
    yield hashes, valid
    for _ in range(order - 1):
        hashes = ragged.mix64(
            np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens
        )
        valid = np.roll(valid, 1)
        valid[offsets[offsets < len(tokens)]] = False
        yield hashes, valid
