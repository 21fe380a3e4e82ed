"""Token counts for a byte-level BPE vocabulary, by rank-synchronous merging of arrays.

The distinct pre-tokens of a piece of text are held in one ragged array. In every step, each of them applies its own
lowest-ranked merge, all at once, and those with no merge left drop out. No token is ever built as an object.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged
from cardwatch.llm.documents import text_or_empty

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE merge table: `pairs` holds token id pairs in rank order, and `merged` holds the resulting token ids.

    `joinable[a, b]` is true if any merge joins a token ending with byte `a` to a token starting with
    byte `b`.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray
    special_tokens: tuple[bytes, ...]
    character_kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairEncoding:
        """Load a JSON file in the `tokenizers` library's format. The file is only needed on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_tokens = (token["content"].encode() for token in config["added_tokens"])
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_level_alphabet())
        }
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            np.array([vocab[character] for character in char_to_byte], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            joinable,
            tuple(sorted(added_tokens, key=len, reverse=True)),
            _code_point_categories(),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each UTF-8 text. A special token counts as one and splits the surrounding text."""
        special_pattern = re.compile(
            b"|".join(map(re.escape, self.special_tokens)) or b"(?!)"
        )
        parts = pa.array(
            [special_pattern.split(text) for text in texts.to_pylist()],
            pa.list_(pa.large_binary()),
        )
        pretokens, offsets = self._pretokenize(parts.values)
        encoded = pretokens.dictionary_encode()
        cum_counts = ragged.lengths_to_offsets(
            self._surviving_symbols(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        part_offsets = parts.offsets.to_numpy()
        return pa.array(
            np.diff(cum_counts[offsets[part_offsets]]) + np.diff(part_offsets) - 1
        )

    def _pretokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into runs of letters, numbers, other characters or whitespace, with an optional leading space."""
        code_points, offsets = ragged.to_code_points(texts)
        categories = self.character_kinds[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        is_last_space = (
            (categories == _SPACE)
            & (np.roll(categories, -1) != _SPACE)
            & ~is_text_boundary[1:]
        )
        split_mask = is_text_boundary.copy()
        split_mask[:-1] |= ragged.is_run_start(categories) | is_last_space
        split_mask[1:] &= ~(is_last_space & (code_points == ord(" ")))

        apostrophes = np.flatnonzero(split_mask[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for distance, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + distance]]
                positions = positions[code_points[positions + distance] == ord(letter)]
            split_mask[positions + 1], split_mask[positions + 1 + len(suffix)] = (
                False,
                True,
            )

        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        character_starts = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        # Also split where no merge can cross. Counts are unchanged, and very long words need far fewer iterations.
        byte_split_mask = np.append(~self.joinable[np.roll(data, 1), data], True)
        byte_split_mask[character_starts[split_mask]] = True
        positions = np.flatnonzero(byte_split_mask)
        return ragged.as_binary(data, positions), np.searchsorted(
            positions, character_starts[offsets]
        )

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair at each position. Unknown pairs get -1, which wraps to `_NO_MERGE`."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        return self.pairs.get_indexer(pairs).astype(np.uint32)

    def _surviving_symbols(self, pretokens: pa.Array) -> np.ndarray:
        data, offsets = ragged.to_ragged_bytes(pretokens)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        active = np.arange(len(pretokens))
        while len(active):
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths[active])
            keep_mask = target_ranks != _NO_MERGE
            positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[positions] = self.merged[ranks[positions]]
            keep_mask[positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True

            lengths[active] -= np.add.reduceat(is_merged, offsets[:-1])
            active = active[min_ranks != _NO_MERGE]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            offsets = ragged.lengths_to_offsets(lengths[active])
            positions = np.flatnonzero(is_merged[keep_idx])
            stale_positions = np.concatenate([positions - 1, positions])
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        return lengths


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position, from the left, in runs of a repeated symbol, where the pairs overlap."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, affixes or dropout is supported"
        )


def _byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: visible Latin-1 as is, and the rest in order from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _code_point_categories() -> np.ndarray:
    """Return the category of every code point using Arrow's Unicode tables, which are more recent than Python's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", errors="replace")
    )
    chars = pa.array(list(all_chars))
    checks = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    categories = np.select(
        [fn(chars).to_numpy(zero_copy_only=False) for fn in checks.values()],
        list(checks),
        _OTHER,
    )
    # Unlike Arrow, Unicode does not count the four information separators as whitespace.
    categories[0x1C:0x20] = _OTHER
    return categories.astype(np.uint8)


def count_tokens(docs: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, excluding BOS and EOS tokens. Requires no shuffle.

    Null and empty texts have zero tokens. Each row is counted independently, regardless of its id.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return docs.select(
        "doc_id", n_bytes, ragged.map_texts(encoding.count, "bigint").alias("n_tokens")
    )
