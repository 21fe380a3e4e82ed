"""Utilities for ragged NumPy arrays and their conversion to and from Arrow columns in Spark.

A ragged array is a flat array of values and an array of offsets: sequence `i` is `values[offsets[i]:offsets[i + 1]]`.
Tasks process batches of a few megabytes, so memory usage depends on the longest text rather than the partition size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.llm.documents import text_or_empty

BATCH_BYTES = 2 << 20


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` as an Arrow UDF to the UTF-8 bytes of the `text` column, in batches of whole texts."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices(texts)]
        )

    return apply_in_batches(text_or_empty().cast("binary"))


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each smaller than `batch_bytes` plus the size of one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return itertools.starmap(
        slice, itertools.pairwise(run_offsets(starts // batch_bytes).tolist())
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an adjacent value."""
    run_start_mask = is_run_start(values)
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(
    texts: pa.Array, min_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts to ragged code points, padded to `min_length` with line feeds. Invalid bytes are replaced."""
    decoded = [
        text.decode(errors="replace").ljust(min_length, "\n")
        for text in texts.to_pylist()
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, decoded)))


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(
    values: np.ndarray | pa.Array, sequence_ids: np.ndarray, num_sequences: int
) -> pa.Array:
    """Build an Arrow list array with one list per sequence. `values` must be sorted by `sequence_ids`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(sequence_ids, np.arange(num_sequences + 1)).astype(np.int32),
        values,
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(slots: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal `slots` into one row of binary columns, which shuffles far more cheaply than many rows."""
    offsets = run_offsets(slots)
    packed = {
        name: as_binary(values, offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"slot": slots[offsets[:-1]].astype(np.int64), **packed})


def unpack(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat array of `dtype`."""
    return to_ragged_bytes(column)[0].view(dtype)
