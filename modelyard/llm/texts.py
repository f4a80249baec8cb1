"""Vectorized byte, character and word operations on text batches in a task, without a Python object per word."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.arrays import hash_ranges, lengths_to_offsets, run_start_mask


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


def blocks(
    texts: pa.Array, target_bytes: int, row_overhead: int = 16
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes``, counting ``row_overhead`` per row. Texts are never split."""
    texts = as_binary(texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + row_overhead)
    for start, end in itertools.pairwise(
        [*np.flatnonzero(run_start_mask(ends // target_bytes)), len(texts)]
    ):
        yield texts[start:end]


def as_binary(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Cast texts to a single binary array, replacing nulls with empty values."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return pc.fill_null(texts, b"") if texts.null_count else texts


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    texts = as_binary(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def wrap_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix_scalar, as_binary(texts), suffix_scalar, separator
    )


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8 texts using Unicode case mapping."""
    return pc.utf8_lower(as_binary(texts).view(pa.large_string()))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of valid UTF-8 texts and the offset of each text."""
    characters = np.frombuffer(
        flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return characters, lengths_to_offsets(
        pc.utf8_length(as_binary(texts).view(pa.large_string())).to_numpy()
    )


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class Words:
    """Word i is ``data[starts[i]:ends[i]]``. Text j starts at word ``offsets[j]`` and at byte ``origins[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Lowercase ASCII letters and tokenize into runs of ``word_bytes``. In ``data``, a space follows each text."""
        data, byte_offsets = flat_bytes(wrap_texts(texts, b"", b" "))
        lowered = data.tobytes().lower()
        is_word_byte = np.frombuffer(b"\0" + lowered.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.frombuffer(lowered, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
            byte_offsets,
        )

    def strings(self) -> pa.Array:
        """Return all words in order as a binary array."""
        boundaries = np.full(2 * len(self.starts) + 1, len(self.data))
        boundaries[0:-1:2], boundaries[1::2] = self.starts, self.ends
        return from_flat_bytes(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)
