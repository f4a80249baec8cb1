r"""Split texts into the pre-tokens that byte-level BPE encodes separately, which are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Match boundaries depend only on neighbouring characters, so splitting is vectorised over whole blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.arrays import lengths_to_offsets
from modelyard.llm.texts import code_points, flat_bytes, from_flat_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_PLANE = 2**16
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies every code point as a letter, number, whitespace or other."""
    planes = (
        np.arange(start, start + _PLANE, dtype="<u4")
        for start in range(0, sys.maxunicode, _PLANE)
    )
    kinds = np.concatenate([_classify_code_points(codepoints) for codepoints in planes])
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    kinds[0x1C:0x20] = _OTHER
    return kinds


def _classify_code_points(codepoints: np.ndarray) -> np.ndarray:
    utf8_bytes = codepoints.tobytes().decode("utf-32-le", "replace").encode()
    offsets = lengths_to_offsets(
        1 + np.searchsorted([0x80, 0x800, 0x10000], codepoints, "right")
    )
    characters = from_flat_bytes(np.frombuffer(utf8_bytes, np.uint8), offsets).view(
        pa.large_string()
    )
    kinds = np.full(len(codepoints), _OTHER, np.uint8)
    for kind, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        kinds[predicate(characters).to_numpy(zero_copy_only=False)] = kind
    return kinds


def split_pretokens(
    texts: pa.Array, kind_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of well-formed UTF-8 texts as bytes, and each text's offset into that array."""
    codepoints, offsets = code_points(texts)
    codepoints = np.concatenate([codepoints, np.zeros(3, codepoints.dtype)])
    kinds = kind_lookup.take(codepoints)
    is_text_boundary = np.zeros(len(codepoints), bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary | (kinds != np.roll(kinds, 1))

    # Split off the last character of a whitespace run, and attach it to the next pre-token if it is a plain space.
    last_spaces = np.flatnonzero(
        (kinds[:-1] == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_spaces], is_start[last_spaces + 1] = True, codepoints[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (codepoints[matches + step] == ord(letter))
                & ~is_text_boundary[matches + step]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = flat_bytes(texts)[0]
    char_offsets = np.flatnonzero(is_start)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    next_boundary = np.searchsorted(
        char_offsets, continuations - np.arange(len(continuations))
    )
    byte_offsets = char_offsets + np.cumsum(
        np.bincount(next_boundary, minlength=len(char_offsets))
    )
    return from_flat_bytes(data, byte_offsets), np.searchsorted(char_offsets, offsets)
