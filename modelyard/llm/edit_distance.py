"""Bounded edit distance as a column expression, using the banded Myers bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.binding import bind

MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"the band must fit into one word, which allows 0 to {MAX_EDITS} edits"
        )

    def compute_distance(prefix_len: Column) -> Column:
        def compute_trimmed_distance(suffix_len: Column) -> Column:
            trimmed_texts = (
                F.substring(
                    text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                )
                for text in (left, right)
            )
            char_arrays = F.array(
                *(F.array_remove(F.split(trimmed, ""), "") for trimmed in trimmed_texts)
            )
            return bind(
                char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_edits)
            )

        return bind(
            _common_affix_length(F.right, left, right, min_len - prefix_len),
            compute_trimmed_distance,
        )

    # Trim the common prefix and suffix: they do not affect the distance and usually cover most of both strings.
    min_len = F.least(F.length(left), F.length(right))
    distance = bind(
        _common_affix_length(F.left, left, right, min_len), compute_distance
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance <= max_edits
    ).otherwise(False)


def _common_affix_length(
    get_affix: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    limit: Column,
) -> Column:
    """Find the length of the longest common prefix or suffix, up to ``limit``, by binary search."""

    def binary_search(max_len: Column) -> Column:
        def extend_match(matched_len: Column, exponent: Column) -> Column:
            candidate_len = F.least(
                matched_len + F.pow(2, exponent).cast("int"), max_len
            )
            return F.when(
                get_affix(left, candidate_len) == get_affix(right, candidate_len),
                candidate_len,
            ).otherwise(matched_len)

        return F.aggregate(
            F.sequence(F.log2(max_len + 1).cast("int"), F.lit(0), F.lit(-1)),
            F.lit(0),
            extend_match,
        )

    return bind(limit, binary_search)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most ``max_edits``, or some larger value otherwise.

    In column j of the dynamic programming matrix, bit b represents row j - max_edits + b. Following Hyyrö's notation,
    ``vp`` and ``vn`` mark cells that are one more or one less than the cell above, ``hp`` and ``hn`` are their
    horizontal counterparts, and ``d0`` marks zero diagonal deltas. ``cost`` tracks the diagonal ending in the last cell.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def make_state(vp: Column, vn: Column, cost: Column, col_index: Column) -> Column:
        bit_vectors = vp.cast("long").alias("up"), vn.cast("long").alias("down")
        return F.struct(*bit_vectors, cost.alias("cost"), col_index.alias("done"))

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def advance(state: Column, char: Column) -> Column:
        vp = state["up"]
        vn = state["down"]
        col_index = state["done"]
        band_chars = (
            F.get(row_chars, col_index + bit - max_edits)
            for bit in range(2 * max_edits + 1)
        )
        match_mask = sum(
            F.when(band_char == char, 2**bit).otherwise(0).cast("long")
            for bit, band_char in enumerate(band_chars)
        )

        def compute_d0(eq: Column) -> Column:
            return (
                (eq.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(eq)
                .bitwiseOR(vn)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = F.shiftright(d0, 1)
            cost = state["cost"] + 1 - F.getbit(d0, length_diff + max_edits)
            return make_state(
                hn.bitwiseOR(bitwise_nor(shifted_d0, hp)),
                shifted_d0.bitwiseAND(hp),
                cost,
                col_index + 1,
            )

        return F.when(state["cost"] > max_edits, state).otherwise(
            bind(bind(match_mask, compute_d0), compute_next_state)
        )

    top_padding_mask = 2**max_edits - 1
    initial_state = make_state(
        F.lit(band_mask - top_padding_mask),
        F.lit(top_padding_mask),
        F.abs(length_diff),
        F.lit(0),
    )
    return F.aggregate(col_chars, initial_state, advance)["cost"]
