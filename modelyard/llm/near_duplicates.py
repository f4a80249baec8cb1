"""Near-duplicate detection using MinHash LSH, odd sketches, and exact verification on the full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH band are compared by odd sketch only. Candidate pairs form connected components.
3. Text is fetched only for nodes in those components, once each, and pairs within a component are verified exactly.
"""

from __future__ import annotations

import itertools
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_start_mask,
)
from modelyard.llm.components import connected_components, label_components, with_roots
from modelyard.llm.frames import (
    DOCUMENT,
    NULL_ID,
    document_key,
    join_derived_columns,
    skew_join_aggregate,
    materialize,
    map_texts,
    unique_column_name,
)
from modelyard.llm.odd_sketches import Sketcher, hamming_distances
from modelyard.llm.texts import (
    NOT_SPACE,
    Words,
    dictionary_encode,
    flat_bytes,
    from_flat_bytes,
)
from modelyard.llm.tiles import link_within_groups

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, bands array<long>, sketch binary"
_BLOCK_BYTES = 2**19
_SHINGLES_PER_MEMBER = 512


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    sketcher: Sketcher = Sketcher(),
    block_members: int = 768,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than ``width`` words is one
    shingle; a null text or one without words has no shingles and matches nothing. Adds the columns ``n_shingles``,
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id).

    Each task holds two blocks of about ``block_members`` documents, or fewer if the documents are long.
    """
    assignments = _assign_components(docs, threshold, width, sketcher, block_members)

    def build_output_columns(derived: Column) -> dict[str, Column]:
        component = F.nullif(derived["component"], F.lit(NULL_ID))
        is_canonical = F.col("doc_id").eqNullSafe(component)
        return {
            "n_shingles": derived["n_shingles"],
            "component_id": component,
            "kept": is_canonical,
        }

    return join_derived_columns(docs, assignments, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    sketcher: Sketcher = Sketcher(),
    block_members: int = 768,
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicates` marks as ``kept``, with duplicate rows removed."""
    assignments = _assign_components(docs, threshold, width, sketcher, block_members)
    key_cols = [unique_column_name(docs, name) for name in DOCUMENT]
    row_number_col = unique_column_name(docs, "place")
    canonical_keys = (
        assignments.filter("doc = component").select(*DOCUMENT).toDF(*key_cols)
    )
    rows = docs.withColumns(dict(zip(key_cols, document_key(), strict=True))).join(
        canonical_keys, key_cols, "left_semi"
    )
    numbered = rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(*key_cols, row_number_col)


def _assign_components(
    docs: DataFrame,
    threshold: float,
    width: int,
    sketcher: Sketcher,
    block_members: int,
) -> DataFrame:
    """Return one row per document with its key, ``n_shingles`` and ``component``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    cutoff = sketcher.largest_distance(threshold)
    sketch_fn = partial(
        _compute_sketches, width=width, sketcher=sketcher, threshold=threshold
    )
    sketch_struct = map_texts(
        F.col("text"), sketch_fn, _SKETCH_SCHEMA, _BLOCK_BYTES, row_bytes=256
    )
    sketches = materialize(
        docs.select(*document_key(), sketch_struct.alias("found")).select(
            *DOCUMENT, "found.*"
        ),
        "sketches",
    )
    first_doc = F.min(F.struct(*DOCUMENT, "n_shingles", "bands", "sketch")).alias(
        "first"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(first_doc)
    )
    nodes = materialize(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
        ),
        "shingle-sets",
    )

    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    shared_bands = (
        node_bands.groupBy("group").count().filter("count > 1").select("group")
    )
    buckets = skew_join_aggregate(node_bands, shared_bands, "group").join(
        nodes.select("node", F.col("sketch").alias("item")), "node"
    )
    buckets = buckets.withColumn("load", F.lit(1 / block_members))
    candidate_components = connected_components(
        link_within_groups(
            buckets,
            lambda items, pair_mask: _filter_by_sketch_distance(
                items, pair_mask, cutoff
            ),
        )
    )

    def verify_candidates(
        items: pa.Array, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _verify_pairs(
            items.field("text"),
            *_filter_by_sketch_distance(items.field("sketch"), pair_mask, cutoff),
            width,
            threshold,
        )

    load = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_MEMBER, F.lit(1)) / block_members
    )
    candidate_texts = (
        with_roots(candidate_components)
        .join(nodes, "node")
        .join(docs.select(*document_key(), "text"), list(DOCUMENT))
    )
    members = candidate_texts.dropDuplicates(list(DOCUMENT)).select(
        F.col("root").alias("group"),
        "node",
        F.struct("sketch", "text").alias("item"),
        load.alias("load"),
    )
    edges = link_within_groups(materialize(members, "families"), verify_candidates)

    labelled_nodes = label_components(
        nodes.select("node", "fingerprint", F.col("doc").alias("first_id")), edges
    )
    labelled_docs = sketches.select(*DOCUMENT, "n_shingles", "fingerprint").join(
        labelled_nodes, "fingerprint", "left"
    )
    assignments = labelled_docs.select(
        *DOCUMENT, "n_shingles", F.coalesce("component", "doc").alias("component")
    )
    return assignments.dropDuplicates(list(DOCUMENT))


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``width`` nonzero word codes per shingle, zero-padded for short texts, and per-text offsets."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    starts = ranges(offsets[:-1] + width * np.arange(len(lengths)), counts)
    return np.lib.stride_tricks.sliding_window_view(padded, width)[
        starts
    ], lengths_to_offsets(counts)


def _compute_sketches(
    texts: pa.Array, width: int, sketcher: Sketcher, threshold: float
) -> dict:
    words = Words.split(texts, NOT_SPACE)
    shingles, offsets = _build_shingles(words.hashes(), words.offsets, width)
    hashes = mix64(
        shingles @ (mix64(np.arange(1, width + 1, dtype=np.uint64) * GOLDEN) | 1)
    )
    for start, end in itertools.pairwise(offsets):
        hashes[start:end].sort()
    distinct = np.flatnonzero(run_start_mask(hashes, offsets_to_row_indices(offsets)))
    hashes = hashes[distinct]
    offsets = np.searchsorted(distinct, offsets)
    signatures = sketcher.minhash(hashes, offsets)
    bands = sketcher.bands(signatures, threshold)
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": _row_bytes(
            np.column_stack(
                [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
            )
        ),
        "bands": pa.FixedSizeListArray.from_arrays(
            bands.ravel().view(np.int64), bands.shape[1]
        ),
        "sketch": _row_bytes(sketcher.fold(signatures)),
    }


def _row_bytes(matrix: np.ndarray) -> pa.Array:
    return from_flat_bytes(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _filter_by_sketch_distance(
    sketches: pa.Array, pair_mask: np.ndarray, cutoff: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose odd sketches have a Hamming distance of at most ``cutoff``."""
    sketch_words = flat_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    left, right = np.nonzero(
        (hamming_distances(sketch_words, rows, columns) <= cutoff)
        & pair_mask[rows][:, columns]
    )
    return rows[left], columns[right]


def _verify_pairs(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the Jaccard threshold. Shingles are compared exactly to rule out hash collisions."""
    if not len(left):
        return left, right
    words = Words.split(texts, NOT_SPACE)
    shingles, offsets = _build_shingles(
        dictionary_encode(words.strings())[0] + 1, words.offsets, width
    )
    packed_keys = np.sort(
        offsets_to_row_indices(offsets) << 32
        | dictionary_encode(_row_bytes(shingles))[0]
    )
    text_ids, shingle_ids = np.divmod(packed_keys[run_start_mask(packed_keys)], 1 << 32)
    sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1

    # Encode each text as a bitset over the shingles that occur in more than one text of the tile.
    text_ids = text_ids[is_shared[shingle_ids]]
    bits = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_ids * bitsets.shape[1] + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    batches = np.array_split(
        np.stack([left, right]), len(left) * bitsets.shape[1] // 2**16 + 1, axis=1
    )
    overlap = np.concatenate(
        [
            np.bitwise_count(bitsets[i] & bitsets[j]).sum(axis=1, dtype=int)
            for i, j in batches
        ]
    )

    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    is_similar = overlap * min_jaccard.denominator >= min_jaccard.numerator * (
        sizes[left] + sizes[right] - overlap
    )
    return left[is_similar], right[is_similar]
