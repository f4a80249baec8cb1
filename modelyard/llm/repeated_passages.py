"""Substring deduplication: remove long substrings that occur earlier in the corpus, using run-length indexes.

The corpus is too large to index in one task, so it is split into pieces, and pieces that could share a window go to
the same shard. Only hashes are shuffled at first: duplicate pieces are reduced to the earliest, and pieces with a
unique anchor are skipped as they cannot match. The remaining bytes, which are highly repetitive, are fetched and indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.binding import bind
from modelyard.llm.arrays import merge_intervals, run_start_mask, find_component_roots
from modelyard.llm.frames import (
    DOCUMENT,
    document_key,
    join_derived_columns,
    materialize,
)
from modelyard.llm.pieces import MIN_WINDOW, split_into_pieces
from modelyard.llm.run_length_index import RunLengthIndex
from modelyard.llm.spans import (
    covered_length,
    remove_spans,
    merge_spans,
    empty_spans,
    span,
)
from modelyard.llm.texts import flat_bytes

_RUN_SCHEMA = "doc long, variant long, start long, windows long"
_PIECE_BATCH_SIZE = 2**18
_SAMPLE_EVERY, _MOST_CROWDED = 16, 2**22


def find_repeated_passages(
    docs: DataFrame, window: int = 100, shard_pieces: int = 4096
) -> DataFrame:
    """Mark each UTF-8 byte in a ``window``-byte substring that also starts earlier, in this or an earlier document.

    Matches may overlap but never cross documents, and are computed on the original input. Adds the columns ``spans``
    (the maximal marked runs), ``n_bytes``, ``n_removed`` and ``kept_bytes`` (the remaining bytes, which may split a
    character). Null text is treated as empty. Each index covers about ``shard_pieces`` pieces, which affects
    performance but not the result.
    """
    if not MIN_WINDOW <= window <= 2**16:
        raise ValueError(f"a window has {MIN_WINDOW} to {2**16} bytes")
    keyed_docs = docs.select(*document_key(), "text")
    pieces = _extract_pieces(
        keyed_docs, window, _find_hot_anchors(keyed_docs, window, 2 * shard_pieces)
    )
    flagged = materialize(_find_duplicates_and_candidates(pieces), "pieces")
    duplicates = flagged.filter("is_copy")
    candidates = flagged.filter("NOT is_copy")

    shard_id = F.pmod(
        F.xxhash64("anchor"),
        F.lit(math.ceil(max(candidates.count(), 1) / shard_pieces)),
    )
    matched = (
        _fetch_piece_bytes(candidates, keyed_docs, window)
        .groupBy(shard_id)
        .applyInArrow(lambda shard: _find_matching_runs(shard, window), _RUN_SCHEMA)
    )
    runs_by_doc = (
        duplicates.select(matched.columns)
        .union(matched)
        .repartition(*DOCUMENT)
        .groupBy(*DOCUMENT)
    )
    byte_span = span(
        F.col("start").cast("int"),
        (F.col("start") + F.col("windows") + window - 1).cast("int"),
    )
    doc_spans = materialize(
        runs_by_doc.agg(merge_spans(F.collect_list(byte_span)).alias("spans")),
        "repeated-spans",
    )

    def build_output_columns(derived: Column) -> dict[str, Column]:
        spans = F.coalesce(derived["spans"], empty_spans())
        text = F.coalesce("text", F.lit(""))
        sizes = {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_removed": covered_length(spans),
        }
        return {"spans": spans, **sizes, "kept_bytes": remove_spans(text, spans)}

    return join_derived_columns(docs, doc_spans, build_output_columns)


def _find_hot_anchors(
    keyed_docs: DataFrame, window: int, max_pieces: int
) -> np.ndarray:
    """Return anchors estimated to have over ``max_pieces`` distinct pieces, such as a common line in many contexts."""
    sample = keyed_docs.filter(F.pmod("variant", F.lit(_SAMPLE_EVERY)) == 0)
    piece_counts = (
        _extract_pieces(sample, window, np.zeros(0, np.int64))
        .groupBy("anchor")
        .agg(F.count_distinct("content").alias("n"))
    )
    hot_anchors = (
        piece_counts.filter(F.col("n") * _SAMPLE_EVERY > max_pieces)
        .orderBy(F.desc("n"))
        .limit(_MOST_CROWDED)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _extract_pieces(
    keyed_docs: DataFrame, window: int, hot_anchors: np.ndarray
) -> DataFrame:
    """Return runs of windows with ``anchor`` and ``content``. ``content`` is null for duplicates found within a task."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(
                batch, [(name, "ascending") for name in DOCUMENT]
            ).to_numpy()
            docs = batch.take(
                order[
                    run_start_mask(
                        *(batch[name].to_numpy()[order] for name in DOCUMENT)
                    )
                ]
            )
            data, offsets = flat_bytes(docs["text"])
            buffer, count = [], 0
            for pieces in split_into_pieces(data, offsets, window, hot_anchors):
                buffer.append(pieces)
                if (count := count + pieces.shape[1]) >= _PIECE_BATCH_SIZE:
                    yield _mark_local_duplicates(docs, offsets, np.hstack(buffer))
                    buffer, count = [], 0
            if count:
                yield _mark_local_duplicates(docs, offsets, np.hstack(buffer))

    return keyed_docs.mapInArrow(
        split_batches, f"{_RUN_SCHEMA}, anchor long, content long"
    )


def _mark_local_duplicates(
    docs: pa.RecordBatch, offsets: np.ndarray, pieces: np.ndarray
) -> pa.RecordBatch:
    starts, counts, anchors, content_hashes = pieces
    order = np.argsort(content_hashes, kind="stable")
    is_first = np.empty(len(starts), bool)
    is_first[order] = run_start_mask(content_hashes[order], anchors[order])
    dup_starts, dup_ends = merge_intervals(
        starts[~is_first], (starts + counts)[~is_first]
    )
    duplicates = np.stack(
        [
            dup_starts,
            dup_ends - dup_starts,
            dup_starts + docs["variant"][0].as_py(),
            dup_starts,
        ]
    )

    starts, counts, anchors, content_hashes = np.hstack(
        [pieces[:, is_first], duplicates]
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    content = pa.array(content_hashes, mask=np.arange(len(starts)) >= is_first.sum())
    columns = {
        "start": starts - offsets[doc_indices],
        "windows": counts,
        "anchor": anchors,
        "content": content,
    }
    return pa.record_batch(
        {name: docs[name].take(doc_indices) for name in DOCUMENT} | columns
    )


def _find_duplicates_and_candidates(pieces: DataFrame) -> DataFrame:
    """Return the later duplicates of each piece, plus its first occurrence if a different piece shares its anchor."""
    key_cols = ["content", *DOCUMENT, "start"]
    anchor_window = Window.partitionBy("anchor").orderBy(*key_cols)
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_content, *same_position = (
        F.lag(name).over(anchor_window).eqNullSafe(F.col(name)) for name in key_cols
    )
    flagged = pieces.withColumns(
        {
            "is_copy": F.col("content").isNull() | same_content,
            "is_same_row": same_content
            & same_position[0]
            & same_position[1]
            & same_position[2],
            "has_rival": F.min("content").over(unbounded_window)
            < F.max("content").over(unbounded_window),
        }
    )
    return flagged.filter("(is_copy OR has_rival) AND NOT is_same_row").select(
        *DOCUMENT,
        "start",
        "windows",
        "is_copy",
        F.when(~F.col("is_copy"), F.col("anchor")).alias("anchor"),
    )


def _fetch_piece_bytes(
    pieces: DataFrame, keyed_docs: DataFrame, window: int
) -> DataFrame:
    def slice_pieces(data: Column) -> Column:
        def add_bytes(piece: Column) -> Column:
            return piece.withField(
                "bytes",
                F.substring(data, piece["start"] + 1, piece["windows"] + window - 1),
            )

        return F.transform("wanted", add_bytes)

    piece_list = F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted")
    pieces_by_doc = pieces.repartition(*DOCUMENT).groupBy(*DOCUMENT).agg(piece_list)
    pieces_with_bytes = bind(F.col("text").cast("binary"), slice_pieces).alias("own")
    fetched = pieces_by_doc.join(keyed_docs, list(DOCUMENT)).select(
        *DOCUMENT, pieces_with_bytes
    )
    return fetched.dropDuplicates(list(DOCUMENT)).select(*DOCUMENT, F.inline("own"))


def _find_matching_runs(pieces: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in one shard that match an earlier window."""
    pieces = pieces.sort_by([(name, "ascending") for name in DOCUMENT])
    index = RunLengthIndex(*flat_bytes(pieces["bytes"]))
    lengths, sources = index.matching_statistics()

    # Matches of at least ``window`` bytes connect all identical windows. Keep each component's earliest in the corpus.
    match_starts = np.flatnonzero(lengths >= window)
    positions, edges = np.unique(
        np.stack([match_starts, sources[match_starts]]), return_inverse=True
    )
    roots = find_component_roots(len(positions), *edges)
    is_new_doc = run_start_mask(*(pieces[name].to_numpy() for name in DOCUMENT))
    piece_indices = np.searchsorted(index.origins, positions, "right") - 1
    piece_corpus_starts = np.cumsum(is_new_doc) << 32 | pieces["start"].to_numpy()
    corpus_positions = (
        piece_corpus_starts[piece_indices] + positions - index.origins[piece_indices]
    )
    earliest = corpus_positions.copy()
    np.minimum.at(earliest, roots, corpus_positions)
    dup_positions = corpus_positions[corpus_positions > earliest[roots]]

    starts, stops = merge_intervals(dup_positions, dup_positions + 1)
    doc_keys = pieces.select(DOCUMENT).filter(is_new_doc).take((starts >> 32) - 1)
    return doc_keys.append_column("start", [starts & 0xFFFFFFFF]).append_column(
        "windows", [stops - starts]
    )
