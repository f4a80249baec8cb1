"""Detect benchmark contamination in training documents using one FM-index per corpus shard.

The search requires no shuffle. Each task splits its rows into shards, indexes the words of one shard at a time,
and queries that index for every benchmark n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from modelyard.llm.fm_index import PADDING, SEPARATOR, FmIndex
from modelyard.llm.frames import (
    DOCUMENT,
    document_key,
    join_derived_columns,
    materialize,
    map_texts,
    unique_column_name,
)
from modelyard.llm.spans import SPANS_TYPE, covered_length, remove_spans, merge_spans
from modelyard.llm.texts import ALPHANUMERIC, Words, dictionary_encode

_HITS = f"n_words long, words {SPANS_TYPE}, bytes {SPANS_TYPE}, items array<string>"
_BATCH_BYTES = 4 * 2**20


class _NgramIndex(NamedTuple):
    """An inverted index from distinct n-grams (rows of ``vocabulary`` indices) to the items containing them."""

    vocabulary: pa.Array
    phrases: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray
    item_ids: pa.Array


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**20,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Flag every word covered by an n-gram of ``window`` words that also occurs in a ``benchmark`` item.

    A word is a run of ASCII letters and digits or characters from other scripts; A to Z are lowercased. An item
    shorter than ``window`` is matched as a single n-gram, and an item with no words is ignored. Added columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts.
    - ``contaminated``: whether any word matched.
    - ``item_ids``: the distinct matched item IDs, as sorted strings. Items with a null ID match but are not listed.
    - ``spans``: the matched spans as UTF-8 byte offsets, each extending to the start of the next word.
    - ``clean_text``: the text with those spans removed.

    Null text has no words and stays null. The benchmark is broadcast in batches of about ``batch_bytes``.
    Each additional batch requires another scan of the documents; only its hits are materialized and joined back.
    """
    searches = (
        _search(docs, _build_ngram_index(items, window), shard_bytes)
        for items in _iter_benchmark_batches(benchmark, batch_bytes)
    )
    hits_col = unique_column_name(docs, "hits")
    docs_with_hits = docs.withColumn(hits_col, next(searches))
    hits = F.col(hits_col)
    if extra_hit_dfs := [
        _materialize_hits(docs, batch_hits) for batch_hits in searches
    ]:
        docs_with_hits = join_derived_columns(
            docs_with_hits,
            _aggregate_hits_by_document(extra_hit_dfs),
            lambda extra_hits: {hits_col: _merge_hits(hits, extra_hits)},
        )
    output_columns = {
        "n_words": hits["n_words"],
        "n_hit": covered_length(hits["words"]),
        "contaminated": F.size(hits["words"]) > 0,
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits["items"]))),
        "spans": hits["bytes"],
        "clean_text": F.when(
            F.col("text").isNotNull(),
            remove_spans(F.col("text"), hits["bytes"]).cast("string"),
        ),
    }
    return docs_with_hits.withColumns(output_columns).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_benchmark_passages` and return the rest unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_benchmark_passages(
        packed, benchmark, window, batch_bytes=batch_bytes
    )
    return annotated.filter(~F.col("contaminated")).select("row.*")


def _iter_benchmark_batches(
    benchmark: DataFrame, batch_bytes: int
) -> Iterator[pa.Table]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_batches = math.ceil(total_bytes / batch_bytes)
    for batch_index in range(num_batches):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches)) == batch_index
        ).toArrow()


def _build_ngram_index(items: pa.Table, window: int) -> _NgramIndex:
    words = Words.split(items["text"], ALPHANUMERIC)
    codes, vocabulary = dictionary_encode(words.strings())
    lengths = np.diff(words.offsets)
    ngram_counts = np.maximum(lengths - window + 1, lengths > 0)
    item_indices = offsets_to_row_indices(lengths_to_offsets(ngram_counts))
    positions = ranges(words.offsets[:-1], ngram_counts)[:, None] + np.arange(window)
    all_ngrams = np.where(
        positions < words.offsets[item_indices + 1, None],
        codes.take(positions, mode="clip"),
        PADDING,
    )
    ngrams, ngram_ids, posting_counts = np.unique(
        all_ngrams, axis=0, return_inverse=True, return_counts=True
    )
    item_ids = items["item_id"].combine_chunks()
    return _NgramIndex(
        vocabulary,
        ngrams,
        item_indices[np.argsort(ngram_ids)],
        lengths_to_offsets(posting_counts),
        item_ids,
    )


def _search(docs: DataFrame, ngram_index: _NgramIndex, shard_bytes: int) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(ngram_index))
    return map_texts(
        F.col("text"),
        lambda texts: _search_shard(texts, _NgramIndex(*broadcast_index.value)),
        _HITS,
        shard_bytes,
    )


def _search_shard(texts: pa.Array, ngram_index: _NgramIndex) -> dict:
    words = Words.split(texts, ALPHANUMERIC)
    codes, vocabulary = dictionary_encode(words.strings())
    fm_index = FmIndex(np.insert(codes + 1, words.offsets[1:], SEPARATOR))

    # Map words missing from the shard to the separator so that n-grams containing them never match.
    symbols = (
        pc.index_in(ngram_index.vocabulary, vocabulary)
        .fill_null(SEPARATOR - 1)
        .to_numpy()
        + 1
    )
    first_rows, match_counts = fm_index.search(
        np.append(symbols, np.int32(PADDING))[ngram_index.phrases]
    )
    ngram_ids = offsets_to_row_indices(lengths_to_offsets(match_counts))
    positions = fm_index.locate(ranges(first_rows, match_counts))

    text_starts = words.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_intervals(
        positions, positions + (ngram_index.phrases[ngram_ids] != PADDING).sum(axis=1)
    )
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends - text_indices]
    byte_bounds = words.starts[starts - text_indices], np.minimum(
        next_word_starts, words.origins[text_indices + 1] - 1
    )

    def build_spans(
        bounds: tuple[np.ndarray, np.ndarray], base_offsets: np.ndarray
    ) -> pa.Array:
        spans = pa.StructArray.from_arrays(
            [bound - base_offsets[text_indices] for bound in bounds], ["start", "end"]
        )
        return to_list_array(spans, text_indices, len(texts))

    return {
        "n_words": np.diff(words.offsets),
        "words": build_spans((starts, ends), text_starts),
        "bytes": build_spans(byte_bounds, words.origins),
        "items": _items_by_text(
            ngram_index,
            ngram_ids,
            np.searchsorted(text_starts, positions, "right") - 1,
            len(texts),
        ),
    }


def _items_by_text(
    ngram_index: _NgramIndex,
    ngram_ids: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
) -> pa.Array:
    text_indices, ngram_ids = np.divmod(
        np.unique(text_indices << 32 | ngram_ids), 1 << 32
    )
    posting_counts = np.diff(ngram_index.holder_offsets)[ngram_ids]
    item_indices = ngram_index.holders[
        ranges(ngram_index.holder_offsets[ngram_ids], posting_counts)
    ]
    text_indices, item_indices = np.divmod(
        np.unique(np.repeat(text_indices, posting_counts) << 32 | item_indices), 1 << 32
    )
    return to_list_array(
        ngram_index.item_ids.take(item_indices), text_indices, num_texts
    )


def _materialize_hits(docs: DataFrame, hits: Column) -> DataFrame:
    """Materialize the hits for one benchmark batch, keeping only documents with a match."""
    matched_docs = docs.select(*document_key(), hits.alias("hits")).filter(
        F.size("hits.words") > 0
    )
    return materialize(
        matched_docs.select(*DOCUMENT, "hits.*").dropDuplicates(list(DOCUMENT)),
        "benchmark-hits",
    )


def _aggregate_hits_by_document(hit_dfs: Sequence[DataFrame]) -> DataFrame:
    agg_exprs = (
        F.flatten(F.collect_list(col_name)).alias(col_name)
        for col_name in ("words", "bytes", "items")
    )
    return reduce(DataFrame.union, hit_dfs).groupBy(*DOCUMENT).agg(*agg_exprs)


def _merge_hits(hits: Column, extra_hits: Column) -> Column:
    merged = F.struct(
        hits["n_words"].alias("n_words"),
        *(
            merge_spans(F.concat(hits[unit], extra_hits[unit])).alias(unit)
            for unit in ("words", "bytes")
        ),
        F.array_union(hits["items"], extra_hits["items"]).alias("items"),
    )
    return F.when(extra_hits.isNull(), hits).otherwise(merged)
