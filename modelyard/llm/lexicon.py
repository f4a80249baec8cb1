"""Exact word counts over a corpus, and a bounded broadcast lookup table of its frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.arrays import hash_ranges
from modelyard.llm.texts import as_binary, blocks, dictionary_encode, flat_bytes
from modelyard.operators.bounded import collect_bounded

MAX_WORD_BYTES = 64
_BLOCK_BYTES = 2**20


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return ``(word, uses)`` counts, applying ``tokenize`` to blocks of the ``text`` column."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_counts = pa.concat_arrays(
                [
                    pc.value_counts(tokenize(block))
                    for block in blocks(batch["text"], _BLOCK_BYTES)
                ]
            )
            codes, words = dictionary_encode(block_counts.field("values"))
            counts = np.bincount(codes, block_counts.field("counts").to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch({"word": words.cast(pa.binary()), "uses": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word binary, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return all eligible words that meet a frequency threshold, chosen to select at most ``limit`` words.

    A word is eligible if it occurs more than once and is at most ``MAX_WORD_BYTES`` bytes long.
    """
    eligible = counts.where((F.col("uses") > 1) & (F.length("word") <= MAX_WORD_BYTES))
    # Log-scale buckets (16 per doubling) keep the histogram small regardless of the counts.
    histogram = eligible.groupBy(F.floor(16 * F.log2("uses"))).agg(
        F.min("uses").alias("least"), F.count("*").alias("n")
    )
    num_words, min_count = 0, None
    for bucket in sorted(
        collect_bounded(histogram, "levels of frequency"),
        key=lambda bucket: -bucket.least,
    ):
        if (num_words := num_words + bucket.n) <= limit:
            min_count = bucket.least
    return eligible.where(F.col("uses") >= F.lit(min_count))


def hash_words(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = flat_bytes(words)
    return hash_ranges(data, offsets[:-1], offsets[1:])


class Lexicon:
    """A bounded broadcast lookup table with one row per distinct ``word``."""

    def __init__(self, spark: SparkSession, entries: pa.Table | list[bytes]) -> None:
        self._shared = spark.sparkContext.broadcast([entries, None])

    @classmethod
    def of(cls, entries: DataFrame) -> Lexicon:
        """Build a lexicon from a bounded DataFrame. Its batches stay compressed until the workers read them."""
        compressed_batches = [
            row.part
            for row in entries.mapInArrow(_compress_batches, "part binary").collect()
        ]
        return cls(
            entries.sparkSession,
            compressed_batches or to_arrow_schema(entries.schema).empty_table(),
        )

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the value columns for each word, or nulls if the word is not in the lexicon.

        Candidate rows are found by hash, then compared by word to guard against hash collisions.
        """
        entries, entry_hashes = self._by_hash()
        hashes = hash_words(words)
        indices = np.empty(len(words), np.int64)
        order = np.argsort(hashes)
        indices[order] = np.searchsorted(entry_hashes, hashes[order])
        candidates = entries["word"].take(
            pa.array(indices, mask=indices == len(entry_hashes))
        )
        return entries.drop_columns("word").take(
            pc.if_else(pc.equal(candidates, words), indices, None)
        )

    def _by_hash(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the entries and their hashes, sorted by hash. The result is cached in each worker process."""
        cache = self._shared.value
        if cache[1] is None:
            if isinstance(cache[0], list):
                cache[0] = pa.concat_tables(
                    pa.ipc.open_stream(payload).read_all() for payload in cache[0]
                )
            cache[0] = pa.record_batch(
                [column.combine_chunks() for column in cache[0].columns],
                cache[0].schema,
            )
            hashes = np.concatenate(
                [
                    np.zeros(0, np.uint64),
                    *map(hash_words, blocks(cache[0]["word"], _BLOCK_BYTES)),
                ]
            )
            cache[:] = cache[0].take(np.argsort(hashes)), np.sort(hashes)
        return tuple(cache)


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})
