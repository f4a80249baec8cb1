"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed character 1- to 3-grams. Clustering
within each language allows separate centroids for short texts, lists and noisy pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_matrix
from modelyard.llm.clustering import fit_spherical_kmeans, normalize_rows
from modelyard.llm.frames import map_texts, with_derived_columns
from modelyard.llm.texts import blocks, code_points, lower_case, wrap_texts
from modelyard.operators.bounded import collect_bounded, create_local_dataframe

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_MAX_LANGUAGES = 1000
_LETTER = r"\p{L}"
_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
# Limit blocks to 128 texts, because each block is converted to a dense matrix.
_BLOCK_BYTES, _ROW_BYTES = 2**18, 2**11


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier whose centroid i has the label ``languages[i]`` and the maximum cosine distance ``reach[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    reach: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the nearest centroid's language (``lang_pred``) and cosine similarity (``score``), and ``rejected``.

        A text is rejected if it is not similar enough to any known language. Null texts, texts without letters,
        and all texts when the model has no centroids are labeled ``und`` with score 0 and rejected.
        """
        schema = "lang_pred string, score double, rejected boolean"
        prediction = map_texts(
            F.make_valid_utf8("text"), self._nearest, schema, _BLOCK_BYTES, _ROW_BYTES
        )
        return with_derived_columns(
            docs,
            prediction,
            lambda row: {
                name: row[name] for name in ("lang_pred", "score", "rejected")
            },
        )

    def _nearest(self, texts: pa.Array) -> dict:
        has_letter = pc.match_substring_regex(
            texts.view(pa.large_string()), _LETTER
        ).to_numpy(zero_copy_only=False)
        # The extra column of zeros represents UNDETERMINED, which is selected when all centroids are masked out.
        similarities = np.zeros((len(texts), len(self.languages) + 1))
        similarities[:, :-1] = np.where(
            has_letter[:, None], _tfidf_vectors(texts, self.idf) @ self.centroids.T, -1
        )
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": score,
            "rejected": 1 - score > np.append(self.reach, 0)[nearest],
        }


def train_language_identifier(
    examples: DataFrame,
    centroids_per_language: int = 8,
    sample_per_language: int = 1500,
    feature_bits: int = 13,
    rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train on the rows of ``examples`` that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Each language is clustered on a single executor, using
    at most ``sample_per_language`` distinct texts. Its distance threshold is set to reject the farthest
    ``rejection_rate`` fraction of that sample.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    examples = examples.filter(is_valid).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    lang_counts = examples.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    lang_counts = collect_bounded(lang_counts, "languages", _MAX_LANGUAGES)
    doc_freqs = _document_frequencies(examples, feature_bits)
    idf = (
        1 + np.log((1 + sum(row[1] for row in lang_counts)) / (1 + doc_freqs))
    ).astype(np.float32)

    def fit_centroids(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        text_blocks = (
            block
            for batch in batches
            for block in blocks(batch["text"], _BLOCK_BYTES, _ROW_BYTES)
        )
        vectors = np.concatenate([_tfidf_vectors(block, idf) for block in text_blocks])
        # Row order is not guaranteed, so sort to make the centroids deterministic.
        vectors = vectors[
            np.argsort(
                np.einsum("ij,j->i", vectors, np.arange(len(idf), dtype=np.float32))
            )
        ]
        centroids = fit_spherical_kmeans(vectors, centroids_per_language)
        max_distance = (
            float(
                np.quantile(1 - (vectors @ centroids.T).max(axis=1), 1 - rejection_rate)
            )
            + 1e-5
        )
        rows = [
            {"lang": key[0].as_py(), "centroid": centroid, "reach": max_distance}
            for centroid in centroids
        ]
        yield pa.RecordBatch.from_pylist(rows)

    sample = _sample_texts(examples, lang_counts, sample_per_language).groupBy("lang")
    fitted = (
        sample.applyInArrow(
            fit_centroids, "lang string, centroid array<float>, reach double"
        )
        .toArrow()
        .sort_by("lang")
    )
    languages = tuple(fitted["lang"].to_pylist())
    return LanguageIdentifier(
        idf,
        to_matrix(fitted["centroid"], len(idf)),
        languages,
        fitted["reach"].to_numpy(),
    )


def _sample_texts(examples: DataFrame, lang_counts: list, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, taking those with the lowest hashes.

    A prefilter avoids shuffling texts whose hashes are too high to be selected.
    """
    counts_df = create_local_dataframe(
        examples.sparkSession, lang_counts, "lang string, rows long, texts long"
    )
    hashed = examples.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5).join(
        F.broadcast(counts_df), "lang"
    )
    candidates = hashed.filter(F.col("draw") * F.col("texts") < 2 * limit).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .select("lang", "text")
    )


def _document_frequencies(examples: DataFrame, feature_bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**feature_bits, np.int64)
        for batch in batches:
            for texts in blocks(batch["text"], _BLOCK_BYTES, _ROW_BYTES):
                doc_freqs += np.count_nonzero(
                    _count_ngrams(texts, feature_bits), axis=0
                )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    features, doc_freqs = (
        column.to_numpy()
        for column in partial_counts.groupBy("feature").sum("documents").toArrow()
    )
    return np.bincount(features, doc_freqs, 2**feature_bits)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    counts = _count_ngrams(texts, len(idf).bit_length() - 1)
    return normalize_rows(np.sqrt(counts, dtype=np.float32) * idf)


def _count_ngrams(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return a row of ``2 ** feature_bits`` hashed n-gram counts per text.

    Runs of ASCII digits, punctuation and whitespace are collapsed into a single space.
    """
    chars, offsets = code_points(wrap_texts(lower_case(texts), b" ", b" "))
    is_letter = (chars > 127) | (chars - np.uint32(ord("a")) < 26)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    chars = np.where(is_letter, chars, _SPACE).compress(keep_mask)

    # N-grams that cross a text boundary are counted in an extra last row, which is discarded.
    row_offsets = np.repeat(np.arange(len(texts)) << feature_bits, lengths)
    counts = np.zeros(len(texts) + 1 << feature_bits, np.int64)
    ngram_hashes = np.zeros(len(chars), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> 15 ^ np.roll(chars, -offset)
        ) * _MULTIPLIER
        counts += np.bincount(
            row_offsets + (ngram_hashes >> 32 - feature_bits), minlength=len(counts)
        )
        row_offsets[np.cumsum(lengths) - np.minimum(offset + 1, lengths)] = (
            len(texts) << feature_bits
        )
    return counts.reshape(-1, 2**feature_bits)[:-1]
