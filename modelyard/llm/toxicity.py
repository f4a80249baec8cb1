"""A toxicity classifier based on Joulin et al. (2017): averaged subword embeddings with a linear softmax layer.

Each word is represented by its own hash and its hashed character n-grams, so an out-of-vocabulary misspelling
still shares most of its embeddings with the correctly spelled word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.matrices import sigmoid
from modelyard.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from modelyard.llm.frames import map_texts, with_derived_columns
from modelyard.llm.lexicon import hash_words
from modelyard.llm.texts import (
    ALPHANUMERIC,
    Words,
    blocks,
    code_points,
    dictionary_encode,
    lower_case,
    wrap_texts,
)

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 2 * 2**20
# The softmax of two logits depends only on the second minus the first.
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A binary classifier whose (clean, toxic) logits are ``mean(embeddings[subwords]) @ output + bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        Null texts and texts without words are scored from the bias alone.
        """
        return with_derived_columns(
            docs,
            self._probability(),
            lambda p: {"score": p, "predicted": (p >= 0.5).cast("int")},
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged."""
        return docs.filter(self._probability() < 0.5)

    def _probability(self) -> Column:
        # Both layers are linear, so tasks need only one scalar per subword instead of its embedding.
        margins = self.embeddings @ self.output @ _CONTRAST
        intercept = self.bias @ _CONTRAST

        def predict_batch(texts: pa.Array) -> dict:
            return {
                "toxic": sigmoid(
                    _SubwordBags(texts, len(margins)).mean(margins) + intercept
                )
            }

        return map_texts(
            F.make_valid_utf8("text"), predict_batch, "toxic double", _BLOCK_BYTES
        )["toxic"]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 6 * 2**20,
    buckets: int = 2**19,
    dimensions: int = 4,
    epochs: int = 40,
) -> ToxicityModel:
    """Train on documents whose ``toxic`` in ``labels`` is 0 or 1, taking the maximum of duplicate labels.

    The model is fitted on one executor, using whole texts sampled by a hash of their ids. Sampling of each class
    stops at ``sample_rows`` rows or once ``sample_bytes`` is reached. The classes are weighted equally. If either
    class has no examples, training is skipped and every text scores as clean.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        targets = sample["toxic"].to_numpy()
        parameters = _init_parameters(buckets, dimensions)
        if 0 < targets.sum() < len(targets):
            _optimize_with_adam(
                parameters, _SubwordBags(sample["text"], buckets), targets, epochs
            )
        return pa.table(
            {"layer": [0, 1, 2], "values": [values.tobytes() for values in parameters]}
        )

    sample_df = _sample_training_data(docs, labels, sample_rows, sample_bytes)
    layers = (
        sample_df.groupBy().applyInArrow(fit, "layer long, values binary").collect()
    )
    parameters = _init_parameters(buckets, dimensions)
    for layer, values in layers:
        parameters[layer].flat = np.frombuffer(values, np.float32)
    return ToxicityModel(*parameters)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean_df, toxic_df = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (0, 1)
    )
    labeled_df = docs.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    sort_key = F.xxhash64("doc_id", "text").alias("draw")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    preceding_rows = (
        Window.partitionBy("toxic")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sample_df = labeled_df.select("toxic", sort_key, text.alias("text")).distinct()
    return sample_df.withColumn(
        "taken", F.sum(F.octet_length("text")).over(preceding_rows)
    ).filter(F.zeroifnull("taken") < sample_bytes)


def _init_parameters(buckets: int, dimensions: int) -> list[np.ndarray]:
    output = np.random.default_rng(0).normal(0, 2 / dimensions**0.5, (dimensions, 2))
    return [
        np.zeros((buckets, dimensions), np.float32),
        output.astype(np.float32),
        -_CONTRAST,
    ]


def _optimize_with_adam(
    parameters: list[np.ndarray], bags: _SubwordBags, targets: np.ndarray, epochs: int
) -> None:
    """Minimise the cross-entropy with Adam, updating all layers jointly and in place."""
    embeddings, output, bias = parameters
    sample_weights = 0.5 / np.bincount(targets)[targets]
    learning_rates = 30 * _subword_learning_rates(bags, targets)[:, None], 0.05, 0.1
    moments = [np.zeros((2, *param.shape), np.float32) for param in parameters]
    for _ in range(epochs):
        direction = output @ _CONTRAST
        errors = sample_weights * (
            sigmoid(bags.mean(embeddings @ direction) + bias @ _CONTRAST) - targets
        )
        subword_grads = bags.per_subword(bags.shares * errors[bags.text]).astype(
            np.float32
        )
        gradients = (
            np.outer(subword_grads, direction),
            np.outer(subword_grads @ embeddings, _CONTRAST),
            errors.sum() * _CONTRAST,
        )
        for param, gradient, (first_moment, second_moment), lr in zip(
            parameters, gradients, moments, learning_rates, strict=True
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-12)


def _subword_learning_rates(bags: _SubwordBags, targets: np.ndarray) -> np.ndarray:
    """Return per-subword learning rates that increase with the absolute log frequency ratio between classes.

    Toxic content is often a few words in a long text. With a uniform rate, the model would overfit to rare words instead.
    """
    counts = np.stack(
        [bags.per_subword(targets[bags.text] == label) for label in (0, 1)]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed_freqs = counts / totals + 2 / totals.min()
    abs_log_ratio = np.abs(np.log(smoothed_freqs[1] / smoothed_freqs[0]))
    return ((abs_log_ratio / max(abs_log_ratio.max(), 1e-9)) ** 4).astype(np.float32)


class _SubwordBags:
    """Bags of subwords stored as two sparse mappings: texts to distinct words, and words to subwords."""

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        words = Words.split(lower_case(texts), ALPHANUMERIC)
        word_ids, vocabulary = dictionary_encode(words.strings())
        pairs, counts = np.unique(
            offsets_to_row_indices(words.offsets) << 32 | word_ids, return_counts=True
        )
        self.text = pairs >> 32
        self.word = pairs & 0xFFFFFFFF
        self.texts, self.buckets = len(texts), buckets
        hashed_chunks = [
            _hash_subwords(chunk, buckets)
            for chunk in (vocabulary[:0], *blocks(vocabulary, 2**17))
        ]
        self.subwords, self.sizes = map(
            np.concatenate, zip(*hashed_chunks, strict=True)
        )
        self.shares = (
            counts / np.bincount(self.text, counts * self.sizes[self.word])[self.text]
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` over the subwords of each text."""
        word_sums = row_sums(values[self.subwords], lengths_to_offsets(self.sizes))
        return np.bincount(self.text, self.shares * word_sums[self.word], self.texts)

    def per_subword(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` for each subword over the (text, word) pairs that contain it."""
        return np.bincount(
            self.subwords,
            np.repeat(np.bincount(self.word, values), self.sizes),
            self.buckets,
        )


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and the n-grams of ``<word>``; return the bucket ids in word order and the count per word."""
    chars, offsets = code_points(wrap_texts(words, b"<", b">"))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(chars))
    hashes = np.zeros((len(chars), _LONGEST_GRAM - _SHORTEST_GRAM + 2), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    ngram_hashes = np.zeros(len(chars), np.uint32)
    for length in range(1, _LONGEST_GRAM + 1):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> 15 ^ np.roll(chars, 1 - length)
        ) * _MULTIPLIER
        if length >= _SHORTEST_GRAM:
            hashes[:, length - _SHORTEST_GRAM], is_valid[:, length - _SHORTEST_GRAM] = (
                ngram_hashes,
                remaining_chars >= length,
            )
    hashes[offsets[:-1], -1], is_valid[offsets[:-1], -1] = hash_words(words) >> 32, True
    valid_indices = np.flatnonzero(is_valid)
    subword_counts = np.diff(
        np.searchsorted(valid_indices, offsets * is_valid.shape[1])
    )
    return hashes.take(valid_indices).astype(np.int64) * buckets >> 32, subword_counts
