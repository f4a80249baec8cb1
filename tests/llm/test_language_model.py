from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from modelyard.llm.language_model import train_language_model
from modelyard.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)

MODEL_SIZES = {
    "own_units": 12,
    "shared_units": 5,
    "lexicon_words": 60,
    "shard_tokens": 40_000,
}


def chained(seed):
    """Generate text from a mostly deterministic Markov chain, followed by a few rare words."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(200):
        state = (state + 1) % 10 if rng.random() < 0.9 else rng.randrange(10)
        words.append(f"W{state}")
    return " ".join(words) + "\n" + make_random_text(seed, 8, "abc")


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


TRAINING_TEXTS = [*map(chained, range(400)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS), **MODEL_SIZES)


def test_counts_and_unigram_baseline_match_brute_force(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    texts = [*EDGE_CASE_TEXTS, chained(1), "never seen", chained(999), chained(999)]
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None])
    rows = collect_sorted_by_id(model.score(with_conflicting_columns(docs, "score")))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row.base_score == pytest.approx(baseline, rel=1e-10)
            and -math.inf < row.score < 0
        )
    assert_passthrough_columns_unchanged(rows)


def test_held_out_text_scores_above_baseline_and_reversed_text(spark, model):
    text = chained(1000)
    original_row, reversed_row = collect_sorted_by_id(
        model.score(documents(spark, [text, " ".join(text.split()[::-1])]))
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < 2 * original_row.score


def test_word_probabilities_sum_to_one(model):
    network = model.network
    counts = model.counts.toArrow()
    sequence = np.array(
        [
            [*[network.units] * network.context, 3, 4, unit]
            for unit in range(network.units)
        ]
    ).ravel()
    prob_per_count = (
        np.exp(network.log_probabilities(model.weights, sequence)[2::3]) / model.masses
    )
    units = (
        model.lexicon.look_up(counts["word"].combine_chunks())["unit"]
        .fill_null(0)
        .to_numpy()
    )
    in_vocab_prob = prob_per_count[units] @ (counts["uses"].to_numpy() + 1)
    assert in_vocab_prob + prob_per_count[0] == pytest.approx(1, abs=1e-5)


def test_probabilities_stay_normalized_under_extreme_weights():
    network = LogBilinear(4, context=1, dimensions=2)
    weights = (
        np.random.default_rng(0)
        .normal(0, 10, len(network.initial_weights(np.ones(4))))
        .astype(np.float32)
    )
    sequence = np.array(
        [[4, first, second] for first in range(4) for second in range(4)]
    ).ravel()
    next_word_probs = np.exp(
        network.log_probabilities(weights, sequence)[1::2]
    ).reshape(4, 4)
    assert next_word_probs.sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_weights_are_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, TRAINING_TEXTS).repartition(7), **MODEL_SIZES
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = LogBilinear(5, context=2, dimensions=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(5))))
    prior = rng.normal(size=5)
    contexts = rng.integers(6, size=(8, 2))
    targets = rng.integers(5, size=8)
    negatives = rng.integers(5, size=(2, 3))

    def loss(params):
        inputs, projection, outputs, bias = network.layers(params)
        logits = (
            inputs[contexts].reshape(8, -1) @ projection @ outputs.T + bias.T - prior
        )
        negative_logits = np.take_along_axis(logits, np.repeat(negatives, 4, axis=0), 1)
        return (
            np.logaddexp(0, -logits[np.arange(8), targets]).sum()
            + np.logaddexp(0, negative_logits).sum()
        )

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.gradient(weights, contexts, targets, negatives, prior),
        numerical_grad,
        atol=1e-5,
    )


def test_empty_inputs(spark, model):
    assert not model.score(documents(spark, [])).collect()
    row = (
        train_language_model(documents(spark, []))
        .score(documents(spark, ["a b"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
