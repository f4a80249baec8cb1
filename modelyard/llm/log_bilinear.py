"""The log-bilinear model of Mnih and Hinton (2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted embedding. A token's logit is the dot product of its
output embedding with that prediction, plus its bias. Sequences are arrays of token ids in which each text is
left-padded with ``context`` beginning-of-sequence (BOS) tokens.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from modelyard.functions.matrices import sigmoid

# Number of tokens that share one set of noise samples, so their logits can be computed as a matrix product.
_SHARING = 32
_BATCH_ROWS = 256


@dataclass(frozen=True)
class LogBilinear:
    """Model configuration for a vocabulary of size ``units``. Weights are one flat array; the BOS id is ``units``."""

    units: int
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 12
    learning_rate: float = 0.015

    def fit(self, sequence: np.ndarray, noise_probs: np.ndarray) -> np.ndarray:
        """Train for one shuffled epoch and return the weights. ``noise_probs`` is the unigram distribution.

        Every call starts from the same weights, so that the results for several shards can be averaged.
        """
        rng = np.random.default_rng(1)
        weights = self.initial_weights(noise_probs)
        positions = rng.permutation(
            np.flatnonzero(sequence != self.units).astype(np.int32)
        )
        num_groups = int(np.clip(len(positions) // (1000 * _SHARING), 4, 64))
        batches = np.resize(
            positions,
            (
                math.ceil(len(positions) / (num_groups * _SHARING)),
                num_groups * _SHARING,
            ),
        )
        noise_ids = rng.choice(
            self.units, (len(batches), num_groups, self.noise_samples), p=noise_probs
        )
        log_noise = np.log(self.noise_samples * noise_probs).astype(np.float32)
        first_moment, second_moment = np.zeros((2, len(weights)), np.float32)
        for step, (batch, batch_noise) in enumerate(
            zip(batches, noise_ids, strict=True)
        ):
            gradient = self.gradient(
                weights,
                self._contexts(sequence, batch),
                sequence[batch],
                batch_noise,
                log_noise,
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment) + 1e-20
            weights -= (
                self.learning_rate
                * (1 - step / len(batches))
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        return weights

    def initial_weights(self, noise_probs: np.ndarray) -> np.ndarray:
        """Initialise with small random embeddings and a zero projection, which predicts the unigram distribution."""
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.1, sum(map(math.prod, self._shapes())))
            .astype(np.float32)
        )
        _, projection, _, bias = self.layers(weights)
        projection[:], bias[:] = 0, np.log(noise_probs)[:, None]
        return weights

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, projection matrix, output embeddings and biases."""
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return [
            part.reshape(shape)
            for part, shape in zip(parts, self._shapes(), strict=True)
        ]

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_ids: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying each target against its group's noise samples."""
        input_emb, projection, output_emb, bias = self.layers(weights)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        nce_bias = bias[:, 0] - log_noise
        predicted = context_emb @ projection
        pos_emb = output_emb.take(targets, axis=0)
        neg_emb = output_emb.take(noise_ids, axis=0)
        grouped = predicted.reshape(len(noise_ids), -1, self.dimensions)
        pos_grad = (
            sigmoid(np.einsum("ij,ij->i", predicted, pos_emb) + nce_bias[targets])[
                :, None
            ]
            - 1
        )
        neg_grad = sigmoid(neg_emb @ grouped.mT + nce_bias[noise_ids, None])

        predicted_grad = pos_grad * pos_emb + (neg_grad.mT @ neg_emb).reshape(
            pos_emb.shape
        )
        output_ids = np.concatenate([targets, noise_ids.ravel()])
        layer_grads = (
            _sum_rows(
                contexts.ravel(),
                (predicted_grad @ projection.T).reshape(-1, self.dimensions),
                len(input_emb),
            ),
            context_emb.T @ predicted_grad,
            _sum_rows(
                output_ids,
                np.vstack([pos_grad * predicted, *(neg_grad @ grouped)]),
                self.units,
            ),
            np.bincount(
                output_ids,
                np.concatenate([pos_grad.ravel(), neg_grad.sum(axis=2).ravel()]),
                self.units,
            ),
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        )

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each token, normalised over the full vocabulary."""
        input_emb, projection, output_emb, bias = self.layers(weights)
        positions = np.flatnonzero(sequence != self.units)
        predicted = (
            input_emb.take(self._contexts(sequence, positions), axis=0).reshape(
                len(positions), -1
            )
            @ projection
        )
        output_emb_t = np.ascontiguousarray(output_emb.T)
        exp_bias = np.exp(bias[:, 0])
        sum_exp = np.empty(len(positions))
        with np.errstate(over="ignore", divide="ignore"):
            for start in range(0, len(positions), _BATCH_ROWS):
                logits = predicted[start : start + _BATCH_ROWS] @ output_emb_t
                sum_exp[start : start + _BATCH_ROWS] = (
                    np.exp(logits, out=logits) @ exp_bias
                )
            normalisers = np.log(sum_exp)
        # Training keeps the logits near log-probabilities. Recompute in log space if a sum nears the float32 limits.
        unstable = ~(np.abs(normalisers) < 60)
        normalisers[unstable] = np.logaddexp.reduce(
            predicted[unstable] @ output_emb_t + bias.T, axis=1
        )
        targets = sequence[positions]
        return (
            np.einsum("ij,ij->i", predicted, output_emb.take(targets, axis=0))
            + bias[targets, 0]
            - normalisers
        )

    def _shapes(self) -> list[tuple[int, int]]:
        dim = self.dimensions
        return [
            (self.units + 1, dim),
            (self.context * dim, dim),
            (self.units, dim),
            (self.units, 1),
        ]

    def _contexts(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return sequence[positions[:, None] - np.arange(1, self.context + 1)].astype(
            np.int64
        )


def _sum_rows(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    width = values.shape[1]
    return np.bincount(
        (row_indices[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
        num_rows * width,
    )
