"""Log-bilinear language model that predicts the next token from the previous two, and its training step.

Context embeddings are projected to a predicted vector. Its dot product with a token's output embedding, plus a bias,
is the log ratio of the token's probability to its unigram probability. Training uses noise-contrastive estimation
(Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models", ICML 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LogBilinear:
    """Model hyperparameters. ``symbols`` is the vocabulary size; the first ``contexts`` tokens can also be context."""

    symbols: int = 4096
    contexts: int = 1024
    dimensions: int = 16
    noise_samples: int = 64
    batch_size: int = 1024
    learning_rate: float = 0.1

    def initial_state(self, rng: np.random.Generator) -> np.ndarray:
        """Return a two-row array: the flattened parameters and their accumulated squared gradients."""
        dim = self.dimensions
        state = np.ones(
            (2, (self.contexts + 2 * dim) * dim + self.symbols * (dim + 1)), np.float32
        )
        context, projection, output = self._parts(state[0])
        context[:] = rng.normal(0, 0.2, context.shape)
        projection[:] = np.vstack([np.eye(dim)] * 2) / 2
        output[:] = 0
        return state

    def train(
        self,
        state: np.ndarray,
        examples: np.ndarray,
        noise: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch in place, learning to distinguish target tokens from unigram noise samples.

        Each example is a row of two context tokens and the target token. Noise samples are shared within a batch.
        """
        (context, projection, output), gradient = self._parts(state[0]), np.empty_like(
            state[0]
        )
        grad_context, grad_projection, grad_output = self._parts(gradient)
        batches = np.array_split(
            examples[rng.permutation(len(examples))],
            len(examples) // self.batch_size + 1,
        )
        noise_batches = rng.choice(
            self.symbols, (len(batches), self.noise_samples), p=noise / noise.sum()
        )
        for batch, noise_ids in zip(batches, noise_batches):
            inputs = context.take(batch[:, :2], axis=0).reshape(len(batch), -1)
            predicted = _append_bias_column(inputs @ projection)
            targets = output.take(batch[:, 2], axis=0)
            target_weights = (
                1
                - self._chance_of_data(np.einsum("ij,ij->i", predicted, targets))[
                    :, None
                ]
            )
            noise_weights = self._chance_of_data(predicted @ output[noise_ids].T)
            grad_predicted = (
                target_weights * targets - noise_weights @ output[noise_ids]
            )[:, :-1]
            grad_projection[:] = inputs.T @ grad_predicted
            grad_context[:] = _scatter_add_rows(
                batch[:, :2].ravel(), grad_predicted @ projection.T, context.shape
            )
            grad_output[:] = _scatter_add_rows(
                batch[:, 2], target_weights * predicted, output.shape
            )
            np.subtract.at(grad_output, noise_ids, noise_weights.T @ predicted)
            state[1] += gradient * gradient
            state[0] += self.learning_rate * gradient / np.sqrt(state[1])

    def log_normalisers(self, parameters: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the log of the sum of all tokens' unnormalised probabilities for every pair of context tokens.

        A token's weight factorises over the context positions, so a single matrix product computes all the sums.
        """
        context, projection, output = (
            part.astype(np.float64) for part in self._parts(parameters)
        )
        first_factors, second_factors = (
            np.exp(context @ matrix @ output[:, :-1].T)
            for matrix in np.split(projection, 2)
        )
        return np.log(
            first_factors * (noise * np.exp(output[:, -1])) @ second_factors.T
        ).astype(np.float32)

    def log_lifts(
        self, parameters: np.ndarray, log_normalisers: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each target token's normalised probability to its noise probability."""
        context, projection, output = self._parts(parameters)
        first_proj, second_proj = (
            context @ matrix for matrix in np.split(projection, 2)
        )
        lifts = []
        for first, second, target_ids in np.array_split(
            examples.T, len(examples) // self.batch_size + 1, axis=1
        ):
            predicted = first_proj.take(first, axis=0) + second_proj.take(
                second, axis=0
            )
            targets = output.take(target_ids, axis=0)
            lifts.append(
                np.einsum("ij,ij->i", predicted, targets[:, :-1])
                + targets[:, -1]
                - log_normalisers[first, second]
            )
        return np.concatenate(lifts)

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the context embeddings, the two projection matrices, and the output embeddings with biases."""
        dim = self.dimensions
        context, projection, output = np.split(
            flat, [self.contexts * dim, (self.contexts + 2 * dim) * dim]
        )
        return (
            context.reshape(-1, dim),
            projection.reshape(-1, dim),
            output.reshape(-1, dim + 1),
        )

    def _chance_of_data(self, log_lift: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (log_lift - math.log(self.noise_samples)))


def _append_bias_column(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([vectors, np.ones((len(vectors), 1), vectors.dtype)], axis=1)


def _scatter_add_rows(
    row_indices: np.ndarray, updates: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    flat_indices = (row_indices * shape[1])[:, None] + np.arange(shape[1])
    return np.bincount(flat_indices.ravel(), updates.ravel(), math.prod(shape)).reshape(
        shape
    )
