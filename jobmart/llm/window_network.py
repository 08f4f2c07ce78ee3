"""A small NumPy neural network that predicts a masked symbol from its left and right context."""

from __future__ import annotations

import numpy as np

_MINIBATCH_ROWS = 1024
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99


class WindowNetwork:
    """Sums position-specific context embeddings, then applies tanh and a softmax layer.

    Each window is a column of `2 * reach` context symbols. The symbol ID `classes` is used as
    padding beyond either end of a text.
    """

    def __init__(
        self, classes: int, reach: int, hidden: int, weights: np.ndarray | None = None
    ):
        self.classes = classes
        self.reach = reach
        self.hidden = hidden
        self._inputs = 2 * reach * (classes + 1)
        if weights is None:
            n_params = (self._inputs + classes) * hidden + classes
            weights = np.random.default_rng(0).normal(0, 0.1, n_params)
        self.weights = np.array(weights, np.float32)
        self._moments = np.zeros((2, len(self.weights)), np.float32)
        self._steps = 0

    def with_weights(self, weights: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape with a copy of `weights` and fresh optimiser state."""
        return WindowNetwork(self.classes, self.reach, self.hidden, weights)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target, given its window."""
        result = np.empty(len(targets))
        for start in range(0, len(targets), _MINIBATCH_ROWS):
            minibatch = slice(start, start + _MINIBATCH_ROWS)
            _, exp_logits = self._forward(self._rows(windows[:, minibatch]))
            target_exp_logits = exp_logits[
                targets[minibatch], np.arange(exp_logits.shape[1])
            ]
            result[minibatch] = np.log(target_exp_logits / exp_logits.sum(axis=0))
        return result

    def learn(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch with Adam, using minibatches strided across the whole batch."""
        n_steps = -(-len(targets) // _MINIBATCH_ROWS)
        for start in range(n_steps):
            gradient = self.gradient(
                windows[:, start::n_steps], targets[start::n_steps]
            )
            self._steps += 1
            first_moment, second_moment = self._moments
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment) + 1e-20
            bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
                1 - _MOMENTUM**self._steps
            )
            step_size = (
                _LEARNING_RATE * bias_correction / (1 + self._steps / 200) ** 0.5
            )
            self.weights -= step_size * first_moment / np.sqrt(second_moment)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the targets' mean negative log-likelihood."""
        embedding_indices = self._rows(windows)
        example_indices = np.arange(len(targets))
        hidden, logit_grads = self._forward(embedding_indices)
        logit_grads /= logit_grads.sum(axis=0)
        logit_grads[targets, example_indices] -= 1
        hidden_grads = logit_grads.T @ self._layers()[1] * (1 - hidden**2)
        multi_hot = np.zeros((self._inputs, len(targets)), np.float32)
        multi_hot[embedding_indices, example_indices] = 1
        layer_grads = (
            multi_hot @ hidden_grads,
            logit_grads @ hidden,
            logit_grads.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in layer_grads]) / np.float32(
            len(targets)
        )

    def _forward(self, embedding_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hidden activations (row per example) and unnormalised softmax (row per class)."""
        embeddings, output_weights, bias = self._layers()
        hidden = np.tanh(embeddings.take(embedding_indices, axis=0).sum(axis=0))
        logits = output_weights @ hidden.T
        logits += bias[:, None]
        logits -= logits.max(axis=0)
        return hidden, np.exp(np.maximum(logits, -30, out=logits), out=logits)

    def _rows(self, windows: np.ndarray) -> np.ndarray:
        return windows + (self.classes + 1) * np.arange(2 * self.reach)[:, None]

    def _layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = self.weights[: -self.classes].reshape(-1, self.hidden)
        return (
            matrix[: self._inputs],
            matrix[self._inputs :],
            self.weights[-self.classes :],
        )
