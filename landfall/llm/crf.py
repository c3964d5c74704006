"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: they are concatenated into one matrix with a row per timestep,
and ``lengths`` holds the length of each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import sizes_to_offsets, ragged_indices

L2_PENALTY = 0.5
NUM_ITERATIONS = 100


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights ``weights[feature, label]`` and scores ``transitions[label, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        path_scores = features @ self.weights
        timesteps = _rows_by_timestep(lengths)
        for rows in timesteps:
            path_scores[rows] += (
                path_scores[rows - 1, :, None] + self.transitions
            ).max(axis=1)
        labels = path_scores.argmax(axis=1)
        for rows in reversed(timesteps):
            labels[rows - 1] = (
                path_scores[rows - 1] + self.transitions.T[labels[rows]]
            ).argmax(axis=1)
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute label marginals and expected transition counts using forward-backward."""
        scores = features @ self.weights
        timesteps = _rows_by_timestep(lengths)
        unary = np.exp(scores - scores[:, :1])
        pairwise = np.exp(self.transitions)
        forward = _normalize_rows(unary)
        backward = np.ones_like(unary)
        transition_counts = np.zeros_like(pairwise)
        for rows in timesteps:
            forward[rows] = _normalize_rows(forward[rows - 1] @ pairwise * unary[rows])
        for rows in reversed(timesteps):
            prev_forward = forward[rows - 1]
            weighted_backward = unary[rows] * backward[rows]
            weighted_backward /= (prev_forward @ pairwise * weighted_backward).sum(
                axis=1, keepdims=True
            )
            backward[rows - 1] = weighted_backward @ pairwise.T
            transition_counts += prev_forward.T @ weighted_backward * pairwise
        return _normalize_rows(forward * backward), transition_counts

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        num_labels: int = 2,
    ) -> ChainCrf:
        """Maximize the L2-regularized likelihood of ``labels`` using Rprop.

        Each parameter's step size grows while its gradient keeps its sign and halves when it flips.
        """
        features = features.astype(float)
        one_hot = np.eye(num_labels)[labels]
        non_initial_rows = np.flatnonzero(ragged_indices(lengths)[1])
        observed_transitions = (
            one_hot[non_initial_rows - 1].T @ one_hot[non_initial_rows]
        )
        parameters = np.zeros((features.shape[1] + num_labels, num_labels))
        model = cls(*np.split(parameters, [features.shape[1]]))
        step_sizes = np.full_like(parameters, 0.1)
        prev_signs = np.zeros_like(parameters)
        for _ in range(NUM_ITERATIONS):
            marginals, expected_transitions = model.expectations(features, lengths)
            gradient = np.vstack(
                [
                    features.T @ (one_hot - marginals),
                    observed_transitions - expected_transitions,
                ]
            )
            signs = np.sign(gradient - L2_PENALTY * parameters)
            agreement = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            prev_signs = np.where(agreement < 0, 0, signs)
            parameters += step_sizes * prev_signs
        return model


def _rows_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices across all sequences for each timestep after the first."""
    order = np.argsort(lengths)[::-1]
    starts = sizes_to_offsets(lengths)[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        starts[:count] + timestep
        for timestep, count in enumerate(active_counts[:-1])
        if timestep
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
