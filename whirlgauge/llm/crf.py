"""A linear-chain conditional random field with two labels and named binary features (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from whirlgauge.llm.batches import sizes_to_bounds, bounds_to_group_ids
from whirlgauge.llm.descent import minimise_with_adam, sigmoid

SequenceFeatures = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """`weights` holds each feature's score for label 1, and `transitions[a][b]` the score of label b following a."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, features: SequenceFeatures) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        scores = [
            sum(self.weights.get(name, 0.0) for name in sorted(names))
            for names in features
        ]
        if not scores:
            return []
        best, backpointers = (0.0, scores[0]), []
        for score in scores[1:]:
            to_0 = (best[0] + trans_00, best[1] + trans_10)
            to_1 = (best[0] + trans_01, best[1] + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best = max(to_0), max(to_1) + score
        labels = [best[1] > best[0]]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[tuple[SequenceFeatures, Sequence[bool]]],
    prior: LinearChainCRF,
    l2: float = 0.003,
    steps: int = 80,
) -> LinearChainCRF:
    """Maximise the conditional log-likelihood per element, minus `l2` times half the squared distance from `prior`."""
    sequences = [sequence for sequence in sequences if sequence[1]]
    if not sequences:
        return prior
    elements = [names for features, _ in sequences for names in features]
    feature_index = {
        name: idx
        for idx, name in enumerate(sorted(set(prior.weights).union(*elements)))
    }
    col_idx = np.array(
        [feature_index[name] for names in elements for name in names], np.int64
    )
    row_idx = bounds_to_group_ids(sizes_to_bounds([len(names) for names in elements]))
    labels = np.array(
        [label for _, seq_labels in sequences for label in seq_labels], np.int64
    )
    bounds = sizes_to_bounds([len(seq_labels) for _, seq_labels in sequences])
    non_initial = np.setdiff1d(np.arange(len(labels)), bounds)
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    prior_params = np.array(
        [prior.weights.get(name, 0.0) for name in feature_index]
        + list(np.ravel(prior.transitions))
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(row_idx, params[col_idx], len(labels))
        marginals, expected = compute_marginals(
            scores, bounds, params[-4:].reshape(2, 2)
        )
        weight_grad = np.bincount(
            col_idx, (marginals - labels)[row_idx], len(feature_index)
        )
        return np.concatenate([weight_grad, expected.ravel() - observed]) / len(
            labels
        ) + l2 * (params - prior_params)

    fitted = minimise_with_adam(gradient, prior_params, steps, 0.1)
    return LinearChainCRF(
        dict(zip(feature_index, fitted.tolist())), fitted[-4:].reshape(2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's probability of label 1 and the expected transition counts, using batched forward-backward.

    With two labels, each message is a single number: the log odds of label 1.
    """
    sizes = np.diff(bounds)
    forward = np.zeros(len(scores))
    backward = np.zeros(len(scores))

    def pass_message(log_odds: np.ndarray, trans: np.ndarray) -> np.ndarray:
        return np.logaddexp(trans[0, 1], log_odds + trans[1, 1]) - np.logaddexp(
            trans[0, 0], log_odds + trans[1, 0]
        )

    for step in range(1, sizes.max()):
        fwd_idx = bounds[:-1][sizes > step] + step
        bwd_idx = bounds[1:][sizes > step] - 1 - step
        forward[fwd_idx] = pass_message(
            forward[fwd_idx - 1] + scores[fwd_idx - 1], transitions
        )
        backward[bwd_idx] = pass_message(
            backward[bwd_idx + 1] + scores[bwd_idx + 1], transitions.T
        )

    non_initial = np.delete(np.arange(len(scores)), bounds[:-1])
    alpha = (forward + scores)[non_initial - 1]
    beta = (backward + scores)[non_initial]
    pairwise = transitions.reshape(4, 1) + np.array(
        [np.zeros(len(non_initial)), beta, alpha, alpha + beta]
    )
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    return sigmoid(forward + scores + backward), (pairwise / pairwise.sum(axis=0)).sum(
        axis=1
    ).reshape(2, 2)
