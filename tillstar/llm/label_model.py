"""A generative model of noisy labelling function (LF) votes, given a mostly unobserved label.

Based on Ratner et al., "Data Programming". Within each class, the LFs form a Chow-Liu tree: each LF
depends on the one it is most correlated with, so redundant LFs are not double-counted.
Expectation maximisation needs only the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 60

# Cap the total weight of unlabelled documents at a fixed number of labelled ones, plus an increment per label
# (Nigam et al., "Text Classification from Labeled and Unlabeled Documents using EM"). At full weight they
# would dominate the labels and bias the classes towards other structure in the corpus, such as language.
_UNLABELLED_DOCS = 300
_UNLABELLED_PER_LABEL = 0.25

# Pseudo-counts by class and vote, encoding the prior that an LF fires more often on the positive class.
_PRIOR_COUNTS = np.array([[0.95, 0.05], [0.5, 0.5]])


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `fire_rates[label, lf, vote]` is the probability that an LF fires, given the label and its parent's vote.
    `accuracies` holds the fraction of documents on which each LF agrees with the label, and
    `correlations` the mutual information of each pair of LFs, conditional on the label.
    """

    prevalence: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        rates = self.fire_rates[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_lik_negative, log_lik_positive = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            log_lik_positive
            - log_lik_negative
            + np.log(self.prevalence / (1 - self.prevalence))
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    """Run the M-step: fit the model given `posteriors`, each vote pattern's probability of label 1."""
    lf_indices = np.arange(votes.shape[1])
    class_counts = np.array([counts * (1 - posteriors), counts * posteriors])
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_indices))
        .astype(float)
    )
    joint = ((one_hot.T * class_counts[:, None]) @ one_hot).reshape(
        2, len(lf_indices), 2, len(lf_indices), 2
    )
    marginal = (class_counts @ one_hot).reshape(2, len(lf_indices), 2)

    expected = (
        marginal[:, :, :, None, None]
        * marginal[:, None, None]
        / (class_counts.sum(axis=1) + 1e-9).reshape(2, 1, 1, 1, 1)
    )
    mutual_info_terms = joint * np.log((joint + 1e-9) / (expected + 1e-9))
    correlations = mutual_info_terms.sum(axis=(0, 2, 4)) / max(counts.sum(), 1)
    parents = _maximum_spanning_tree(correlations)

    # Shrink an LF's conditional rate towards its marginal rate when the parent's vote is rare.
    smoothed = marginal + _PRIOR_COUNTS[:, None]
    marginal_rates = smoothed[:, :, 1:] / smoothed.sum(axis=2, keepdims=True)
    joint_with_parent = joint.transpose(0, 1, 3, 2, 4)[:, parents, lf_indices]
    fire_rates = (joint_with_parent[..., 1] + marginal_rates) / (
        joint_with_parent.sum(axis=3) + 1
    )
    fire_rates[:, 0] = marginal_rates[:, 0]
    accuracies = (marginal[0, :, 0] + marginal[1, :, 1]) / max(counts.sum(), 1)
    prevalence = (class_counts[1].sum() + 0.1) / (counts.sum() + 1)
    return LabelModel(
        prevalence, parents, fire_rates.clip(1e-12, 1 - 1e-12), accuracies, correlations
    )


def _initial_posteriors(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return initial posteriors that increase with the number of votes, down-weighting LFs that fire together."""
    cooccurrence = (votes.T * counts) @ votes
    overlap = (cooccurrence + np.eye(len(cooccurrence))) / np.sqrt(
        np.outer(cooccurrence.diagonal() + 1, cooccurrence.diagonal() + 1)
    )
    return 1 - 0.99 * 0.3 ** (votes @ (1 / (overlap**2).sum(axis=1)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM to the patterns in `votes`, given their `counts` and `labels` (0, 1, or NaN if unlabelled)."""
    is_unlabelled = np.isnan(labels)
    weight_cap = _UNLABELLED_DOCS + _UNLABELLED_PER_LABEL * counts[~is_unlabelled].sum()
    weights = np.where(
        is_unlabelled,
        counts * min(weight_cap / max(counts[is_unlabelled].sum(), 1), 1),
        counts,
    )
    counts = weights * counts.sum() / max(weights.sum(), 1)
    posteriors = _initial_posteriors(votes, counts)
    for _ in range(_ITERATIONS):
        model = _estimate_parameters(
            votes, counts, np.where(is_unlabelled, posteriors, labels)
        )
        posteriors = model.posterior(votes)
    return model
