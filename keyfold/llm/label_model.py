"""A generative model of noisy labelling functions (LFs), following Ratner et al., "Data Programming" (2016).

Given the latent label, dependencies between votes form a tree (Chow and Liu, 1968), so correlated LFs are not
double-counted. The tree and all probabilities are estimated by expectation-maximisation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from keyfold.llm.descent import sigmoid

# The three vote values, which also index the model's probability tables.
AGAINST, FOR, ABSTAIN = range(3)

_EM_ITERATIONS = 50
# Pseudocount per class, so that unseen vote combinations have nonzero probability.
_SMOOTHING = 1.0
# Two LFs are treated as independent unless their mutual information reaches this fraction of the smaller of their
# entropies, all conditioned on the label.
_MIN_MUTUAL_INFORMATION = 0.1


class LabelModel(NamedTuple):
    """A tree-structured model of the votes of labelling functions.

    ``joint[label, i, a, j, b]`` is the probability that LF i votes a and LF j votes b, given the label.
    ``parents`` holds each LF's parent in the dependency tree, or -1 if it has none.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to rows of votes weighted by document ``counts``. Known ``labels`` stay fixed; unknown ones are NaN."""
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * votes.shape[1])
        uniform_joint = np.kron(np.eye(votes.shape[1]), np.eye(3) / 3 - 1 / 9) + 1 / 9
        soft_labels = _initial_labels(votes, counts)
        for _ in range(_EM_ITERATIONS):
            positive_counts = counts * np.where(np.isnan(labels), soft_labels, labels)
            joint = np.array(
                [
                    (one_hot.T * weights @ one_hot + _SMOOTHING * uniform_joint)
                    / (weights.sum() + _SMOOTHING)
                    for weights in (counts - positive_counts, positive_counts)
                ]
            ).reshape(2, votes.shape[1], 3, votes.shape[1], 3)
            prior = (positive_counts.sum() + _SMOOTHING) / (
                counts.sum() + 2 * _SMOOTHING
            )
            model = cls(
                prior,
                joint,
                _maximum_spanning_tree(_conditional_mutual_information(prior, joint)),
            )
            soft_labels = model.posteriors(votes)
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        marginals = _marginals(self.joint)
        log_likelihood = np.zeros((2, len(votes)))
        for lf, parent in enumerate(self.parents):
            if parent < 0:
                log_likelihood += np.log(marginals[:, lf, votes[:, lf]])
            else:
                pair_probs = self.joint[:, lf, votes[:, lf], parent, votes[:, parent]]
                log_likelihood += np.log(
                    pair_probs / marginals[:, parent, votes[:, parent]]
                )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[1]
            - log_likelihood[0]
        )

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated accuracy when it does not abstain."""
        negative, positive = (
            _marginals(self.joint)
            * np.array([1 - self.prior, self.prior])[:, None, None]
        )
        correct = negative[:, AGAINST] + positive[:, FOR]
        return correct / (correct + negative[:, FOR] + positive[:, AGAINST])

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between the LFs' positive votes, controlling for the true label."""
        positive_rates = _marginals(self.joint)[:, :, FOR]
        class_covariances = (
            self.joint[:, :, FOR][..., FOR]
            - positive_rates[:, :, None] * positive_rates[:, None]
        )
        covariance = (1 - self.prior) * class_covariances[
            0
        ] + self.prior * class_covariances[1]
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )


def _initial_labels(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return 1 for rows with more positive votes than average and 0 otherwise, downweighting correlated LFs."""
    centered = (votes == FOR) - counts @ (votes == FOR) / max(1, counts.sum())
    covariance = centered.T * counts @ centered + _SMOOTHING * np.eye(votes.shape[1])
    redundancy = (
        covariance**2 / np.outer(covariance.diagonal(), covariance.diagonal())
    ).sum(axis=1)
    return (centered @ (1 / redundancy) > 0).astype(float)


def _marginals(joint: np.ndarray) -> np.ndarray:
    """Return the marginal vote probabilities, indexed by label, LF and vote."""
    return np.einsum("yiaia->yia", joint)


def _conditional_mutual_information(prior: float, joint: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditioned on the label."""
    marginals = _marginals(joint)
    ratio = np.where(
        joint > 1e-300, joint / np.einsum("yia,yjb->yiajb", marginals, marginals), 1
    )
    return np.einsum("y,yiajb->ij", np.array([1 - prior, prior]), joint * np.log(ratio))


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximises mutual information, with weak edges pruned."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if (
            mutual_info[parent, child]
            >= _MIN_MUTUAL_INFORMATION * mutual_info.diagonal()[[parent, child]].min()
        ):
            parents[child] = parent
    return parents
