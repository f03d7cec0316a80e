"""A generative model of noisy, correlated labelling functions (LFs), fitted by expectation maximisation.

Given the latent label, the LFs form a dependency tree: each depends on the one it is most correlated
with (Chow and Liu, 1968). This avoids double-counting LFs that fire on the same evidence.
"""

from dataclasses import dataclass

import numpy as np

# Pseudo-count, in documents, used to shrink each rate toward a more general estimate.
_SMOOTHING = 1.0
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    prior: float
    rates: np.ndarray  # shape (label, LF): probability that the LF fires
    correlations: np.ndarray  # shape (label, LF, LF)
    parents: np.ndarray  # a root LF is its own parent
    conditional_rates: np.ndarray  # shape (label, parent vote, LF)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that the label is 1 given that an LF fires, for each LF."""
        true_positive_prob = self.prior * self.rates[1]
        return true_positive_prob / (
            true_positive_prob + (1 - self.prior) * self.rates[0]
        )

    def log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label and each row of boolean votes."""
        log_joint = np.log([[1 - self.prior], [self.prior]]).repeat(len(votes), axis=1)
        log_conditionals = np.log(
            np.stack([1 - self.conditional_rates, self.conditional_rates], axis=-1)
        )
        bits = votes.view(np.uint8)
        for lf, parent in enumerate(self.parents):
            log_joint += log_conditionals[:, bits[:, parent], lf, bits[:, lf]]
        return log_joint

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of boolean votes."""
        log_neg, log_pos = self.log_likelihoods(votes)
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def fit_label_model(
    votes: np.ndarray,
    negatives: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
) -> LabelModel:
    """Fit to distinct rows of boolean ``votes`` and their negative, positive and unlabelled document counts.

    Labelled documents keep their label and shift the estimate for documents with the same votes. For the
    rest, each vote initially halves the probability of label 0. Too many dependencies would fit errors in
    that initialisation as correlations, so their number is chosen by the Bayesian information criterion.
    """
    dependency_penalty = np.log1p((negatives + positives + unlabelled).sum())

    def blend_with_labels(probs: np.ndarray) -> np.ndarray:
        return (positives + _SMOOTHING * probs) / (positives + negatives + _SMOOTHING)

    def run_em(max_dependencies: int) -> LabelModel:
        posterior = blend_with_labels(1 - 0.5 ** votes.sum(axis=1))
        for _ in range(_MAX_ITERATIONS):
            weights = np.array(
                [
                    negatives + unlabelled * (1 - posterior),
                    positives + unlabelled * posterior,
                ]
            )
            model = _m_step(votes, weights, max_dependencies, dependency_penalty)
            posterior, prev_posterior = (
                blend_with_labels(model.posterior(votes)),
                posterior,
            )
            if (
                unlabelled @ np.abs(posterior - prev_posterior)
                <= _TOLERANCE * unlabelled.sum()
            ):
                break
        return model

    def bic_score(model: LabelModel) -> float:
        log_neg, log_pos = model.log_likelihoods(votes)
        log_lik = (
            negatives @ log_neg
            + positives @ log_pos
            + unlabelled @ np.logaddexp(log_neg, log_pos)
        )
        return log_lik - dependency_penalty * np.count_nonzero(
            model.parents != np.arange(votes.shape[1])
        )

    return max(map(run_em, (0, 1, 2, 4, 8, votes.shape[1])), key=bic_score)


def _m_step(
    votes: np.ndarray, weights: np.ndarray, max_dependencies: int, min_gain: float
) -> LabelModel:
    """Estimate the model parameters, weighting the rows by ``weights[label]`` under each label."""
    lf_ids = np.arange(votes.shape[1])
    totals = weights.sum(axis=1)[:, None]
    pair_counts = np.array([(votes.T * weight) @ votes for weight in weights])
    counts = pair_counts[:, lf_ids, lf_ids]
    marginal_rates = (counts.sum(axis=0) + _SMOOTHING / 2) / (totals.sum() + _SMOOTHING)
    rates = (counts + _SMOOTHING * marginal_rates) / (totals + _SMOOTHING)

    raw_rates = counts / np.maximum(totals, _TOLERANCE)
    covariances = (pair_counts - counts[:, :, None] * raw_rates[:, None, :]) / (
        totals[:, :, None] + _SMOOTHING
    )
    std_devs = np.sqrt(rates * (1 - rates))
    correlations = covariances / (std_devs[:, :, None] * std_devs[:, None, :])

    # LFs that share evidence are positively correlated even among positive documents. Only link such pairs.
    gains = np.where(
        correlations[1] > 0,
        _conditional_mutual_information(pair_counts, counts, totals),
        0,
    )
    parents = _build_dependency_tree(gains, max_dependencies, min_gain)
    joint_counts = pair_counts[:, lf_ids, parents]
    parent_off_rates = (counts - joint_counts + _SMOOTHING * rates) / (
        totals - counts[:, parents] + _SMOOTHING
    )
    parent_on_rates = (joint_counts + _SMOOTHING * rates) / (
        counts[:, parents] + _SMOOTHING
    )
    conditional = np.where(
        parents == lf_ids,
        rates[:, None],
        np.stack([parent_off_rates, parent_on_rates], axis=1),
    )
    # Constrain each LF to be no worse than chance, regardless of its parent's vote.
    conditional[0] = conditional.min(axis=0)
    prior = (totals[1, 0] + _SMOOTHING / 2) / (totals.sum() + _SMOOTHING)
    return LabelModel(float(prior), rates, correlations, parents, conditional)


def _conditional_mutual_information(
    pair_counts: np.ndarray, lf_counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from a dependency between each pair of LFs, given the label."""
    n_i = lf_counts[:, :, None]
    n_j = lf_counts[:, None, :]
    total = totals[:, :, None]

    def entropy_term(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1e-300)) for count in counts)

    joint = entropy_term(
        pair_counts,
        n_i - pair_counts,
        n_j - pair_counts,
        total - n_i - n_j + pair_counts,
        total,
    )
    return (joint - entropy_term(n_i, total - n_i, n_j, total - n_j)).sum(axis=0)


def _build_dependency_tree(
    gains: np.ndarray, max_edges: int, min_gain: float
) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest (Prim), keeping the top ``max_edges`` edges."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    pruned = np.argsort(-best_gains, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents
