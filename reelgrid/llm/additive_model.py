"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of table lookups: one table over the bins of each feature, and one over the coarser
bins of each selected feature pair. Cyclic boosting adds a shallow tree to each table in turn.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian sum, which shrinks updates for leaves with few rows.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: boosting rounds, learning rate, approximate bins per feature and number of interactions."""

    cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.1
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with the bin edges of each feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(
        self, cell_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return the gradient and Hessian sums per cell as two stacked tables."""
        return np.stack(
            [
                np.bincount(cell_indices, weights, self.table.size).reshape(
                    self.table.shape
                )
                for weights in grad_hess
            ]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        def build_term(features: list, edges: list, table: list) -> Term:
            return Term(tuple(features), tuple(map(np.array, edges)), np.array(table))

        payload = json.loads(text)
        return cls(
            payload["intercept"],
            tuple(build_term(**fields) for fields in payload["terms"]),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def _edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values: after each quantile and in the widest gaps."""
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    left_indices = np.union1d(
        np.searchsorted(distinct, quantiles),
        np.argsort(np.diff(distinct))[-(num_bins // 4) :],
    )
    left_indices = left_indices[left_indices < len(distinct) - 1]
    return (distinct[left_indices] + distinct[left_indices + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction of a leaf, given its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting the last axis after each bin. The final entry represents no split."""
    left_sums = np.cumsum(histogram, axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Return the Newton update for each bin under the best single split."""
    updates = np.zeros(histogram.shape[1])
    if len(updates):
        split = _split_gains(histogram).argmax() + 1
        for leaf in (slice(split), slice(split, None)):
            updates[leaf] = histogram[0, leaf].sum() / (
                histogram[1, leaf].sum() + _LEAF_PENALTY
            )
    return updates


def _fit_univariate_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-two tree on one feature and return the update for each bin."""
    split = _split_gains(histogram).argmax() + 1
    return np.concatenate(
        [_fit_stump(histogram[:, :split]), _fit_stump(histogram[:, split:])]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and updates of the best tree that splits on one feature, then each child on the other."""

    def fit_rows_first(sums: np.ndarray) -> tuple[float, np.ndarray]:
        left_sums = np.cumsum(sums, axis=1)
        right_sums = left_sums[:, -1:] - left_sums
        gains = _split_gains(left_sums).max(axis=-1) + _split_gains(right_sums).max(
            axis=-1
        )
        split_bin = gains.argmax()
        updates = np.empty(sums.shape[1:])
        updates[: split_bin + 1], updates[split_bin + 1 :] = _fit_stump(
            left_sums[:, split_bin]
        ), _fit_stump(right_sums[:, split_bin])
        return gains[split_bin], updates

    by_rows = fit_rows_first(histogram)
    by_columns = fit_rows_first(histogram.transpose(0, 2, 1))
    return by_rows if by_rows[0] >= by_columns[0] else (by_columns[0], by_columns[1].T)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    binned_terms = [(term, term.cells(rows)) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in binned_terms:
            histogram = term.histogram(
                cell_indices, _gradients_and_hessians(labels, log_odds)
            )
            updates = learning_rate * (
                _fit_univariate_tree(histogram)
                if len(term.features) == 1
                else _fit_interaction_tree(histogram)[1]
            )
            term.table[...] += updates
            log_odds += updates.ravel()[cell_indices]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit the main effects, rank all feature pairs by gain on the residuals, and fit the top interactions.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(rows.shape[1])
    fine_edges, coarse_edges = (
        [_edges(column, num_bins) for column in rows.T]
        for num_bins in (config.bins, config.pair_bins)
    )
    main_effects = [Term.blank((feature,), fine_edges) for feature in features]
    _boost(main_effects, rows, labels, log_odds, config.cycles, config.learning_rate)

    grad_hess = _gradients_and_hessians(labels, log_odds)
    interactions = [
        Term.blank(pair, coarse_edges) for pair in combinations(features, 2)
    ]
    interactions.sort(
        key=lambda term: -_fit_interaction_tree(
            term.histogram(term.cells(rows), grad_hess)
        )[0]
    )
    interactions = interactions[: config.pairs]
    _boost(
        interactions, rows, labels, log_odds, config.pair_cycles, config.learning_rate
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))
