"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Every path from the root of a boosted tree is a conjunctive rule. Lasso regularisation selects a small subset of
the rules, which are compiled into a single Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_BINS = 128
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.1
_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 50
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of arrays keyed by feature name."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model in which a row's log-odds are ``intercept`` plus the weights of the ``rules`` it satisfies."""

    intercept: float
    rules: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build a Spark expression for the predicted probability from a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. Both classes must be present; a higher ``penalty`` keeps fewer rules."""
    rules_by_mask = {}
    for rule in sorted(
        set(_generate_boosted_rules(features, labels, n_trees, max_depth, seed)),
        key=lambda rule: (len(rule), rule),
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design_matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding a rule for each non-root node."""
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        probability = _sigmoid(log_odds)
        residuals = labels - probability
        hessians = probability * (1 - probability)
        is_sampled = rng.random(len(labels)) < 0.8
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            sampled_rows = rows[is_sampled[rows]]
            split = (
                _find_best_split(features, bins, feature_names, residuals, sampled_rows)
                if len(path) < max_depth
                else None
            )
            if split is None:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(is_above=False)):
                stack.append(
                    ((*path, condition), rows[condition.holds(features)[rows]])
                )
                yield tuple(sorted(stack[-1][0]))


def _find_best_split(
    features: dict[str, np.ndarray],
    bins: dict[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
) -> Condition | None:
    """Return the split of ``rows`` that most reduces residual variance, or None if no useful split is found.

    The threshold is the midpoint between the feature values on either side of the split.
    """

    def compute_gains(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        n_left = np.cumsum(counts)
        n_right = len(rows) - np.cumsum(counts)
        centred_sums = np.cumsum(sums) - n_left * sums.sum() / len(rows)
        return np.where(
            np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS,
            centred_sums**2 / np.maximum(n_left * n_right, 1),
            0,
        )

    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    node_residuals = residuals[rows]
    best_feature = max(
        feature_names,
        key=lambda name: compute_gains(
            np.bincount(bins[name][rows]), np.bincount(bins[name][rows], node_residuals)
        ).max(),
    )
    values, inverse, counts = np.unique(
        features[best_feature][rows], return_inverse=True, return_counts=True
    )
    gains = compute_gains(counts, np.bincount(inverse, node_residuals))
    best_idx = gains.argmax()
    return (
        Condition(best_feature, True, float(values[best_idx : best_idx + 2].mean()))
        if gains[best_idx] > 1e-12
        else None
    )


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus an L1 ``penalty`` on all weights except the first (the intercept).

    Each Newton step is solved by coordinate descent with soft thresholding. Rows that satisfy the same rules are
    aggregated into one weighted row.
    """
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    sample_weights = np.bincount(inverse) / len(labels)
    positive_weights = np.bincount(inverse, labels) / len(labels)
    design_matrix = design_matrix[unique_indices].astype(float)
    penalties = np.r_[0, np.full(design_matrix.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            sample_weights @ np.logaddexp(0, log_odds)
            - positive_weights @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T
            * (sample_weights * np.maximum(probability * (1 - probability), 1e-5))
        ) @ design_matrix
        gradient = design_matrix.T @ (sample_weights * probability - positive_weights)
        new_weights = weights.copy()
        for _ in range(_MAX_SWEEPS):
            prev_weights = new_weights.copy()
            for index, row in enumerate(hessian):
                raw_update = row[index] * new_weights[index] - gradient[index]
                thresholded_weight = (
                    np.sign(raw_update)
                    * max(abs(raw_update) - penalties[index], 0)
                    / row[index]
                )
                gradient += row * (thresholded_weight - new_weights[index])
                new_weights[index] = thresholded_weight
            if np.abs(new_weights - prev_weights).max() < _TOLERANCE:
                break
        while (
            loss(new_weights) > loss(weights)
            and np.abs(new_weights - weights).max() >= _TOLERANCE
        ):
            new_weights = (new_weights + weights) / 2
        weights, improvement = new_weights, loss(weights) - loss(new_weights)
        if improvement < _TOLERANCE * penalty:
            break
    return weights
