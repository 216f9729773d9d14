"""An interpretable classifier built from a short list of weighted rules.

Small boosted trees generate candidate rules: every path from a root is a conjunction of threshold
conditions. Lasso logistic regression then selects a sparse subset. See Friedman and Popescu,
"Predictive learning via rule ensembles" (2008).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from moodmill.llm import labelled


class ThresholdCondition(NamedTuple):
    """The condition ``statistic > value`` if ``above`` is true, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


type Rule = tuple[ThresholdCondition, ...]


def evaluate_rule[T: (np.ndarray, Column)](rule: Rule, features: Mapping[str, T]) -> T:
    """Evaluate a rule, returning a boolean mask for NumPy features or an expression for Spark columns."""
    conditions = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of label 1 as a single column expression."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


@dataclass(frozen=True)
class RuleLearner:
    """Generates and weights rules. If the lasso selects more than ``max_rules``, the least important are pruned."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_share: float = 0.002
    penalty: float = 0.001
    max_rules: int = 40
    steps: int = 2000
    seed: int = 42

    def fit(
        self, features: Mapping[str, np.ndarray], labels: np.ndarray
    ) -> RuleEnsemble:
        """Fit on in-memory data. Returns an intercept-only model unless both classes are present."""
        if len(np.unique(labels)) < 2:
            return RuleEnsemble(labelled.prior_log_odds(labels), {})
        rules = self._propose(features, labels)
        while True:
            design = np.column_stack(
                [
                    np.ones(len(labels), bool),
                    *(evaluate_rule(rule, features) for rule in rules),
                ]
            )
            weights = lasso_logistic(design, labels, self.penalty, self.steps)
            importance = (np.abs(weights) * design.std(axis=0))[1:]
            selected = np.argsort(-importance, kind="stable")[
                : np.count_nonzero(importance)
            ]
            if len(selected) <= self.max_rules:
                return RuleEnsemble(
                    float(weights[0]),
                    {rules[i]: float(weights[1 + i]) for i in selected},
                )
            # Correlated rules share their weight, so prune a few at a time and refit the rest.
            rules = [
                rules[i]
                for i in selected[: max(2 * len(selected) // 3, self.max_rules)]
            ]

    def _propose(
        self, features: Mapping[str, np.ndarray], labels: np.ndarray
    ) -> list[Rule]:
        """Generate rules from boosted trees, each fit on half the rows. Among equivalent rules, keep the shortest."""
        rng = np.random.default_rng(self.seed)
        residuals = labels - labels.mean()
        paths = []
        min_leaf = max(round(self.min_leaf_share * len(labels) / 2), 1)
        for _ in range(self.trees):
            rows = rng.permutation(len(labels))[: (len(labels) + 1) // 2]
            for rule, leaf_value in list(
                self._grow((), rows, features, residuals, min_leaf)
            ):
                paths.append(rule)
                residuals = residuals - self.learning_rate * leaf_value * evaluate_rule(
                    rule, features
                )
        longest_first = sorted(paths, key=len, reverse=True)
        return list(
            {
                np.packbits(evaluate_rule(rule, features)).tobytes(): rule
                for rule in longest_first
            }.values()
        )

    def _grow(
        self,
        path: Rule,
        rows: np.ndarray,
        features: Mapping[str, np.ndarray],
        targets: np.ndarray,
        min_leaf: int,
    ) -> Iterator[tuple[Rule, float]]:
        """Grow a tree and yield the path to every non-root node, with its value for a leaf and 0 otherwise."""
        splits = []
        if len(path) < self.depth and len(rows) >= 2 * min_leaf:
            splits = [
                (*_find_best_split(values[rows], targets[rows], min_leaf), name)
                for name, values in features.items()
            ]
        gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
        is_leaf = gain < 1e-9
        if path:
            yield path, float(targets[rows].mean()) if is_leaf else 0.0
        for above in () if is_leaf else (False, True):
            condition = ThresholdCondition(name, above, threshold)
            child_path = (
                *(other for other in path if other[:2] != condition[:2]),
                condition,
            )
            child_rows = rows[(features[name][rows] > threshold) == above]
            yield from self._grow(child_path, child_rows, features, targets, min_leaf)


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the largest reduction in squared error from a single split, and that split's threshold."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    prefix_sums = np.cumsum(targets[order] - targets.mean())
    n_left = np.arange(min_leaf, len(values) - min_leaf + 1)
    gains = (
        prefix_sums[n_left - 1] ** 2
        * (1 / n_left + 1 / (len(values) - n_left))
        * (values[n_left] > values[n_left - 1])
    )
    split_index = n_left[gains.argmax()]
    return float(gains.max()), float(
        (values[split_index - 1] + values[split_index]) / 2
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, steps: int
) -> np.ndarray:
    """Minimise the mean log loss plus an L1 penalty, by accelerated proximal gradient descent.

    The design matrix is binary. Its first column is all ones for the intercept, which is not penalised.
    """
    # Many rows satisfy the same set of rules, so deduplicate them and weight each by its frequency.
    _, unique_indices, pattern_ids = np.unique(
        np.packbits(design > 0, axis=1), axis=0, return_index=True, return_inverse=True
    )
    frequencies = np.bincount(pattern_ids) / len(labels)
    positive_frequencies = np.bincount(pattern_ids, labels) / len(labels)
    means = np.append(0, design[:, 1:].mean(axis=0))
    centred = design[unique_indices] - means
    # Scale each column's step size by its variance so that rare rules converge as fast as common ones.
    gram = centred.T * frequencies @ centred
    scales = np.sqrt(np.maximum(gram.diagonal(), 1e-6))
    step_sizes = 4 / np.linalg.norm(gram / np.outer(scales, scales)) / scales**2
    shrinkage = penalty * step_sizes * (np.arange(len(step_sizes)) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(steps):
        updated = lookahead - step_sizes * (
            (frequencies * labelled.sigmoid(centred @ lookahead) - positive_frequencies)
            @ centred
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    weights[0] -= weights @ means
    return weights
