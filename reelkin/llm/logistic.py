"""Logistic regression, fitted on a bounded sample and applied to all rows as a native column."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with

_NUM_FOLDS = 3


@dataclass(frozen=True)
class LogisticModel:
    """A linear function of a feature vector, whose value is the log-odds of the label 1."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, good: np.ndarray, start: LogisticModel | None = None
    ) -> LogisticModel:
        """Ridge logistic regression by Newton's method, with Platt's softened targets."""
        n_good, n_bad = good.sum(), (~good).sum()
        target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
        mean = features.sum(axis=0) / max(len(good), 1)
        inputs = np.column_stack([features - mean, np.ones(len(good))])
        ridge = np.append(np.ones(features.shape[1]), 1e-6)

        def loss(weights: np.ndarray) -> float:
            odds = inputs @ weights
            return (
                np.logaddexp(0, odds) - target * odds
            ).sum() + ridge @ weights**2 / 2

        weights = (
            np.append(start.weights, start.odds(mean))
            if start
            else np.zeros(len(ridge))
        )
        gain = math.inf
        while gain > 1e-4:
            chance = (1 + np.tanh(inputs @ weights / 2)) / 2
            curvature = (inputs.T * (chance * (1 - chance))) @ inputs + np.diag(ridge)
            step = np.linalg.solve(
                curvature, inputs.T @ (target - chance) - ridge * weights
            )
            while (gain := loss(weights) - loss(weights + step)) < 0:
                step /= 2
            weights = weights + step
        return cls(weights[:-1], weights[-1] - mean @ weights[:-1])

    @classmethod
    def calibrated(
        cls, features: np.ndarray, good: np.ndarray, n_labeled: int
    ) -> LogisticModel:
        """``fit``, with Platt's scaling to how the first ``n_labeled`` rows score when left out."""
        model = cls.fit(features, good)
        held_out = np.empty((n_labeled, 1))
        for fold in (
            slice(first, n_labeled, _NUM_FOLDS) for first in range(_NUM_FOLDS)
        ):
            rest = cls.fit(
                np.delete(features, fold, axis=0), np.delete(good, fold), model
            )
            held_out[fold, 0] = rest.odds(features[fold])
        scale = cls.fit(held_out, good[:n_labeled])
        return cls(model.weights * scale.weights[0], scale.odds(np.array([model.bias])))

    def odds(self, features: np.ndarray) -> np.ndarray:
        """The function's value for each row of a matrix."""
        return features @ self.weights + self.bias

    def column(self, features: Column | str) -> Column:
        """The function's value for an array column."""
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(float(self.bias)), lambda total, term: total + term)
