"""Vectorized Gibbs sampling and prediction for a two-level Pitman-Yor model.

See Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In Chinese restaurant process
terms, each context word is a restaurant, each token that follows it is a customer, and that token's word is a dish.
Every table contributes one customer to the shared root restaurant, whose parent is uniform over the vocabulary.

The state is the table count per dish, with seating arrangements marginalized out (Buntine and Hutter, 2010). These
counts are conditionally independent given the parent probabilities and one auxiliary Gamma variable per restaurant,
so a blocked Gibbs sweep can sample them in parallel across machines.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from tallyhouse.llm.arrays import is_run_start

_STIRLING_TABLE_SIZE = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters for one level. Increasing either gives more weight to the parent distribution."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive"
            )

    def predict(
        self, dish_customers, dish_tables, total_customers, total_tables, parent_prob
    ):
        """Return the predictive probability of a dish, given the counts and its parent probability."""
        discounted_count = dish_customers - self.discount * dish_tables
        return (
            discounted_count
            + (self.strength + self.discount * total_tables) * parent_prob
        ) / (self.strength + total_customers)

    def draw_appetite(self, tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary Gamma variable (the weight of a new table) given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t in proportion to ``weight**t`` times the generalized Stirling number.

        ``weight`` is the restaurant's auxiliary variable times the dish's parent probability.
        """
        weight = np.maximum(weight, 1e-100)
        tables = np.minimum(customers, 1)
        exact_idx = np.flatnonzero(
            (customers > 1) & (customers <= _STIRLING_TABLE_SIZE)
        )
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        for dish_idx in np.split(
            exact_idx, np.flatnonzero(is_run_start(customers[exact_idx]))
        )[1:]:
            log_stirling = _log_stirling(self.discount)[
                customers[dish_idx[0]], 1 : customers[dish_idx[0]] + 1
            ]
            logits = log_stirling[:, None] + np.outer(
                np.arange(len(log_stirling)), np.log(weight[dish_idx])
            )
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dish_idx] += np.count_nonzero(
                cum_weights < rng.random(len(dish_idx)) * cum_weights[-1], axis=0
            )
        approx_idx = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
        tables[approx_idx] = self._draw_many(
            customers[approx_idx], weight[approx_idx], rng
        )
        return tables

    def _draw_many(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for frequent dishes from a binomial matching the mean and variance at saddle point z.

        Solves ``customers = weight * z * (1 - z) ** (discount - 1)`` for the log-odds of z by bisection.
        """
        log_odds = np.zeros(len(customers))
        target = np.log(customers / weight)
        for step in 32 * 0.5 ** np.arange(40):
            current = (1 - self.discount) * np.logaddexp(0, log_odds) - np.logaddexp(
                0, -log_odds
            )
            log_odds += np.where(current < target, step, -step)
        mean = (
            -weight
            * np.expm1(-self.discount * np.logaddexp(0, log_odds))
            / self.discount
        )
        success_prob = np.clip(
            customers
            / np.maximum(mean, 1)
            / (1 + (1 - self.discount) * np.exp(log_odds)),
            1e-6,
            1,
        )
        trials = np.maximum(np.rint(mean / success_prob) - 1, 0).astype(np.int64)
        return np.minimum(1 + rng.binomial(trials, success_prob), customers)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers, indexed by customer count and table count."""
    log_values = np.full((_STIRLING_TABLE_SIZE + 1,) * 2, -np.inf)
    log_values[1, 1] = 0
    for customers in range(1, _STIRLING_TABLE_SIZE):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_values[customers, tables] + np.log(
            customers - discount * tables
        )
        log_values[customers + 1, tables] = np.logaddexp(
            log_values[customers, tables - 1], existing_table_term
        )
        log_values[customers + 1, customers + 1] = 0
    return log_values
