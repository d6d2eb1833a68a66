"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish, so these
counts are the sampler state. Dishes in a restaurant are coupled through its total table count. One
auxiliary gamma variable per restaurant makes them conditionally independent, so all dishes can be
sampled at once: c customers occupy t tables with probability proportional to S(c, t) x^t, where S
is the generalised Stirling number and x is the weight of a new table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Above this customer count, a dish's table count is sampled from a normal approximation.
MAX_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        dish_counts: tuple[np.ndarray, np.ndarray],
        restaurant_counts: tuple[np.ndarray, np.ndarray],
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's probability from the dish and restaurant (customers, tables) counts."""
        discounted_count = dish_counts[0] - self.discount * dish_counts[1]
        backoff_weight = self.strength + self.discount * restaurant_counts[1]
        return (discounted_count + backoff_weight * parent_prob) / (
            self.strength + restaurant_counts[0]
        )

    def reseat(
        self,
        rng: np.random.Generator,
        customers: np.ndarray,
        tables: np.ndarray,
        restaurant_ids: np.ndarray,
        parent_prob: np.ndarray,
        other_tables: np.ndarray,
        sweeps: int,
    ) -> np.ndarray:
        """Return each dish's table count after ``sweeps`` Gibbs sweeps, starting from ``tables``.

        ``restaurant_ids`` holds each dish's restaurant index, and ``parent_prob`` its probability
        at the parent level. ``other_tables`` holds each restaurant's table count for dishes that
        are not in the input.
        """
        log_stirling = self.log_stirling(
            min(customers.max(initial=0), MAX_EXACT_CUSTOMERS)
        )
        # Single-customer dishes always have one table. Sort the rest to batch equal counts together.
        active = np.flatnonzero(customers > 1)
        active = active[np.argsort(customers[active], kind="stable")]
        counts = customers[active]
        active_restaurants = restaurant_ids[active]
        active_tables = tables[active]
        bounds = np.searchsorted(counts, np.arange(MAX_EXACT_CUSTOMERS + 2))
        fixed_tables = other_tables + np.bincount(
            restaurant_ids, customers == 1, len(other_tables)
        )
        for _ in range(sweeps):
            total_tables = fixed_tables + np.bincount(
                active_restaurants, active_tables, len(fixed_tables)
            )
            scale = self.discount * rng.gamma(
                self.strength / self.discount + total_tables
            )
            table_weights = scale[active_restaurants] * parent_prob[active]
            for count in np.flatnonzero(np.diff(bounds)):
                batch = slice(bounds[count], bounds[count + 1])
                active_tables[batch] = _sample_exact(
                    rng, log_stirling[count, 1 : count + 1], table_weights[batch]
                )
            approx_batch = slice(bounds[-1], None)
            active_tables[approx_batch] = self._draw_in_the_limit(
                rng, counts[approx_batch], table_weights[approx_batch]
            )
        tables = tables.copy()
        tables[active] = active_tables
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Tabulate log S(c, t), where S is the total weight of seating c customers at t tables."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(max_customers):
            existing_table_term = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 1 : c + 2] = np.logaddexp(
                log_s[c, : c + 1], np.append(existing_table_term, -np.inf)
            )
        return log_s

    def _draw_in_the_limit(
        self, rng: np.random.Generator, customers: np.ndarray, table_weights: np.ndarray
    ) -> np.ndarray:
        """Sample table counts from a normal approximation at the saddle point z.

        The saddle point solves x z (1 - z)^(d - 1) = customers - 1, where x is the table weight.
        """
        if not len(customers):
            return customers
        d, extra_customers = self.discount, customers - 1
        logit = np.zeros(len(customers))
        for _ in range(30):
            log_z = -np.logaddexp(0, -logit)
            log_one_minus_z = -np.logaddexp(0, logit)
            residual = (
                np.log(table_weights / extra_customers)
                + log_z
                + (d - 1) * log_one_minus_z
            )
            logit -= residual / (1 - d * np.exp(log_z))
        mean = -table_weights * np.expm1(d * log_one_minus_z) / d
        variance = mean - extra_customers * np.exp(log_one_minus_z) / (
            1 - d * np.exp(log_z)
        )
        samples = rng.normal(mean, np.sqrt(np.maximum(variance, 0)))
        return 1 + np.clip(np.rint(samples), 0, extra_customers)


def _sample_exact(
    rng: np.random.Generator, log_stirling: np.ndarray, table_weights: np.ndarray
) -> np.ndarray:
    logits = log_stirling[:, None] + np.outer(
        np.arange(len(log_stirling)), np.log(table_weights)
    )
    cumulative_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
    return 1 + (
        cumulative_weights < rng.random(len(table_weights)) * cumulative_weights[-1]
    ).sum(axis=0)
