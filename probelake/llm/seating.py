"""Blocked Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count per dish, so all customers
of a dish are resampled jointly (Buntine and Hutter, 2012). The total weight of all arrangements with
t tables is the generalized Stirling number S(customers, t), multiplied by the weight of opening
each table.
"""

import numpy as np

# Stirling numbers are computed by recurrence up to this customer count. Above it, the lookup table
# would be too large, and the saddle-point approximation is accurate.
MAX_TABULATED_CUSTOMERS = 512


def sample_tables(
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent: np.ndarray,
    discount: float,
    strength: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, conditioned on the rest of its restaurant.

    `other_tables` counts the restaurant's tables that serve other dishes, and `parent` is the dish's
    probability in the parent restaurant. The count is deterministic for zero or one customer.
    """
    # Given t tables for the same dish, a new table has weight `base_weight + t * slope`.
    base_weight = (strength + discount * other_tables) * parent
    slope = discount * parent
    tables = np.minimum(customers, 1)
    log_ratios = _log_stirling_ratios(
        min(MAX_TABULATED_CUSTOMERS, customers.max(initial=1)), discount
    )
    for power in range(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        # Bucket dishes by customer count so each bucket shares one matrix of possible table counts.
        bucket = np.flatnonzero(
            (customers > 1 << power - 1) & (customers <= 1 << power)
        )
        counts = np.arange(1, customers[bucket].max(initial=1))
        weights = base_weight[bucket, None] + counts * slope[bucket, None]
        log_steps = log_ratios[customers[bucket, None], counts] + np.log(weights)
        tables[bucket] = 1 + _sample_categorical(
            np.pad(log_steps.cumsum(axis=1), ((0, 0), (1, 0))), random
        )
    bucket = customers > MAX_TABULATED_CUSTOMERS
    if bucket.any():
        tables[bucket] = _sample_tables_approx(
            customers[bucket], base_weight[bucket], slope[bucket], discount, random
        )
    return tables


def _log_stirling_ratios(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate `log S(c, t + 1) - log S(c, t)` at `[c, t]`, with `-inf` for t >= c."""
    log_ratios = np.full((max_customers + 1, max_customers + 1), -np.inf)
    row = np.full(max_customers + 1, -np.inf)
    counts = np.arange(max_customers + 1)
    row[1] = 0.0
    for c in range(2, max_customers + 1):
        existing_table_term = row[1:c] + np.log(c - 1 - discount * counts[1:c])
        row[1:c], row[c] = np.logaddexp(existing_table_term, row[: c - 1]), 0.0
        log_ratios[c, 1:c] = row[2 : c + 1] - row[1:c]
    return log_ratios


def _sample_categorical(
    log_weights: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    cumulative = np.exp(log_weights - log_weights.max(axis=1, keepdims=True)).cumsum(
        axis=1
    )
    return (cumulative < random.random((len(cumulative), 1)) * cumulative[:, -1:]).sum(
        axis=1
    )


def _sample_tables_approx(
    customers: np.ndarray,
    base_weight: np.ndarray,
    slope: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial or negative binomial matching the saddle-point mean and variance."""

    def evaluate_saddle(logit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the table count minus one at this saddle point, and the log gain of adding a table."""
        log_z = -np.logaddexp(0, -logit)
        log_complement = -np.logaddexp(0, logit)
        series = -np.expm1(discount * log_complement) / discount
        extra_tables = (
            (customers - 1) * series * np.exp((1 - discount) * log_complement - log_z)
        )
        return extra_tables, np.log(
            (base_weight + (extra_tables + 1) * slope) * series / extra_tables
        )

    low = np.full(len(customers), -30.0)
    high = np.full(len(customers), 60 / (1 - discount))
    for _ in range(40):
        middle = (low + high) / 2
        below_mode = evaluate_saddle(middle)[1] > 0
        low = np.where(below_mode, low, middle)
        high = np.where(below_mode, middle, high)
    (mean, gain), (shifted_mean, shifted_gain) = evaluate_saddle(low), evaluate_saddle(
        low + 1e-3
    )
    variance = (mean - shifted_mean) / np.maximum(shifted_gain - gain, 1e-15)
    overdispersion = variance / mean - 1
    trials = np.ceil(mean / np.maximum(-overdispersion, 1e-3))
    binom_samples = random.binomial(
        trials.astype(np.int64), np.minimum(mean / trials, 1)
    )
    scale = np.clip(overdispersion, 1e-3, customers)
    nbinom_samples = random.poisson(random.gamma(mean / scale, scale))
    return np.minimum(
        1 + np.where(overdispersion > 0, nbinom_samples, binom_samples), customers
    )
