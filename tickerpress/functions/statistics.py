"""Aggregate functions that handle constant input safely, and the exact binomial test."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether the group has multiple distinct values. Avoids a variance check's rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )


def squared_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the square of :func:`correlation`."""
    return F.pow(correlation(x, y), 2)


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)`` directly for n <= 20, else with Stirling's series (accurate to double precision there)."""
    x = n.cast("double")
    x_squared = x * x
    correction = F.try_divide(
        1 / 12
        - F.try_divide(1 / 360 - F.try_divide(F.lit(1 / 1260), x_squared), x_squared),
        x,
    )
    series = (
        (x + 0.5) * F.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + correction
        - F.pow(x, -7) / 1680
    )
    return F.when(n <= 20, F.log(F.factorial(n.try_cast("int")))).otherwise(series)


def binomial_tail(
    successes: ColumnOrName, trials: ColumnOrName, chance: float = 0.5
) -> Column:
    """Return the exact probability of at least ``successes`` in ``trials`` independent Bernoulli trials.

    Sums the smaller tail outward from its first term. Terms beyond ten standard deviations are negligible at
    double precision and are skipped, so the cost is O(sqrt(trials)).
    """
    if not 0 < chance < 1:
        raise ValueError("chance must lie strictly between 0 and 1.")
    k = as_column(successes).cast("bigint")
    n = as_column(trials).cast("bigint")
    is_upper_tail = k > n * chance
    start = F.when(is_upper_tail, k).otherwise(n - k + 1)
    p = F.when(is_upper_tail, chance).otherwise(1 - chance)
    log_choose = _log_factorial(n) - _log_factorial(start) - _log_factorial(n - start)
    first_term = F.exp(log_choose + start * F.log(p) + (n - start) * F.log1p(-p))
    end = F.least(n, start + F.ceil(5 * F.sqrt(n)) + 30)
    scaled_sum = F.aggregate(
        F.sequence(end, start),
        F.lit(1.0),
        lambda acc, i: 1 + acc * (n - i) / (i + 1) * p / (1 - p),
    )
    tail_prob = first_term * scaled_sum
    return (
        F.when(k <= 0, 1.0)
        .when(k > n, 0.0)
        .when(is_upper_tail, tail_prob)
        .otherwise(1 - tail_prob)
    )
