"""Column expressions for spatial statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum z-score for a hot spot (95% confidence, two-sided).
HOT_SPOT_Z_SCORE = 1.96

_TAIL_TERMS = 40
_TAIL_METHOD_THRESHOLD = 3.0


def population_sd(total: Column, sum_sq: Column, n: Column) -> Column:
    """Compute the population standard deviation from the sum and sum of squares, so zero-valued rows can be omitted."""
    mean = total / n
    return F.sqrt(F.greatest(sum_sq / n - mean * mean, F.lit(0.0)))


def gi_star(
    neighbour_sum: Column, weight: Column, n: Column, mean: Column, sd: Column
) -> Column:
    """Compute Getis-Ord Gi* with binary weights (Ord and Getis, 1995). Returns null if the denominator is 0."""
    weight = weight.cast("double")
    n = n.cast("double")
    scale_factor = F.sqrt(F.try_divide(n * weight - weight * weight, n - 1))
    return F.try_divide(neighbour_sum - mean * weight, sd * scale_factor)


def legacy_score(
    neighbour_sum: Column, weight: Column, n: Column, mean: Column, sd: Column
) -> Column:
    """Compute the score used in older results. Only ``weight**2`` is divided by ``n - 1``, so it is not a z-score."""
    weight = weight.cast("double")
    n = n.cast("double")
    scale_factor = F.sqrt(n * weight - F.try_divide(weight * weight, n - 1))
    return F.try_divide(neighbour_sum - mean * weight, sd * scale_factor)


def normal_tail(score: Column) -> Column:
    """Compute the standard normal upper-tail probability of ``score``, to about twelve significant digits.

    Spark has no built-in error function, so this uses a Taylor series near 0 and Laplace's continued fraction in
    the tails, both evaluated from the innermost term outwards.
    """
    z = F.abs(score)
    terms = F.sequence(F.lit(_TAIL_TERMS), F.lit(1))
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = F.aggregate(terms, z, lambda acc, k: z + k / acc)
    tail = F.when(z < _TAIL_METHOD_THRESHOLD, 0.5 - density * z * series).otherwise(
        density / continued_fraction
    )
    return F.when(score >= 0, tail).otherwise(1 - tail)
