"""Error metrics, weighted means and the normal distribution."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.numbers import clamp

# Minimum standard deviation for pricing, in degrees Fahrenheit, so constant values do not imply certainty.
MIN_SIGMA = 0.1

# Scale and coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def mae(error: Column | str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def error_metrics(error: Column | str) -> list[Column]:
    """Return aggregate expressions for ``n_errors``, ``bias``, ``mae`` and ``rmse``."""
    return [
        F.count(error).alias("n_errors"),
        F.avg(error).alias("bias"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
    ]


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of non-null values (null if there are none)."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 7.5e-8."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail = polynomial * F.exp(-0.5 * z * z) / math.sqrt(math.tau)
    return 0.5 + F.signum(z) * (0.5 - tail)


def rounded_range_probability(
    low: Column, high: Column, mu: Column, sigma: Column
) -> Column:
    """Return the probability that a normally distributed temperature rounds to an integer in ``[low, high]``.

    A null bound is treated as unbounded. Returns 0 if ``low > high``.
    """
    upper_cdf = F.coalesce(normal_cdf((high + 0.5 - mu) / sigma), F.lit(1.0))
    lower_cdf = F.coalesce(normal_cdf((low - 0.5 - mu) / sigma), F.lit(0.0))
    return clamp(upper_cdf - lower_cdf, 0.0, 1.0)
