"""Student's t distributions for forecast errors, a heavy-tailed alternative to the normal.

Maximum likelihood estimation takes hundreds of iterations, too many to run on the full dataset. Spark
first aggregates the errors into bins a thousandth of their spread wide, recording count, mean and
variance. Two points per bin preserve those moments, so the binned fit matches the full fit to at least
seven digits. The reported log density is then averaged over the original errors.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import log_scale_bin
from stationcast.operators.joins import join_lookup
from stationcast.operators.uncertainty import ERROR_GROUP
from stationcast.sources.workspace import materialize
from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)

_RESOLUTION = 2_048
_TOLERANCE = 1e-12
_MAX_SWEEPS = 10_000
_FIT_SCHEMA = """
    provider string, measure string, dof bigint, location double, scale double, log_peak double"""


def fit_student_t(errors: DataFrame, dofs: Sequence[int] = (3, 5, 10, 30)) -> DataFrame:
    """Fit location and scale per provider, measure and degrees of freedom, and flag the ``best`` fit.

    Degenerate groups, where a single value accounts for at least half of the errors, are excluded.
    """
    errors = materialize(
        errors.filter("error IS NOT NULL").select(*ERROR_GROUP, "error")
    )
    standardized_error = F.expr("(error - deciles[1]) / (deciles[2] - deciles[0])")
    bins = (
        join_lookup(
            errors, materialize(_select_valid_groups(errors)), ERROR_GROUP, "error"
        )
        .groupBy(
            *ERROR_GROUP, log_scale_bin(standardized_error, _RESOLUTION).alias("bin")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("error").alias("mean"),
            F.stddev_pop("error").alias("sd"),
        )
    )
    fits = bins.groupBy(*ERROR_GROUP).applyInArrow(
        lambda table: _fit_group(table, dofs), _FIT_SCHEMA
    )
    log_density = (
        "log_peak - (dof + 1) / 2 * log1p(pow((error - location) / scale, 2) / dof)"
    )
    likelihood_window = Window.partitionBy(*ERROR_GROUP).orderBy(
        F.desc("mean_log_density"), "dof"
    )
    return (
        join_lookup(errors, materialize(fits), ERROR_GROUP, "error")
        .groupBy(*ERROR_GROUP, F.col("dof").cast("int").alias("dof"))
        .agg(
            F.count("*").alias("n_errors"),
            F.max("location").alias("location"),
            F.max("scale").alias("scale"),
            F.expr(f"avg({log_density}) AS mean_log_density"),
        )
        .withColumn("best", F.row_number().over(likelihood_window) == 1)
    )


def fit_location_scale(
    values: np.ndarray, counts: np.ndarray, dof: int
) -> tuple[float, float]:
    """Fit maximum-likelihood location and scale by iterative reweighting (Kent, Tyler and Vardi, 1994)."""
    weights = counts
    location = math.inf
    scale = math.inf
    for _ in range(_MAX_SWEEPS):
        prev_params = (location, scale)
        location = np.average(values, weights=weights)
        squared_residuals = np.square(values - location)
        scale = math.sqrt(np.average(squared_residuals, weights=weights))
        if math.dist(prev_params, (location, scale)) <= _TOLERANCE * (
            scale + abs(location)
        ):
            return float(location), scale
        weights = counts / (dof + squared_residuals / scale**2)
    raise ArithmeticError(
        f"The fit with {dof} degrees of freedom did not converge in {_MAX_SWEEPS} sweeps"
    )


def _select_valid_groups(errors: DataFrame) -> DataFrame:
    """Return the non-degenerate groups with their approximate 1st, 5th and 9th ``deciles`` for binning."""
    valid_groups = (
        errors.groupBy(*ERROR_GROUP, "error")
        .count()
        .groupBy(*ERROR_GROUP, F.round("error", 6))
        .agg(F.sum("count").alias("n"))
        .groupBy(*ERROR_GROUP)
        .agg(F.expr("2 * max(n) < sum(n) AS varied"))
        .filter("varied")
    )
    deciles = F.percentile_approx("error", [0.1, 0.5, 0.9], 100).alias("deciles")
    return (
        errors.groupBy(*ERROR_GROUP)
        .agg(deciles)
        .join(valid_groups, list(ERROR_GROUP), "left_semi")
    )


def _fit_group(bins: pa.Table, dofs: Sequence[int]) -> pa.Table:
    group_key = bins.select(["provider", "measure"]).slice(0, 1).to_pylist()[0]
    counts, mean, sd = (bins[name].to_numpy() for name in ("n", "mean", "sd"))
    values = np.concatenate([mean - sd, mean + sd])
    fits = []
    for dof in dofs:
        location, scale = fit_location_scale(values, np.tile(counts, 2), dof)
        log_gamma_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        log_peak = log_gamma_ratio - math.log(scale * math.sqrt(dof * math.pi))
        fits.append(
            {
                **group_key,
                "dof": dof,
                "location": location,
                "scale": scale,
                "log_peak": log_peak,
            }
        )
    return pa.Table.from_pylist(fits)
