"""Degree days and whole-degree ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREE_DAY_BASE_F = 65.0

# Added before flooring, so floating-point error cannot round a whole-number sum down by one.
ROUNDING_TOLERANCE = 1e-9


def degree_days(mean_temperature: Column) -> dict[str, Column]:
    """Return heating (``hdd``) and cooling (``cdd``) degree days; both are null if the temperature is null."""
    return {
        "hdd": _positive_part(DEGREE_DAY_BASE_F - mean_temperature),
        "cdd": _positive_part(mean_temperature - DEGREE_DAY_BASE_F),
    }


def in_range(temperature: Column, low: Column, high: Column) -> Column:
    """Check whether a temperature is between ``low`` and ``high``, inclusive. A null bound means unbounded."""
    return (low.isNull() | (temperature >= low)) & (
        high.isNull() | (temperature <= high)
    )


def _positive_part(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)
