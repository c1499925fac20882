"""Helpers for reshaping DataFrames without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_cases(
    label_col: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per case, with its key in ``label_col`` and its columns.

    Works like ``unpivot`` with multiple value columns. All cases must have the same column names.
    """
    structs = [
        F.struct(F.lit(key).alias(label_col), *alias_columns(columns))
        for key, columns in cases.items()
    ]
    return F.inline(F.array(*structs))
