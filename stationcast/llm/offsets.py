"""Globally ordered prefix sums, computed without moving all rows to a single partition."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.sources.workspace import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[str], value_cols: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums. ``value_cols`` maps each output column to the input column to sum.

    Rows are range-partitioned, sorted and summed within each partition, then joined to a table of
    per-partition base offsets. Ties in ``order_by`` are ordered arbitrarily and may span partitions.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(value_cols, 0)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for offset_col, value_col in value_cols.items():
                values = columns[value_col].to_numpy().astype(np.int64)
                columns[offset_col] = pa.array(
                    running_totals[offset_col] + values.cumsum() - values
                )
                running_totals[offset_col] += values.sum()
            yield pa.record_batch(list(columns.values()), schema=batch.schema)

    partitioned = (
        materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
        .repartitionByRange(*order_by, "_tie")
        .sortWithinPartitions(*order_by, "_tie")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                **dict.fromkeys(value_cols, F.lit(0).cast("bigint")),
            }
        )
        .drop("_tie")
    )
    local_offsets = materialize(
        partitioned.mapInArrow(sum_within_partition, partitioned.schema)
    )
    totals = {
        f"_{offset_col}": F.sum(value_col)
        for offset_col, value_col in value_cols.items()
    }
    base_offsets = local_offsets.groupBy("_range").agg(
        *(
            (F.sum(total).over(Window.orderBy("_range")) - total).alias(name)
            for name, total in totals.items()
        )
    )
    return local_offsets.join(F.broadcast(base_offsets), "_range").select(
        *df.columns,
        *(
            (F.col(offset_col) + F.col(f"_{offset_col}")).alias(offset_col)
            for offset_col in value_cols
        ),
    )
