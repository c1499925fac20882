"""Shared streaming utilities: file sources, checkpointed micro-batches and incremental refresh."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.session import configure_task_sizes
from stationcast.sources import filesystem
from stationcast.sources.keyed_table import DEFAULT_PERIOD, KeyedTable
from stationcast.sources.tables import SCHEMAS
from stationcast.sources.workspace import scratch_block

PERIOD_SETTING = "spark.stationcast.partitionPeriod"

_COARSER_PERIOD = {
    "day": "month",
    "week": "quarter",
    "month": "year",
    "quarter": "year",
    "year": "year",
}


def read_file_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the named table's declared schema."""
    if filesystem.exists(spark, path):
        configure_task_sizes(spark, filesystem.describe_path(spark, path)["n_bytes"])
    if filesystem.is_file(spark, path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        file_name = filesystem.base_name(path)
        path = f"{path.removesuffix(file_name)}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def combine(*streams: DataFrame) -> DataFrame:
    """Union streams by column name, so that they share a checkpoint and their tables have one writer."""
    combined_df, *other_dfs = streams
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df


class PersistentStream(ABC):
    """Base class for streams that store their checkpoint, inputs and results under one ``folder``.

    Tables are partitioned by the period in the session's ``PERIOD_SETTING``, which defaults to month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored tables with a micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "10 minutes") or else as ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        day: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table stored in this stream's folder."""
        period = self.spark.conf.get(PERIOD_SETTING, DEFAULT_PERIOD)
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, order_by, day, period
        )

    def summary_table(
        self, name: str, schema: str, keys: Sequence[str], day: str
    ) -> KeyedTable:
        """Return a table for aggregated readings, with coarser partitions to avoid small files."""
        table = self.table(name, schema, keys, day=day)
        return replace(table, period=_COARSER_PERIOD[table.period])

    def _run_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_block(self.spark):
            self.apply(batch_df)


def refresh_results(
    result_table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    input_table: KeyedTable,
    affected_scope: DataFrame,
    input_scope: DataFrame | None = None,
) -> None:
    """Refresh ``result_table`` to match ``transform(input_table)``, recomputing only ``affected_scope``.

    Pass ``input_scope`` if the affected results depend on a wider range of inputs. A table that has
    never been written gets a full refresh, which for the first batch is the same work without joins.
    """
    if result_table.is_new():
        result_table.upsert(transform(input_table.read()))
    else:
        result_table.sync(
            affected_scope,
            transform(
                input_table.read(affected_scope if input_scope is None else input_scope)
            ),
        )


def with_adjacent_day(scope: DataFrame, day: str, offset: int) -> DataFrame:
    """Expand a scope to include the day after (``offset=1``) or before (``offset=-1``) each of its days."""
    return scope.withColumn(
        day, F.explode(F.array(day, F.date_add(day, offset)))
    ).distinct()
