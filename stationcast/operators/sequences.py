"""Order-dependent operations that avoid sorting an entire station, or any other group, in one task."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.times import SECONDS_PER_DAY, period_index, utc_day
from stationcast.sources.workspace import materialize

SECTION_ROWS = 2**14
RANGE_ROWS = 2**18


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the latest ``n`` rows per key, ranked by the ``order`` columns.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    Sorting is fastest when the first key has the highest cardinality.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = df.withColumn("_recency", F.row_number().over(newest_first))
    return ranked.filter(f"_recency <= {n}").drop("_recency")


def time_ordered_window(series: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the ``series`` columns and ordered by ``ts``."""
    return Window.partitionBy(*series).orderBy("ts")


def has_neighbours(window: WindowSpec, n_preceding: int, n_following: int) -> Column:
    """Check that a reading has at least the given number of preceding and following rows in the window."""
    return F.isnotnull(F.lag("ts", n_preceding).over(window)) & F.isnotnull(
        F.lead("ts", n_following).over(window)
    )


def repartition_by_time_slice(df: DataFrame, days: int) -> DataFrame:
    """Add a ``_slice`` index for periods of ``days`` days, and repartition by station and slice.

    Rows are shuffled as one array per column, with timestamps encoded as offsets for better
    compression. Each array holds at most one Arrow batch, regardless of the slice's size.
    """
    keys = ["station_id", "_slice"]
    slice_seconds = days * SECONDS_PER_DAY
    start_micros = F.col("_slice") * (slice_seconds * 1_000_000)
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype == "timestamp" and name != "ts"
    ]
    offsets = {
        name: F.unix_micros(name) - F.unix_micros("ts") for name in timestamp_columns
    } | {"ts": F.unix_micros("ts") - start_micros}
    sliced = df.withColumn("_slice", period_index("ts", slice_seconds)).withColumns(
        offsets
    )
    value_columns = [name for name in sliced.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list") for name in value_columns])
            )
            yield from packed.rename_columns([*keys, *value_columns]).to_batches()

    dtypes = dict(sliced.dtypes)
    schema = [
        *(f"{name} {dtypes[name]}" for name in keys),
        *(f"{name} array<{dtypes[name]}>" for name in value_columns),
    ]
    return (
        sliced.sortWithinPartitions(*keys, "ts")
        .mapInArrow(pack_batches, ", ".join(schema))
        .repartition(*keys)
        .select(*keys, F.inline(F.arrays_zip(*value_columns)))
        .withColumn("ts", F.timestamp_micros(start_micros + F.col("ts")))
        .withColumns(
            {
                name: F.timestamp_micros(F.unix_micros("ts") + F.col(name))
                for name in timestamp_columns
            }
        )
    )


def with_time_ranges(df: DataFrame, slice_sizes: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_range``, a balanced partition ID that increases with ``_slice``. Also return the partition count.

    ``slice_sizes`` holds the row count ``n`` of each ``_slice``. It only affects balancing, and avoids
    the sampling scans of Spark's range partitioner. A slice spanning several ranges is split by station.
    """
    # An unpartitioned window is safe because the date range bounds this table's size.
    start_offset = F.sum("n").over(Window.orderBy("_slice")) - F.col("n")
    slice_offsets = materialize(
        slice_sizes.select("_slice", "n", start_offset.alias("_start"))
    )
    total_rows = slice_offsets.agg(F.sum("n")).first()[0] or 1
    rows_per_core = math.ceil(
        total_rows / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_range = min(max(rows_per_core, SECTION_ROWS), RANGE_ROWS)
    row_offset = F.col("_start") + F.pmod(
        F.xxhash64("station_id"), F.greatest("n", F.lit(1))
    )
    range_id = F.coalesce(F.floor(row_offset / rows_per_range), F.lit(0)).cast("int")
    with_range_ids = df.join(F.broadcast(slice_offsets), "_slice", "left").select(
        *df.columns, range_id.alias("_range")
    )
    return with_range_ids, math.ceil(total_rows / rows_per_range)


def with_neighbour_columns(
    readings: DataFrame,
    add_columns: Callable[[DataFrame, Sequence[str]], DataFrame],
    behind: int = 0,
    ahead: int = 0,
    slice_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add columns computed from neighbouring readings. ``ts`` must be unique within each station.

    ``add_columns(df, series)`` computes them over ``time_ordered_window(series)``, using at most
    ``behind`` preceding and ``ahead`` following rows. The result matches a single window per station.

    Readings are partitioned into time slices of ``behind + ahead`` days (at least one). The first
    pass runs per slice and computes the rows whose window frame fits inside it. The second pass
    computes the rest per station, using only rows near slice boundaries (at most two per calendar day).
    Both passes reuse the same shuffle. Rows from :func:`repartition_by_time_slice` keep their slices
    and skip that shuffle.

    If ``readings`` already has ``_slice``, passing its ``slice_sizes`` clusters each slice into a
    few partitions, ready for date-partitioned writes.
    """
    n_neighbours = max(behind + ahead, 1)
    slice_keys = ["station_id", "_slice"]
    sliced = readings
    if "_slice" not in readings.columns:
        sliced = readings.withColumn(
            "_slice", period_index("ts", n_neighbours * SECONDS_PER_DAY)
        )
    if slice_sizes is not None:
        sliced, n_ranges = with_time_ranges(sliced, slice_sizes)
        sliced = sliced.repartitionById(n_ranges, "_range")
        slice_keys.append("_range")
    slice_window = time_ordered_window(slice_keys)
    flagged = sliced.withColumns(
        {
            "_settled": has_neighbours(slice_window, behind, ahead),
            "_near_end": ~has_neighbours(slice_window, n_neighbours, n_neighbours),
        }
    )
    interior_rows = add_columns(flagged, slice_keys).filter("_settled")
    boundary_rows = add_columns(flagged.filter("_near_end"), ["station_id"]).filter(
        "NOT _settled"
    )
    if slice_sizes is not None:
        boundary_rows = boundary_rows.repartitionById(n_ranges, "_range")
    return interior_rows.unionByName(boundary_rows).drop(
        "_slice", "_range", "_settled", "_near_end"
    )


def with_sections(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``section`` ID that increases with ``order``, with at most ``SECTION_ROWS`` rows per section.

    Sections are split by row count rather than time, so even a burst at one timestamp is spread across sections.
    """
    materialized = materialize(df)
    sort_keys = [*order, F.xxhash64(*materialized.columns)]
    ordered = materialized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(
        ordered.withColumn(
            "section", F.expr(f"monotonically_increasing_id() div {SECTION_ROWS}")
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    section_column: str,
    order: str,
    amounts: Mapping[str, Column],
    multi_section_rows: DataFrame | None = None,
) -> DataFrame:
    """Add running totals of non-null ``amounts`` per key, ordered by ``(section_column, order)``.

    Each section is summed independently and then offset by the total of the key's preceding
    sections, so a task holds one section's rows or one row per section. The offsets need a second
    pass over ``df``, or over ``multi_section_rows`` if given, which must contain all rows of the
    keys that span several sections.
    """
    section_keys = [*keys, section_column]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(section_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*section_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_columns = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in amounts
    ]
    offsets = (
        (df if multi_section_rows is None else multi_section_rows)
        .groupBy(*section_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*section_keys, F.struct(*offset_columns).alias("_carried"))
    )
    totals = {
        name: F.coalesce(F.col("_carried")[name], F.lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    valid_rows = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in section_keys)
    )
    with_offsets = valid_rows.join(
        offsets, section_keys, "inner" if multi_section_rows is None else "left"
    )
    return with_offsets.withColumns(totals).drop("_carried")


def as_of_join(probes: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe row to the latest ``event`` for its key at or before its timestamp ``at``.

    ``events`` must have the join keys, ``at`` and an ``event`` struct that sorts chronologically.
    The tables are unioned and events are forward-filled within each section, falling back to the
    latest event from the preceding sections.
    """
    section_keys = [*keys, "section"]
    deduplicated_events = events.groupBy(*keys, "at").agg(F.max("event").alias("event"))
    combined = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        deduplicated_events, allowMissingColumns=True
    )
    sectioned = with_sections(combined, [*keys, "at", "_is_probe"])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        sectioned.groupBy(*section_keys)
        .agg(F.max("event").alias("event"))
        .select(
            *section_keys, F.max("event").over(preceding_window).alias("_inherited")
        )
    )
    return (
        sectioned.withColumn(
            "event",
            F.max("event").over(Window.partitionBy(*section_keys).orderBy("at")),
        )
        .filter("_is_probe")
        .join(prior_events, section_keys)
        .select(*probes.columns, F.coalesce("event", "_inherited").alias("event"))
    )


def with_time_position(readings: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number of each station's readings in time order."""
    by_day = readings.withColumn("_day", utc_day("ts"))
    numbered = with_running_totals(
        by_day, ["station_id"], "_day", "ts", {"position": F.lit(1)}
    )
    return numbered.drop("_day")


def preview(df: DataFrame, time_column: str, n: int) -> DataFrame:
    """Return the ``n`` earliest rows for display."""
    return df.orderBy(time_column, "station_id").limit(n)
