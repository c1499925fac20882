"""Partition ordered groups of rows into shards, minimizing the size of the largest shard.

Spark computes a cumulative offset for each row in group order. A binary search then finds the minimum
capacity at which greedy packing fits all rows. Each greedy step needs only the group boundary next
to one offset, so the search fetches just the pages around its split points. Driver memory therefore
scales with the number of shards, not the number of rows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import pack_row_struct, unpack_row_struct
from stationcast.llm.offsets import with_offsets
from stationcast.sources.workspace import materialize

PAGE_SIZE = 2**18

_PAGES_PER_FETCH = 128
_SPARE_PAGES = 256


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    order_by: Sequence[str] = ("doc_id",),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, keeping groups intact and in ascending order.

    Subject to the minimum capacity, each split is as close as possible to an even share of the
    remaining size. Slots are contiguous and ordered by ``group``, then ``order_by``; ties, such as
    duplicate rows, are ordered arbitrarily. Nulls sort first and form one group. Sizes that are null
    or below 1 count as 1. With too few groups some shards are empty, and empty input returns no rows.
    Existing ``shard`` and ``slot`` columns are replaced. Other columns are preserved, but are sorted
    and materialized too, so pass only those needed.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = F.greatest(size.cast("bigint"), F.lit(1))
    sized_rows = pack_row_struct(
        df, group=group, place=F.struct(*order_by), size=size, one=F.lit(1)
    )
    rows_with_offsets = with_offsets(
        sized_rows, ["group", "place"], {"start": "size", "rank": "one"}
    )
    groups = rows_with_offsets.groupBy("group").agg(
        F.min("start").alias("start"),
        F.expr("max(start + size) AS stop"),
        F.min("rank").alias("rank"),
    )
    groups = materialize(groups.drop("group").orderBy("start"))

    split_points = _GroupBoundaries(groups, page_size).minimax_cuts(n_shards)
    rank_by_offset = dict(
        groups.filter(F.col("start").isin(split_points))
        .select("start", "rank")
        .collect()
    )
    first_ranks = np.array([rank_by_offset.get(offset, 0) for offset in split_points])

    @F.arrow_udf("shard int, slot bigint")
    def assign_shard_and_slot(starts: pa.Array, row_ranks: pa.Array) -> pa.Array:
        shards = (
            np.searchsorted(split_points, starts.to_numpy(), side="right").astype(
                np.int32
            )
            - 1
        )
        slots = row_ranks.to_numpy() - first_ranks[shards]
        return pa.StructArray.from_arrays([shards, slots], ["shard", "slot"])

    sharded_df = rows_with_offsets.select(
        "row", assign_shard_and_slot("start", "rank").alias("place")
    ).select("row", "place.*")
    return unpack_row_struct(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows to a new Parquet folder, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


class _GroupBoundaries:
    """Group boundary offsets, loaded page by page from a DataFrame of ``start`` and ``stop`` values."""

    def __init__(self, groups: DataFrame, page_size: int):
        self.groups, self.page_size = groups, page_size
        total, largest = groups.selectExpr(
            "max(stop)", "max(struct(stop - start, start))"
        ).first()
        self.total, (self.largest_group, self.largest_at) = total or 0, largest or (
            0,
            0,
        )
        self.pages: dict[int, np.ndarray] = {}
        self.touched: set[int] = set()

    def minimax_cuts(self, n_shards: int) -> list[int]:
        """Return the shard start offsets that minimize the largest shard size."""
        even_share = -(-self.total // n_shards)
        low = max(even_share, self.largest_group)
        high = even_share + self.largest_group
        while low < high:
            capacity = (low + high) // 2
            split_points = self._exactly(
                partial(self._fill_greedily, n_shards, capacity)
            )
            if split_points[-1] == self.total:
                high = max(stop - start for start, stop in pairwise(split_points))
            else:
                low = capacity + 1
        return self._exactly(partial(self._cut_evenly, n_shards, high))

    def _fill_greedily(self, n_shards: int, capacity: int) -> list[int]:
        split_points = [0]
        for _ in range(n_shards):
            split_points.append(self._around(split_points[-1] + capacity)[0])
        return split_points

    def _cut_evenly(self, n_shards: int, capacity: int) -> list[int]:
        # The last k shards start earliest when packed greedily, and latest when each holds one group.
        earliest_starts = [self.total]
        latest_starts = [self.total]
        for _ in range(n_shards - 1):
            earliest_starts.append(self._around(earliest_starts[-1] - capacity)[1])
            latest_starts.append(self._around(latest_starts[-1] - 1)[0])
        split_points = [0]
        for remaining_shards in range(n_shards - 1, 0, -1):
            start = split_points[-1]
            target_size = (self.total - start) // (remaining_shards + 1)
            if start < self.largest_at:
                # A group far above the target size fills its own shard, leaving less for the others.
                target_size = min(
                    target_size,
                    (self.total - start - self.largest_group) // remaining_shards,
                )
            nearest = min(
                self._around(start + target_size),
                key=lambda boundary: abs(boundary - start - target_size),
            )
            candidate = max(
                min(nearest, latest_starts[remaining_shards]),
                earliest_starts[remaining_shards],
                self._around(start + 1)[1],
            )
            split_points.append(min(candidate, self._around(start + capacity)[0]))
        return split_points

    def _around(self, offset: int) -> tuple[int, int]:
        """Return an offset's floor and ceiling boundaries, or the offset itself for both on a cache miss."""
        offset = min(max(offset, 0), self.total)
        if offset in (0, self.total):
            return offset, offset
        self.touched.add(page := offset // self.page_size)
        boundaries = self.pages.get(page, [offset])
        return int(boundaries[bisect_right(boundaries, offset) - 1]), int(
            boundaries[bisect_left(boundaries, offset)]
        )

    def _exactly(self, compute_splits: Callable[[], list[int]]) -> list[int]:
        """Rerun ``compute_splits``, batch-fetching missing pages, until it has no cache misses."""
        while True:
            self.touched = set()
            split_points = compute_splits()
            missing_pages = sorted(self.touched - self.pages.keys())
            if not missing_pages:
                return split_points
            for page in [page for page in self.pages if page not in self.touched][
                :-_SPARE_PAGES
            ]:
                del self.pages[page]
            for pages in batched(missing_pages, _PAGES_PER_FETCH):
                self._fetch(pages)

    def _fetch(self, pages: Sequence[int]) -> None:
        page_ranges = {
            page: (page * self.page_size, (page + 1) * self.page_size) for page in pages
        }
        overlap_predicate = " OR ".join(
            f"(stop > {low} AND start < {high})" for low, high in page_ranges.values()
        )
        starts, stops = map(
            np.asarray,
            self.groups.filter(overlap_predicate)
            .select("start", "stop")
            .toArrow()
            .columns,
        )
        for page, (low, high) in page_ranges.items():
            overlaps_page = (stops > low) & (starts < high)
            self.pages[page] = np.union1d(starts[overlaps_page], stops[overlaps_page])
