import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.offsets import with_offsets
from stationcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_preserves_columns, documents, collect_sorted_tuples


def brute_force_min_capacity(sizes, n_shards):
    """Return the minimum possible size of the largest shard by trying every split point."""
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(n + 1))
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def shard_sizes(rows, size_col):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    totals = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        totals[row.shard] += row[size_col]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return totals


@pytest.mark.parametrize(
    "n_shards, hot_rows, page_size", [(7, 0, 256), (16, 150, 1024), (1, 0, 64)]
)
def test_minimizes_largest_shard_size(spark, set_option, n_shards, hot_rows, page_size):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(n_shards)
    groups = [f"{rng.randrange(120):03d}" for _ in range(300)] + ["060"] * hot_rows
    rows = [
        (doc_id, group, rng.choice([1, 5, 40, 300]))
        for doc_id, group in enumerate(groups)
    ]
    docs = documents(spark, rows, ", weight bigint")
    sharded_rows = assign_shards(
        docs, n_shards, F.col("text"), F.col("weight"), page_size=page_size
    ).collect()
    group_sizes = [
        sum(weight for _, row_group, weight in rows if row_group == group)
        for group in sorted(set(groups))
    ]
    totals = shard_sizes(sharded_rows, "weight")
    assert sorted(totals) == list(range(n_shards))
    assert max(totals.values()) == brute_force_min_capacity(group_sizes, n_shards)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(group_sizes)
    ordered_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in ordered_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )


def test_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark,
        [(1, None), (None, None), (2, ""), (3, "a"), (3, "a"), (4, "b" * 3_000_000)],
    )
    sharded_df = assign_shards(docs, 16, F.col("text"), F.length("text"))
    assert_preserves_columns(sharded_df, docs, "shard", "slot")
    expected = [(0, 0, None), (0, 1, 1), (1, 0, 2), (2, 0, 3), (2, 1, 3), (3, 0, 4)]
    assert collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id") == expected
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "shards")), "shard", "slot", "doc_id"
        )
        == expected
    )
    assert (
        assign_shards(documents(spark, []), 16, F.col("text"), F.lit(1)).collect() == []
    )


def test_offsets_are_contiguous_across_range_partitions_with_tied_keys(
    spark, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets_df = with_offsets(
        spark.range(900).selectExpr("id div 600 AS key", "2 AS amount"),
        ["key"],
        {"at": "amount"},
    )
    assert sorted(offsets_df.select("key", "at").collect()) == [
        (n // 600, 2 * n) for n in range(900)
    ]


def test_query_balances_bytes_and_colocates_identical_texts(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read(spark, sample_dir, "documents").collect()
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    totals = shard_sizes(rows, "size")
    assert len(totals) == 16 and max(totals.values()) < 1.25 * min(totals.values())
