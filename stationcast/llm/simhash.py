"""Detect near-duplicate documents with SimHash, using pigeonring filtering for an exact search.

Split the 64 bits into ``m = max_distance + 1`` segments on a ring. If two fingerprints differ in at
most ``max_distance`` bits, then from some start segment every chain of ``l`` consecutive segments
contains at most ``l * max_distance / m`` differing bits (Qin and Xiao, 2018). The first two
thresholds, 0 and 1, define the shuffle key: the start segment and one half of the next must match.
Longer chains prune a bucket's candidate pairs before the full Hamming distance check.

Fingerprints are deduplicated before the search, oversized buckets are split on their remaining
bits, and tasks emit only a spanning forest of their edges. This bounds the group size in each task
while preserving connectivity between groups.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_spanning_edges,
)
from stationcast.llm.deletions import apply_deletions, source_block_id
from stationcast.llm.documents import (
    limit_arrow_batch_size,
    pack_row_struct,
    document_key,
    unpack_row_struct,
    to_utf8_bytes,
    iter_word_chunks,
)
from stationcast.operators.joins import join_lookup
from stationcast.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 2048

_BITS = 64
_HASH_SEED = 42
_BUCKET_KEYS = ["start", "mask", "bits"]


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash as a bigint: the bitwise majority of its word shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Text shorter than a shingle is
    treated as one shingle. Null text, or text without words, has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text_col))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Null and empty texts all have fingerprint 0 and so form one group. Duplicate rows are preserved.
    Rows with a null id are matched like any other, and a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "root"
    )
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    groups = materialize(groups.filter("count > 1"))
    return join_lookup(
        members, groups, ["root"], "doc_id", "left", key_counts=groups
    ).select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last, and the text hash breaks ties. Among rows with the same id and text, an
    arbitrary one is kept. Null and empty texts form one group. Empty input returns no rows.
    """
    assignments = _assign_groups(
        docs, shingle_words, max_distance, source_block_id(docs)
    )
    members = materialize(assignments.groupBy("root", "key").count())
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    groups = members.groupBy("root").agg(
        canonical_key.alias("first"), F.sum("count").alias("count")
    )
    groups = materialize(groups.filter("count > 1"))
    duplicate_keys = materialize(
        join_lookup(members, groups.drop("count"), ["root"], "key", key_counts=groups)
        .filter("key != first OR count > 1")
        .selectExpr("key", "key = first AS keep_one")
    )
    deduplicated = apply_deletions(
        docs,
        assignments.select("key", "block")
        .distinct()
        .join(duplicate_keys, "key", "left_semi"),
    )
    keys_to_restore = duplicate_keys.filter("keep_one")
    if not keys_to_restore.isEmpty():
        exact_duplicates = pack_row_struct(docs, key=document_key()).join(
            keys_to_restore, "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return unpack_row_struct(deduplicated)


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest in its connected component.

    ``max_bucket_rows`` limits how many fingerprints are compared together and does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15 bits")
    ring = _SegmentRing(max_distance)
    keys = [
        F.struct(
            F.lit(start).cast("bigint").alias("start"),
            F.lit(mask).cast("bigint").alias("mask"),
        )
        for start, mask in ring.key_masks()
    ]
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    entries = distinct_fingerprints.select(F.inline(F.array(*keys)), "fingerprint")
    # A bucket with only max_distance unmasked bits cannot be split, but has at most 2**max_distance members.
    buckets = _build_bounded_buckets(
        entries, ring, max(max_bucket_rows, 2**max_distance)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_edges(
            pairs
            for rows in _align_batches_to_buckets(batches)
            for pairs in ring.close_pairs(rows)
        )

    edges = (
        buckets.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(_BITS, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        shingle_count += len(bits)
    if words and not shingle_count:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), _HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    block_id: Column | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``block`` and ``fingerprint``, plus its group's ``root`` fingerprint."""
    limit_arrow_batch_size(docs)
    projected = docs.select(
        document_key(),
        F.lit(block_id).cast("bigint"),
        fingerprint("text", shingle_words),
    )
    fingerprints = materialize(projected.toDF("key", "block", "fingerprint"))
    with_roots = join_lookup(
        fingerprints,
        hamming_components(fingerprints, max_distance),
        ["fingerprint"],
        "key",
        "left",
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


class _SegmentRing:
    """Pigeonring segments, chain masks and chain thresholds for a maximum Hamming distance."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = np.array_split(np.arange(_BITS), max_distance + 1)
        n_segments = len(self.segments)
        wrapped_segments = self.segments * 2
        self.chains = [
            (
                np.array(
                    [
                        _build_bitmask(
                            np.concatenate(wrapped_segments[start : start + length])
                        )
                        for start in range(n_segments)
                    ]
                ),
                length * max_distance // n_segments,
            )
            for length in range(2, n_segments)
        ]

    def key_masks(self) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs. A viable two-segment chain matches on at least one of its masks."""
        next_segments = self.segments[1:] + self.segments[:1]
        masks = {
            (start, _build_bitmask([*segment, *half]))
            for start, (segment, next_segment) in enumerate(
                zip(self.segments, next_segments)
            )
            for half in np.array_split(next_segment, 2)
        }
        return sorted(masks)

    def finer_masks(self, mask: int) -> list[int]:
        """Return extended masks such that near-duplicates matching on ``mask`` match on at least one."""
        unmasked_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
        return [
            mask | _build_bitmask(part)
            for part in np.array_split(unmasked_bits, len(self.segments))
        ]

    def close_pairs(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield fingerprint pairs within ``max_distance`` in each sorted bucket, by increasing row gap."""
        starts = rows[:, 0].copy()
        fingerprints = rows[:, -1].copy()
        boundaries = _bucket_boundaries(rows)
        remaining = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(rows)
        )
        active = np.arange(len(rows))
        for gap in count(1):
            left = active = active[remaining[active] > gap]
            if not len(active):
                return
            diff_bits = fingerprints[left] ^ fingerprints[left + gap]
            for masks, threshold in self.chains:
                is_candidate = _popcount(diff_bits & masks[starts[left]]) <= threshold
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[_popcount(diff_bits) <= self.max_distance]
            if len(left):
                yield np.column_stack([fingerprints[left], fingerprints[left + gap]])


def _build_bounded_buckets(
    entries: DataFrame, ring: _SegmentRing, max_bucket_rows: int
) -> DataFrame:
    """Bucket ``(start, mask, fingerprint)`` rows by their masked bits, splitting until none is oversized."""

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        dict_encoded = masks.dictionary_encode()
        refined_masks = [
            ring.finer_masks(mask) for mask in dict_encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(dict_encoded.indices)

    levels = []
    while True:
        entries = entries.selectExpr(
            "start", "mask", "fingerprint & mask AS bits", "fingerprint"
        )
        oversized_buckets = materialize(
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, levels, entries)
        with_counts = materialize(
            join_lookup(
                entries,
                oversized_buckets,
                _BUCKET_KEYS,
                "fingerprint",
                "left",
                key_counts=oversized_buckets,
            )
        )
        levels.append(with_counts.filter("count IS NULL").drop("count"))
        refined_entries = with_counts.filter("count IS NOT NULL").withColumn(
            "mask", F.explode(refine_masks("mask"))
        )
        entries = materialize(
            refined_entries.select("start", "mask", "fingerprint").distinct()
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Convert sorted batches into matrices that end on bucket boundaries."""
    pending = np.empty((0, len(_BUCKET_KEYS) + 1), np.int64)
    for batch in batches:
        rows = np.concatenate([pending, np.column_stack(batch.columns)])
        complete, pending = np.split(rows, [_bucket_boundaries(rows)[-2]])
        yield complete
    yield pending


def _bucket_boundaries(rows: np.ndarray) -> np.ndarray:
    key_changed = (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.bitwise_or.reduce(np.left_shift(1, np.array(bits, np.int64))))


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
