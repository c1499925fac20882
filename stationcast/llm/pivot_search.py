"""Exact top-k inner product search with pivot-based candidate pruning.

Every vector stores its Euclidean distance to each pivot. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance between
them, so ``(|q|^2 + |x|^2 - bound^2) / 2`` is an upper bound on their inner product. Candidates are
scored in descending order of upper bound until it falls below the k-th best score (Mico, Oncina and
Vidal, 1994).

Rows and queries are partitioned into blocks of bounded size. A task searches one block of rows for one
block of queries and emits k results per query, so neither side is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.sources.workspace import materialize

BLOCK_VALUES = 2**19

_MIN_BLOCK_ROWS = 1024
# Conservative limits on the relative rounding error of a stored distance and of a score's upper bound.
_DISTANCE_ERROR, _CEILING_ERROR = 1e-6, 1e-9
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


@dataclass(frozen=True)
class PivotIndex:
    """Pivot vectors and the indexed ``rows``, with ``vec_id``, ``vector`` and ``distances`` to each pivot."""

    pivots: np.ndarray
    rows: DataFrame


def quantize(embedding_col: str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding_col, quantize_component)


def build_index(
    vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 2048
) -> PivotIndex:
    """Build a pivot index from the ``vec_id`` and integer ``vector`` columns; other columns are ignored.

    Pivots are selected farthest-first from at most ``sample_rows`` rows and affect only performance.
    A row is dropped if its id, its vector or any component is null, or if its squared norm reaches
    2^62, where scores could overflow. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors, including empty ones, are treated as zero-padded.
    """
    rows = materialize(_clean_vectors(vectors))
    _, dim = _shape(rows)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(
        min(sample_rows, max(BLOCK_VALUES // dim, 1))
    )
    pivots = _select_pivots(
        _to_padded_matrix(sample.toArrow()["vector"].combine_chunks(), dim), n_pivots
    )
    return PivotIndex(
        pivots, materialize(rows.withColumn("distances", _pivot_distances(pivots)))
    )


def search_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries use the same schema and cleaning rules as the input to ``build_index``. Ties are broken by
    smallest id. The result is empty if there are no rows or no queries. ``block_values`` sets the number
    of vector components per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(
        _clean_vectors(queries).withColumn("distances", _pivot_distances(index.pivots))
    )
    (n_rows, row_dim), (n_queries, query_dim) = _shape(index.rows), _shape(queries)
    dim = max(row_dim, query_dim)
    rows_per_block = max(block_values // max(dim, len(index.pivots)), 1)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        math.ceil(n_rows / rows_per_block), min(cores, n_rows // _MIN_BLOCK_ROWS), 1
    )
    n_query_blocks = max(
        math.ceil(n_queries / min(rows_per_block, max(block_values // k, 1))), 1
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        )
        replicated = bucketed.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        keyed = replicated.select(
            *df.columns, F.expr(f"query_block * {n_row_blocks} + row_block AS cell")
        )
        return keyed.repartition(
            min(4 * n_row_blocks * n_query_blocks, 64 * cores), "cell"
        ).groupBy("cell")

    def search_block_pair(row_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not (row_table.num_rows and query_table.num_rows):
            return _RESULT_SCHEMA.empty_table()
        matches, _ = search_block(
            Block(row_table, dim), Block(query_table, dim), k, skip_own_id
        )
        return pa.table(list(matches.T), _RESULT_SCHEMA)

    candidates = (
        group_by_block_pair(
            index.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        .cogroup(
            group_by_block_pair(
                queries, "query_block", n_query_blocks, "row_block", n_row_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Block:
    """A block of indexed rows as NumPy arrays: ids, vectors, squared norms and pivot distances."""

    def __init__(self, rows: pa.Table, dim: int):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(rows["vector"].combine_chunks(), dim)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors).astype(float)
        self.distances = (
            rows["distances"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(self.ids), -1)
        )


def search_block(
    rows: Block, queries: Block, k: int, skip_own_id: bool
) -> tuple[np.ndarray, int]:
    """Return the block's top-k ``(query_id, vec_id, score)`` per query, and the number of candidates scored."""
    # Single precision is faster, and exact as long as no partial sum can reach 2^24.
    exact_dtype = (
        np.float32 if max(rows.norms.max(), queries.norms.max()) < 2**24 else np.int64
    )
    vectors = rows.vectors.astype(exact_dtype)
    distances_by_pivot = rows.distances.T.copy()
    tolerance = _DISTANCE_ERROR * float(
        distances_by_pivot.max() + queries.distances.max()
    )
    diffs = np.empty_like(distances_by_pivot)
    matches = []
    n_scored = 0
    for query_id, query, squared_norm, query_distances in zip(
        queries.ids,
        queries.vectors.astype(exact_dtype),
        queries.norms,
        queries.distances,
    ):
        np.abs(
            np.subtract(distances_by_pivot, query_distances[:, None], out=diffs),
            out=diffs,
        )
        distance_lower_bounds = np.maximum(
            diffs.max(axis=0).astype(float) - tolerance, 0
        )
        score_upper_bounds = (
            (squared_norm + rows.norms) * (1 + _CEILING_ERROR)
            - distance_lower_bounds**2
        ) / 2
        candidates = np.argsort(-score_upper_bounds)
        if skip_own_id:
            candidates = candidates[rows.ids[candidates] != query_id]
        ids = scores = np.empty(0, np.int64)
        threshold, batch_size = -math.inf, 2 * k
        while len(candidates) and score_upper_bounds[candidates[0]] >= threshold:
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            batch = batch[score_upper_bounds[batch] >= threshold]
            batch_scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            n_scored += len(batch)
            keep_mask = batch_scores >= threshold
            ids = np.append(ids, rows.ids[batch[keep_mask]])
            scores = np.append(scores, batch_scores[keep_mask])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
        matches.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
    return np.concatenate(matches), n_scored


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _shape(df: DataFrame) -> tuple[int, int]:
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 1


def _to_padded_matrix(vectors: pa.ListArray, min_dim: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least ``min_dim`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _pivot_distances(pivots: np.ndarray) -> Column:
    @F.arrow_udf("array<float>")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        dim = vectors.value_lengths().to_numpy().max(initial=pivots.shape[1])
        padded_pivots = np.pad(pivots, ((0, 0), (0, dim - pivots.shape[1])))
        distances = np.empty((len(vectors), len(pivots)), np.float32)
        batch_size = max(BLOCK_VALUES // dim, 1)
        for start in range(0, len(vectors), batch_size):
            matrix = _to_padded_matrix(vectors.slice(start, batch_size), dim).astype(
                float
            )
            for column, pivot in enumerate(padded_pivots):
                distances[start : start + batch_size, column] = np.linalg.norm(
                    matrix - pivot, axis=1
                )
        return pa.FixedSizeListArray.from_arrays(distances.ravel(), len(pivots)).cast(
            pa.list_(pa.float32())
        )

    return pivot_distances("vector")
