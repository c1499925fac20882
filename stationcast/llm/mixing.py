"""Mix sources to target weights using Poisson resampling.

A source that should supply ``share`` of the output repeats its documents ``share * output / size``
times on average. Each document's copy count is sampled from a Poisson distribution with that mean by
evaluating the inverse CDF at a hash of the document. This is deterministic across tasks and retries
without coordination, and avoids shuffling documents by source.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import pack_row_struct, unpack_row_struct, to_utf8_bytes
from stationcast.operators.joins import join_lookup
from stationcast.sources.workspace import materialize
from stationcast.tasks import task_count

Weights = Mapping[str, float] | Column

_COPIES_PER_RUN = 64
_PARTITION_BYTES = 2**27


def temperature_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 keeps the input proportions, 0 weights all equally."""
    return F.pow("size", F.lit(exponent))


def compute_repetition_rates(
    docs: DataFrame, weights: Weights, output_bytes: int | None = None
) -> DataFrame:
    """Return the ``size``, target ``share`` and required mean repetition ``rate`` for each ``source``.

    A document's size is its UTF-8 byte length plus one. ``weights`` is either a mapping from source to
    weight (missing sources get 0) or an expression over ``source`` and ``size``. Weights are normalized
    to sum to 1 over the sources present. ``output_bytes`` defaults to the input size.
    """
    if isinstance(weights, Mapping):
        entries = [
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
        weights = F.try_element_at(
            F.create_map(*entries).cast("map<string, double>"), F.col("source")
        )
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(to_utf8_bytes("text")) + 1).alias("size")
    )
    sources = materialize(
        sizes.withColumn("weight", F.coalesce(weights.cast("double"), F.lit(0.0)))
    )
    total_size, total_weight, min_weight = sources.agg(
        F.sum("size"), F.sum("weight"), F.min("weight")
    ).first()
    if total_size and not (min_weight >= 0 and math.isfinite(total_weight)):
        raise ValueError("Weights must be finite and not negative")
    share = F.col("weight") / (total_weight or 1.0)
    rate = (
        share
        * F.lit(total_size if output_bytes is None else output_bytes)
        / F.col("size")
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Weights, output_bytes: int | None = None, seed: int = 42
) -> DataFrame:
    """Resample and globally shuffle the documents, adding a 0-based ``copy`` index and a ``shuffle_key``.

    Partitions, and the rows within them, are in ascending order of ``shuffle_key``. The result depends
    only on the rows and the seed. A null source is treated as a separate source, a null text as zero
    bytes, and a null id is hashed like any other. Rows with the same id and text get the same random
    draw. The result is empty if the input is empty or all weights are 0. Input columns are preserved,
    except that existing ``copy`` and ``shuffle_key`` columns are replaced.
    """
    rates = compute_repetition_rates(docs, weights, output_bytes)
    expected_bytes, max_rate = rates.agg(
        F.sum(F.col("rate") * F.col("size")), F.max("rate")
    ).first()
    n_partitions = max(
        task_count(docs.sparkSession),
        math.ceil((expected_bytes or 0) / _PARTITION_BYTES),
    )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source")
    seeded = pack_row_struct(
        docs, source=source_key, draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    with_rates = join_lookup(
        seeded, rates.select(source_key.alias("source"), "rate"), ["source"], "draw"
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    with_counts = with_rates.withColumn(
        "last_copy", _poisson_counts(F.col("rate"), uniform) - 1
    )

    run_starts = F.sequence(F.lit(0), "last_copy", F.lit(_COPIES_PER_RUN))
    runs = with_counts.withColumn(
        "run", F.explode(F.when(F.col("last_copy") >= 0, run_starts))
    )
    if (max_rate or 0) > _COPIES_PER_RUN:
        # Avoid skew: the few tasks reading a small, heavily upsampled source would otherwise write all its copies.
        runs = runs.repartition(n_partitions, "draw", "run")
    copies = runs.withColumn(
        "copy",
        F.explode(
            F.sequence("run", F.least(F.col("run") + _COPIES_PER_RUN - 1, "last_copy"))
        ),
    ).select(
        "row",
        "copy",
        F.shiftrightunsigned(F.xxhash64("draw", "copy"), 1).alias("shuffle_key"),
    )

    # The key is uniform, so its high bits give balanced range partitions without a global sort's sampling pass.
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 32) * n_partitions, 31
    ).cast("int")
    shuffled = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return unpack_row_struct(shuffled, "copy", "shuffle_key")


def poisson_quantiles(mean: float, probabilities: np.ndarray) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF reaches each probability."""
    if mean == 0:
        return np.zeros(len(probabilities), np.int64)
    # The tail mass beyond this distance from the mean is below double precision.
    half_width = 12 * math.sqrt(mean) + 30
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_masses = np.concatenate([[0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probabilities)]


def _poisson_counts(mean: Column, probability: Column) -> Column:
    @F.arrow_udf("bigint")
    def invert_poisson(means: pa.Array, probabilities: pa.Array) -> pa.Array:
        means = means.to_numpy()
        probabilities = probabilities.to_numpy()
        counts = np.zeros(len(means), np.int64)
        for mean in np.unique(means):
            counts[means == mean] = poisson_quantiles(
                mean, probabilities[means == mean]
            )
        return pa.array(counts)

    return invert_poisson(mean, probability)
