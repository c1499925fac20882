"""Many-to-one join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 1024
_ROWS_PER_SALT = 128
_HASH_BITS = 2**24


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one or a few rows per key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted by hashing the
    ``salt_by`` column, and only their lookup rows are replicated, at most once per 128 input rows.
    Counting keys takes an extra pass unless ``key_counts`` supplies the key columns and ``count``.
    ``how`` must be an inner join or one of the left join types.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    hot_keys = F.broadcast(
        _find_hot_keys(
            df.groupBy(*keys).count() if key_counts is None else key_counts, keys
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top keys and their salt counts (``_salts``). Any key past the limit has under 0.1% of rows."""
    max_salts = 4 * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = F.least(F.floor(F.col("count") / _ROWS_PER_SALT), F.lit(max_salts)).cast(
        "int"
    )
    return (
        key_counts.filter(F.col("count") >= 2 * _ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("_salts"))
    )


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with no matching key in ``other`` in the scan stage, using a broadcast semi join.

    This is only an optimization ahead of a later join, so it is skipped if the keys are too large to broadcast.
    """
    distinct_keys = other.select(*keys).distinct()
    if not fits_broadcast(distinct_keys):
        return df
    return df.join(F.broadcast(distinct_keys), list(keys), "left_semi")


def split_by_possible_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a key in ``other`` and rows that cannot.

    Only a 16-million-bit, single-hash Bloom filter is broadcast, regardless of the size of ``other``.
    The more bits are set, the more false positives the first DataFrame contains.
    """
    index = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BITS))
    word = F.shiftright(index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (index % 64).cast("int"))
    bloom_filter = other.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.join(F.broadcast(bloom_filter), word == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")
