"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree with static counts. A text is assigned the language whose
tree would compress it to the fewest bits. Spark counts the n-grams; scoring requires no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import (
    limit_arrow_batch_size,
    pack_row_struct,
    chunked,
    returning_memory,
    unpack_row_struct,
    to_utf8_bytes,
)
from stationcast.sources.tables import create_small_dataframe
from stationcast.sources.workspace import materialize
from stationcast.tasks import map_concurrently

UNDETERMINED = "und"

_MAX_LANGUAGES = 1024
_BYTES_AT_ONCE = 2**19
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_MARKER = b"\xff"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """A static PPM model for one language, with method C escapes and full exclusion.

    An n-gram is a context plus the next byte, packed into an integer with that byte least significant.
    Every byte seen in a context was also seen in its suffix, so the exclusion adjustment at the suffix
    is the same for all bytes and is included in the context's escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels = []
        lower_order_ngrams = np.zeros(1, np.int64)
        lower_order_probs = np.full(1, 1 / 256)
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, parents, n_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(parents, level_counts) + n_symbols
            probs = level_counts / totals[parents]
            suffix_indices = np.searchsorted(
                lower_order_ngrams, _last_bytes(level_ngrams, depth)
            )
            remaining_mass = 1 - np.bincount(parents, lower_order_probs[suffix_indices])
            escape_bits = np.log2(
                np.maximum(remaining_mass, np.finfo(float).tiny) * totals / n_symbols
            )
            self.levels.append((level_ngrams, -np.log2(probs), contexts, escape_bits))
            lower_order_ngrams = level_ngrams
            lower_order_probs = probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, backing off to shorter contexts as needed."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, (level_ngrams, symbol_bits, contexts, escape_bits) in reversed(
            list(enumerate(self.levels))
        ):
            keys = _last_bytes(ngrams[pending], depth + 1)
            found, indices = _lookup_sorted(level_ngrams, keys)
            bits[pending[found]] += symbol_bits[indices]
            pending, keys = pending[~found], keys[~found]
            found, indices = _lookup_sorted(contexts, keys >> 8)
            bits[pending[found]] += escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, with contexts of up to ``order`` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_indices, offsets, ngrams in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            sorted_ngrams, ranks = np.unique(unique_ngrams, return_inverse=True)
            for lang_idx, tree in enumerate(self.trees.values()):
                symbol_bits = tree.code_lengths(sorted_ngrams)[ranks].take(codes)
                np.add.at(
                    bits[:, lang_idx],
                    text_indices,
                    np.add.reduceat(symbol_bits, offsets),
                )
        return bits


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 2**23,
    max_grams: int = 2**21,
) -> LanguageModel:
    """Fit a model on distinct ``text`` and ``lang`` pairs, ignoring rows where either is missing.

    Languages with more than ``sample_bytes`` of text are downsampled to about that size, selecting whole
    texts by hash. The model keeps at most ``max_grams`` of the most frequent highest-order n-grams,
    split evenly across languages. This bounds the size of the model sent to each task.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6 bytes")
    limit_arrow_batch_size(labelled_df)
    spark = labelled_df.sparkSession
    df = labelled_df.select(
        F.col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    )
    df = df.filter("lang IS NOT NULL AND length(text) > 0").withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    )
    sample_fraction = F.greatest(sample_bytes / F.sum(F.length("text")), F.min("draw"))
    fractions = sorted(
        df.groupBy("lang").agg(sample_fraction).limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(fractions) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    sample_df = df.join(
        F.broadcast(
            create_small_dataframe(spark, fractions, "lang string, share double")
        ),
        "lang",
    )
    sample_df = sample_df.filter("draw <= share").select("lang", "text").distinct()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from (
                counts for batch in batches for counts in _count_ngrams(batch, order)
            )

    partial_counts = sample_df.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )

    def build_tree(language: str) -> ContextTree:
        lang_counts = counts.filter(F.col("lang") == language).drop("lang")
        top_ngrams = (
            lang_counts.orderBy(F.desc("n"), "gram")
            .limit(max(max_grams // len(fractions), 1))
            .toArrow()
        )
        return ContextTree(
            top_ngrams["gram"].to_numpy(), top_ngrams["n"].to_numpy(), order
        )

    return LanguageModel(
        map_concurrently((language for language, _ in fractions), build_tree), order
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and ``bits_per_byte``, based only on ``text``.

    Texts are scored without truncation, and ties go to the language that sorts first. Null texts and
    texts without letters get ``und``, 0 and null respectively, as do all texts if the model is empty.
    Rows, including duplicates, are scored independently. Input columns are preserved, except that
    existing columns with these three names are replaced.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        sizes = np.array(
            [len(text.as_buffer()) if model.trees else 0 for text in texts]
        )
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        languages = pa.array([*model.trees, UNDETERMINED])
        predictions = {
            "lang_pred": languages.take(
                np.where(sizes > 0, bits.argmin(axis=1), len(model.trees))
            ),
            "score": pa.array(
                (sizes > 0) / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=sizes == 0),
        }
        return pa.StructArray.from_arrays(list(predictions.values()), list(predictions))

    limit_arrow_batch_size(docs)
    scorable_text = F.when(
        F.col("text").rlike(r"\p{L}"), to_utf8_bytes("text")
    ).otherwise(F.lit(b""))
    scored_df = pack_row_struct(docs, verdict=predict_language(scorable_text)).select(
        "row", "verdict.*"
    )
    return unpack_row_struct(scored_df, "lang_pred", "score", "bits_per_byte")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Drop rows whose language ``with_language`` cannot identify, preserving all input columns.

    A text is dropped if it has no letters, scores below ``min_score`` or exceeds ``max_bits_per_byte``
    under every language. If the model is empty, only texts without letters are dropped.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = with_language(pack_row_struct(docs, text=F.col("text")), model)
    return unpack_row_struct(
        scored_df.filter(
            (F.col("score") >= min_score)
            & (F.col("bits_per_byte") <= max_bits_per_byte)
        )
    )


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    labels = batch["lang"].dictionary_encode()
    for code, language in enumerate(labels.dictionary):
        for _, _, ngrams in _iter_ngram_chunks(
            batch["text"].filter(labels.indices.to_numpy() == code), order
        ):
            ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in size-bounded chunks of text segments.

    Each chunk is a tuple of the segments' text indices, their offsets in the n-gram array, and that array.
    """
    segments = (
        (text_idx, padded[start : start + order + _BYTES_AT_ONCE])
        for text_idx, padded in enumerate(
            _START_MARKER * order + text.as_py() for text in texts
        )
        for start in range(0, len(padded) - order, _BYTES_AT_ONCE)
    )
    for chunk in chunked(segments, _BYTES_AT_ONCE, lambda segment: len(segment[1])):
        text_indices, parts = zip(*chunk)
        sizes = np.array([len(part) for part in parts])
        overlapping_words = np.ndarray(
            sizes.sum(), ">u8", b"".join([*parts, bytes(7)]), strides=1
        )
        ngrams = (overlapping_words >> 8 * (7 - order)).view(np.int64)
        cross_boundary_indices = (
            sizes.cumsum()[:, None] - np.arange(1, order + 1)
        ).ravel()
        yield np.array(text_indices), (sizes - order).cumsum() - (
            sizes - order
        ), np.delete(ngrams, cross_boundary_indices)


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_values``, and the indices where they were found."""
    indices = np.searchsorted(sorted_values, keys)
    found = sorted_values.take(indices, mode="clip") == keys
    return found, indices[found]
