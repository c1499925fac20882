"""License notice detection with a trained paragraph classifier, using only built-in SQL functions.

A multinomial logistic regression over word unigrams and bigrams gives each paragraph a probability
for every license family and for ``unknown``, calibrated on held-out examples. Each candidate family
is then confirmed by the paragraph's n-gram overlap with one of its templates.

The weights are sparse and broadcast-joined to the corpus n-grams, so only paragraphs that contain a
weighted n-gram are shuffled. All others would score only the intercepts, which predict ``unknown``.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.llm.license_texts import (
    FAMILIES,
    TERMS,
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)

# A blank line, or a line break after sentence-ending punctuation. Other line breaks count as line wrapping.
PARAGRAPH_BREAK = r"[.!?\n][ \t\r]*+\n\s*"

# English stop words. N-grams made up only of stop words, numbers or single letters get no weight.
_STOP_WORDS = (
    "a all an and any are as at be by can for from if in is it may no not of on or that the this to was "
    "will with you"
).split()
_HOLDOUT_INTERVAL = 4
_STEPS, _STEP_SIZE, _PENALTY = 120, 0.5, 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights (one row per n-gram hash, one column per class) and each template's features."""

    classes: Sequence[str]
    grams: Sequence[int]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Sequence[tuple[str, str, list[int]]]


def fit_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    max_examples: int = 5000,
    max_ngrams: int = 20_000,
) -> LicenseModel:
    """Train on the built-in paragraphs and optional ``examples`` with ``family`` and ``paragraph`` columns.

    Uses at most ``max_examples`` paragraphs, sampled by hash. The vocabulary is the ``max_ngrams`` most
    frequent n-grams plus the template n-grams. Examples with a null or unlisted family are ignored.
    """
    classes = [UNKNOWN, *FAMILIES]
    labelled = _create_literal_df(
        spark, generate_labelled_paragraphs(), "family string, paragraph string"
    )
    if examples is not None:
        labelled = labelled.unionByName(examples.select("family", "paragraph"))
    labelled = labelled.dropna().filter(F.col("family").isin(classes)).distinct()
    sample = labelled.withColumn("example", F.xxhash64("family", "paragraph")).orderBy(
        "example"
    )
    sample = sample.limit(max_examples)
    ngrams = _extract_informative_ngrams(sample, "example")
    top_ngrams = (
        ngrams.groupBy("gram")
        .count()
        .orderBy(F.desc("count"), "gram")
        .limit(max_ngrams)
    )
    ngrams = (
        ngrams.join(F.broadcast(top_ngrams), "gram")
        .groupBy("example")
        .agg(F.collect_list("gram").alias("grams"))
    )
    example_rows = sorted(
        sample.join(ngrams, "example", "left")
        .select("example", "family", "grams")
        .collect()
    )

    texts = _create_literal_df(spark, templates(), "family string, template string")
    by_template = _extract_informative_ngrams(
        texts.withColumn("paragraph", F.col("template")), "family", "template"
    )
    by_template = sorted(
        by_template.groupBy("family", "template").agg(F.collect_list("gram")).collect()
    )

    vocabulary = sorted(
        {gram for row in (*example_rows, *by_template) for gram in row[-1] or ()}
    )
    feature_index = {gram: index for index, gram in enumerate(vocabulary)}
    features = [
        sorted(feature_index[gram] for gram in row.grams or ()) for row in example_rows
    ]
    labels = np.array([classes.index(row.family) for row in example_rows])
    weights = _fit_calibrated_regression(
        features, np.eye(len(classes))[labels], len(vocabulary)
    )
    template_features = [
        (family, text, sorted(map(feature_index.get, grams)))
        for family, text, grams in by_template
    ]
    return LicenseModel(
        classes, vocabulary, weights[:-1], weights[-1], template_features
    )


def detect_license_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per paragraph and family that reaches ``min_probability`` and scores above ``unknown``.

    The columns are ``doc_id``, ``paragraph_no`` (0-based), ``family``, ``probability``, the family's
    closest ``template``, ``similarity`` (the fraction of that template's n-grams found) and ``confirmed``.
    """
    spark = docs.sparkSession
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias(
            "paragraph_no", "paragraph"
        ),
    ).withColumn("paragraph_hash", F.hash("paragraph"))
    key_cols = ["doc_id", "paragraph_no", "paragraph_hash"]
    entries = zip(model.grams, range(len(model.grams)), model.weights.round(4).tolist())
    vocabulary = _create_literal_df(
        spark, entries, "gram bigint, feature int, weights array<double>"
    )
    paragraph_features = (
        _hash_ngrams(paragraphs, *key_cols)
        .join(F.broadcast(vocabulary.select("gram", "feature")), "gram")
        .groupBy(*key_cols)
        .agg(F.collect_set("feature").alias("features"))
    )
    logits = [
        F.sum(F.col("weights")[i]) + float(intercept)
        for i, intercept in enumerate(model.intercepts)
    ]
    scored = (
        paragraph_features.select(*key_cols, F.explode("features").alias("feature"))
        .join(F.broadcast(vocabulary.select("feature", "weights")), "feature")
        .groupBy(*key_cols)
        .agg(
            F.collect_list("feature").alias("features"),
            F.array(*logits).alias("logits"),
        )
    )
    candidates = (
        scored.filter(F.array_max("logits") > F.col("logits")[0])
        .withColumn(
            "odds",
            F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
        )
        .withColumn(
            "total", F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
        )
        .select("*", F.posexplode("odds").alias("place", "own_odds"))
        .withColumns(
            {
                "probability": F.expr("own_odds / total"),
                "family": _lookup_literal(model.classes, "place"),
            }
        )
        .filter(
            (F.col("probability") >= min_probability)
            & (F.col("own_odds") > F.col("odds")[0])
        )
    )
    template_features = _create_literal_df(
        spark, model.templates, "family string, template string, wanted array<int>"
    )
    similarity = F.size(F.array_intersect("features", "wanted")) / F.size("wanted")
    best_match = F.max(
        F.struct(similarity.alias("similarity"), F.size("wanted"), "template")
    )
    return (
        candidates.join(F.broadcast(template_features), "family")
        .groupBy(*key_cols, "family")
        .agg(
            F.round(F.max("probability"), 6).alias("probability"),
            best_match.alias("closest"),
        )
        .select(
            "doc_id",
            "paragraph_no",
            "family",
            "probability",
            "closest.template",
            "closest.similarity",
        )
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per ``doc_id`` with the most restrictive ``license`` confirmed anywhere in its text.

    Also returns that license's ``terms``, ``probability``, ``similarity`` and ``paragraph_no``, and a
    sorted array of all confirmed ``families``. Ties are broken by highest probability, then earliest
    paragraph. Documents with no confirmed notice, including null or empty ones, are ``unknown`` with
    null metrics. Rows with the same id, including null, count as one document. Other columns are
    ignored, and empty input returns no rows.
    """
    family_ranks = [
        (name, family.terms, TERMS.index(family.terms))
        for name, family in FAMILIES.items()
    ]
    terms = _create_literal_df(
        docs.sparkSession, family_ranks, "family string, terms string, strictness int"
    )
    notices = detect_license_notices(
        docs, model, min_probability, min_similarity
    ).filter("confirmed")
    notice = F.struct(
        "strictness",
        "probability",
        -F.col("paragraph_no"),
        "family",
        "terms",
        "similarity",
        "paragraph_no",
    )
    return (
        notices.join(F.broadcast(terms), "family")
        .select("doc_id", notice.alias("notice"))
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("notice").alias("top"),
            F.sort_array(F.collect_set("notice.family")).alias("families"),
        )
        .select(
            "doc_id",
            F.coalesce("top.family", F.lit(UNKNOWN)).alias("license"),
            F.coalesce("top.terms", F.lit(UNKNOWN)).alias("terms"),
            "top.probability",
            "top.similarity",
            "top.paragraph_no",
            "families",
        )
    )


def _extract_bigrams(paragraphs: DataFrame, *key_cols: str) -> DataFrame:
    """Tokenize each ``paragraph`` into one row per ``word``, with the next word (or null) as ``following``."""
    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    tokens = paragraphs.select(
        *key_cols,
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0).alias("word"),
    )
    shifted = tokens.withColumn("following", F.slice("word", 2, F.size("word")))
    return shifted.select(*key_cols, F.inline(F.arrays_zip("word", "following")))


def _hash_ngrams(paragraphs: DataFrame, *key_cols: str) -> DataFrame:
    """Hash each unigram and bigram into ``gram``. The last word's bigram hash equals its unigram hash."""
    hashes = F.array(F.xxhash64("word"), F.xxhash64("word", "following"))
    return _extract_bigrams(paragraphs, *key_cols).select(
        "*", F.posexplode(hashes).alias("extra_words", "gram")
    )


def _extract_informative_ngrams(paragraphs: DataFrame, *key_cols: str) -> DataFrame:
    def is_content_word(word_col: str) -> Column:
        return ~F.col(word_col).isin(_STOP_WORDS) & ~F.col(word_col).rlike(
            r"^(.|\p{N}+)$"
        )

    is_informative = is_content_word("word") | (
        (F.col("extra_words") == 1) & is_content_word("following")
    )
    return (
        _hash_ngrams(paragraphs, *key_cols)
        .filter(is_informative)
        .select(*key_cols, "gram")
        .distinct()
    )


def _lookup_literal(values: Sequence[str], index_col: str) -> Column:
    return F.array(*map(F.lit, values))[F.col(index_col)]


def _create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    names = StructType.fromDDL(schema).names
    records = json.dumps(
        [dict(zip(names, row, strict=True)) for row in rows], separators=(",", ":")
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), f"array<struct<{schema}>>"))
    )


def _fit_calibrated_regression(
    features: Sequence[list[int]], targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Return calibrated weights per feature and class, with the intercepts in the last row.

    An initial fit holds out every fourth example. The temperature and ``unknown`` logit bias that
    minimize the holdout log loss are then applied to a model refitted on all examples.
    """
    examples = [[*indices, n_features] for indices in features]
    held_out = np.arange(len(examples)) % _HOLDOUT_INTERVAL == 0
    train, holdout = (
        [examples[i] for i in np.flatnonzero(mask)] for mask in (~held_out, held_out)
    )
    logits = _Examples(holdout).times(
        _fit_softmax_regression(_Examples(train), targets[~held_out], n_features + 1)
    )
    # As in Platt scaling, smooth the targets to avoid overconfidence on separable examples.
    smoothed_targets = (targets[held_out] * len(holdout) + 1) / (
        len(holdout) + targets.shape[1]
    )
    unknown_one_hot = np.eye(targets.shape[1])[0]

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            smoothed_targets
            * np.log(_softmax(logits / params[0] + params[1] * unknown_one_hot))
        ).sum()

    temperature, bias = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-2, 4, 13)), key=log_loss
    )
    weights = (
        _fit_softmax_regression(_Examples(examples), targets, n_features + 1)
        / temperature
    )
    weights[-1] += bias * unknown_one_hot
    return weights


def _fit_softmax_regression(
    examples: "_Examples", targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Minimize the class-balanced, L2-regularized log loss with AdaGrad."""
    weights = np.zeros((n_features, targets.shape[1]))
    sample_weights = (
        targets @ (1 / np.maximum(targets.sum(axis=0), 1)) / targets.shape[1]
    )
    squared_grad_sum = np.full_like(weights, 1e-8)
    for _ in range(_STEPS):
        errors = (_softmax(examples.times(weights)) - targets) * sample_weights[:, None]
        gradient = _PENALTY * weights
        gradient[examples.used] += examples.transposed_times(errors)
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Examples:
    """A sparse binary matrix built from each row's nonzero column indices. Rows must not be empty."""

    def __init__(self, rows: Sequence[list[int]]):
        sizes = np.array([len(row) for row in rows])
        self.columns = np.concatenate(rows)
        self.row_starts = sizes.cumsum() - sizes
        column_order = np.argsort(self.columns, kind="stable")
        self.rows = np.repeat(np.arange(len(rows)), sizes)[column_order]
        self.used, self.column_starts = np.unique(
            self.columns[column_order], return_index=True
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.add.reduceat(matrix[self.columns], self.row_starts)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``matrix``, returning one row per column in ``used``."""
        return np.add.reduceat(matrix[self.rows], self.column_starts)
