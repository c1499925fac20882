"""Helpers for testing with synthetic documents, both typical and edge-case."""

import random

from pyspark.sql import functions as F

from stationcast.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "count",
    "start",
    "size",
    "rank",
    "root",
    "rate",
    "group",
    "_salt",
    "_tie",
    "a.b",
]


def generate_text(seed, n_words, alphabet="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark, rows, extra_schema=""):
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, any extra columns and ``CONFLICTING_COLUMNS``."""
    df = create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted in a null-safe order."""
    return sort_by_repr(tuple(row) for row in df.select(*columns).collect())


def sort_by_repr(values):
    return sorted(values, key=repr)


def assert_preserves_columns(result, docs, *added_columns):
    assert result.columns == [*docs.columns, *added_columns]
    assert [result.first()[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def reference_connected_components(nodes, edges):
    """Compute each node's connected component by minimum-label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
