import math
from collections import Counter

import numpy as np
import pytest

from stationcast.llm import queries
from stationcast.llm.mixing import (
    mix_sources,
    poisson_quantiles,
    compute_repetition_rates,
    temperature_weights,
)
from tests.llm.support import assert_preserves_columns, documents, collect_sorted_tuples


def make_documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_with_source(
        spark, [(n, "123456789", "web" if n < 3600 else "books") for n in range(4000)]
    )


@pytest.mark.parametrize("mean", [0.02, 1, 7.5, 900, 40_000])
def test_poisson_quantiles_match_inverse_cdf(mean):
    probabilities = np.random.default_rng(0).random(200)
    pmf = [
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
        for n in range(int(2 * mean) + 60)
    ]
    assert (
        poisson_quantiles(mean, probabilities).tolist()
        == np.searchsorted(np.cumsum(pmf), probabilities).tolist()
    )


def test_repetition_rates_match_known_values(docs):
    assert collect_sorted_tuples(
        compute_repetition_rates(docs, temperature_weights(0.5)),
        "source",
        "size",
        "share",
        "rate",
    ) == [
        ("books", 4000, pytest.approx(0.25), pytest.approx(2.5)),
        ("web", 36_000, pytest.approx(0.75), pytest.approx(5 / 6)),
    ]
    books_only_rates = compute_repetition_rates(
        docs, {"books": 2, "absent": 5}, output_bytes=2000
    )
    assert collect_sorted_tuples(books_only_rates, "source", "rate") == [
        ("books", 0.5),
        ("web", 0),
    ]
    with pytest.raises(ValueError, match="negative"):
        compute_repetition_rates(docs, {"web": -1})


def test_mix_matches_weights_and_shuffles_deterministically(docs):
    rows = mix_sources(docs, {"web": 1, "books": 1}).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 2000, "books": 2000}, rel=0.07
    )
    counts = Counter(row.doc_id for row in rows)
    assert np.var([counts[doc_id] for doc_id in range(3600, 4000)]) == pytest.approx(
        5, rel=0.25
    )
    assert {(row.doc_id, row.copy) for row in rows} == {
        (n, c) for n in counts for c in range(counts[n])
    }
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert 150 < sum(row.source == "books" for row in rows[:400]) < 250
    assert mix_sources(docs.repartition(7), {"web": 1, "books": 1}).collect() == rows
    assert mix_sources(docs, {"web": 1, "books": 1}, seed=1).collect() != rows


def test_small_source_is_upsampled_without_limit(spark):
    mixed_df = mix_sources(
        make_documents_with_source(spark, [(1, "", "rare")]),
        {"rare": 1},
        output_bytes=5000,
    )
    copies = sorted(row.copy for row in mixed_df.collect())
    assert copies == list(range(len(copies))) and 4700 < len(copies) < 5300


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        (2, "x", "a"),
        (2, "x", "a"),
        (3, "y" * 2_000_000, "b"),
    ]
    docs = make_documents_with_source(spark, rows)
    mixed_df = mix_sources(docs, temperature_weights(1), output_bytes=20_000_000)
    assert_preserves_columns(mixed_df, docs, "copy", "shuffle_key")
    counts = Counter(collect_sorted_tuples(mixed_df, "doc_id", "copy"))
    assert [counts[doc_id, 0] for doc_id in (1, None, 2, 3)] == [1, 1, 2, 1]
    assert (
        mix_sources(docs, {}).count()
        == mix_sources(
            make_documents_with_source(spark, []), temperature_weights(0.5)
        ).count()
        == 0
    )


def test_query_approximately_preserves_corpus_size(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    mixed_df = queries.mixed_sources(spark, sample_dir)
    assert mixed_df.count() == pytest.approx(docs.count(), rel=0.12)
    assert mixed_df.select(docs.columns).subtract(docs).isEmpty()
