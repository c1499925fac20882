import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    normalize,
    substring_distance,
    with_matches,
)
from stationcast.sources.tables import create_small_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_by_repr,
    generate_text,
    collect_sorted_tuples,
)

BENCHMARK_ITEM = "Which river flows through the old town, and where does it end?"


def make_benchmark_items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def reference_edit_distance(pattern, text):
    """Compute the substring edit distance with the standard dynamic programming table, row by row."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char))]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "é", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abéc", max_size=120))
def test_myers_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.1, 10**6), (0.25, 700), (0.01, 10**6), (0, 10**6)]
)
def test_matches_equal_brute_force(spark, error_rate, block_chars):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, n_words, "abcñ"))
        for item_id, n_words in enumerate([5, 7, 9, 14, 25, 40, 60])
    ]
    items.append((7, "ab" * 40))
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)[1]
        edited_item = apply_random_edits(
            item, rng.randint(0, int(1.5 * error_rate * len(item)) + 1), rng
        )
        padding = [
            generate_text(100 + 2 * doc_id + side, rng.choice([0, 20]), "abcñ")
            for side in (0, 1)
        ]
        rows.append((doc_id, edited_item.join(padding)))
    expected = {
        doc_id: sorted(
            (distance, item_id)
            for item_id, item in items
            if (distance := reference_edit_distance(item, normalize(text.encode())))
            <= int(error_rate * len(item))
        )
        for doc_id, text in rows
    }
    match_settings = MatchSettings(error_rate, 1, block_chars)
    actual = with_matches(
        documents(spark, rows), make_benchmark_items(spark, items), match_settings
    ).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == expected
    assert 20 < sum(map(bool, expected.values())) < 120


def test_handles_edge_case_rows(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, generate_text(0, 50)),
        (4, generate_text(0, 50)),
        (None, BENCHMARK_ITEM[:40]),
    ]
    contaminated_rows = [
        (5, "WHICH river flows\nthrough the old town -- and where does it end"),
        (None, BENCHMARK_ITEM),
        (6, "la " * 800_000 + BENCHMARK_ITEM.replace("old", "new")),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    items = make_benchmark_items(
        spark,
        [
            (9, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
            (7, None),
            (6, ""),
            (5, "yes"),
        ],
    )
    decontaminated_docs = drop_contaminated(docs, items)
    assert collect_sorted_tuples(decontaminated_docs, "doc_id", "text") == sort_by_repr(
        clean_rows
    )
    assert_preserves_columns(decontaminated_docs, docs)
    assert with_matches(docs, items).filter("doc_id = 6").select("matches").first()[
        0
    ] == [(3, 8), (3, 9)]
    assert drop_contaminated(
        docs, make_benchmark_items(spark, [(None, BENCHMARK_ITEM)])
    ).count() == len(clean_rows)
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert drop_contaminated(documents(spark, []), items).count() == 0


def test_contamination_query_flags_all_exact_matches(spark, sample_dir):
    items = [row.text for row in queries.read(spark, sample_dir, "benchmark").collect()]
    docs = queries.read(spark, sample_dir, "documents").collect()
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)
