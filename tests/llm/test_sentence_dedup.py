import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.sentence_dedup import (
    SpanSettings,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_by_repr,
    generate_text,
    collect_sorted_tuples,
)

PASSAGE = " ".join(f"{generate_text(seed, 8)}." for seed in range(4))


def reference_duplicate_positions(rows):
    """Return, per document, the word positions covered by any previously seen 51-word window."""
    seen, positions = set(), {}
    for doc_id, text in sorted(rows):
        words, positions[doc_id] = tuple(text.lower().split()), set()
        for start in range(len(words) - 50):
            window = words[start : start + 51]
            positions[doc_id].update(range(start, start + 51) if window in seen else ())
            seen.add(window)
    return positions


def reference_deduplicate(rows, settings):
    """Remove previously seen spans in document ID order and return each document's remaining words."""
    seen = set()
    remaining_words = {}
    duplicate_positions = reference_duplicate_positions(rows)
    for doc_id, text in sorted(rows):
        sentences, duplicate_sentences = [
            tuple(sentence.lower().split()) for sentence in split_sentences(text)
        ], set()
        for start in range(len(sentences)):
            n_words = 0
            for stop in range(start + 1, len(sentences) + 1):
                crosses_long_threshold = (
                    n_words
                    < settings.long_words
                    <= (n_words := n_words + len(sentences[stop - 1]))
                )
                is_complete = (
                    stop - start >= settings.sentences and n_words >= settings.min_words
                )
                if is_complete or crosses_long_threshold:
                    span = tuple(sentences[start:stop])
                    duplicate_sentences.update(
                        range(start, stop) if span in seen else ()
                    )
                    seen.add(span)
                if is_complete:
                    break
        indexed_words = enumerate(
            (i, word) for i, sentence in enumerate(sentences) for word in sentence
        )
        remaining_words[doc_id] = [
            word
            for pos, (i, word) in indexed_words
            if i not in duplicate_sentences and pos not in duplicate_positions[doc_id]
        ]
    return remaining_words


def test_splits_sentences_at_expected_boundaries():
    assert split_sentences(' Pi is 3.14. "Really?!"  Yes\n\n好。对') == [
        "Pi is 3.14. ",
        '"Really?!"  ',
        "Yes\n\n",
        "好。",
        "对",
    ]


@given(st.text('ab .!"\n。'))
def test_sentences_concatenate_to_original_text(text):
    sentences = split_sentences(text)
    assert "".join(sentences) == text.lstrip() and all(
        sentence.strip() for sentence in sentences
    )


@given(st.lists(st.sampled_from(["a", "bb", "Ö", "c,"]), min_size=51, max_size=90))
def test_long_sentence_splitting_ignores_case_and_whitespace(words):
    original = " ".join(words)
    variant = " \t".join(words).upper()
    lengths = [len(sentence.split()) for sentence in split_sentences(original)]
    assert lengths == [len(sentence.split()) for sentence in split_sentences(variant)]
    assert (
        "".join(split_sentences(variant)) == variant
        and 1 <= min(lengths) <= max(lengths) <= 8
    )


def test_detects_duplicate_passage_in_unpunctuated_text(spark):
    rows = [
        (
            n,
            f"{generate_text(100 + n, n % 30)} {generate_text(n % 40, 51)} {generate_text(200 + n, n % 17)}",
        )
        for n in range(80)
    ]
    deduplicated = remove_repeated_spans(documents(spark, rows)).collect()
    removed_counts = {
        row.doc_id: len(rows[row.doc_id][1].split()) - len(row.text.split())
        for row in deduplicated
    }
    assert all(
        removed_counts[n] == 0 and 15 <= removed_counts[n + 40] <= 51 for n in range(40)
    )


def test_removes_mid_sentence_duplicates_of_at_least_51_words(spark):
    rows, expected = [], []
    for n, tail_length in enumerate([22, 23, 40]):
        passage = f"{generate_text(10 + n, 20)}. {generate_text(20 + n, 8)}. {generate_text(30 + n, tail_length)}"
        first = f"One {passage} ends."
        second = f"好。Two {passage.upper()}\tstops."
        rows += [(n, first), (n + 10, second)]
        expected += [
            (n, first, 0),
            (n + 10, second, 0) if tail_length == 22 else (n + 10, "好。Two stops.", 3),
        ]
    deduplicated_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "removed_sentences"
    ) == sort_by_repr(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_passage_removal_matches_sliding_window_reference(spark, partitions):
    rng = random.Random(5)
    source = [
        f"w{rng.randrange(999)}{rng.choice(['.', *[''] * 20])}" for _ in range(3000)
    ]
    source[1000:1200] = ["round", "and", "round", "again"] * 50

    def sample_excerpt():
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randrange(20, 130)])

    rows = [
        (doc_id, " ".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for doc_id in range(120)
    ]
    docs = documents(spark, rows + rows[:30]).repartition(partitions)
    no_sentence_spans = SpanSettings(1000, 1000, 1000)
    duplicate_positions = reference_duplicate_positions(rows)
    deduplicated = remove_repeated_spans(docs, no_sentence_spans).collect()
    assert len(deduplicated) == 150
    for row in deduplicated:
        words = rows[row.doc_id][1].split()
        assert row.text.split() == [
            word
            for pos, word in enumerate(words)
            if pos not in duplicate_positions[row.doc_id]
        ]


@pytest.mark.parametrize("settings", [SpanSettings(), SpanSettings(2, 0, 1000)])
def test_deduplication_matches_sequential_reference(spark, settings):
    rng = random.Random(3)
    sentence_pool = [
        generate_text(seed, n_words) + "."
        for seed, n_words in enumerate([1, 2, 4, 6, 9, 25, 45, 70])
    ]
    rows = [
        (doc_id, " ".join(rng.choices(sentence_pool, k=rng.randrange(9))))
        for doc_id in range(150)
    ]
    deduplicated = remove_repeated_spans(documents(spark, rows), settings).collect()
    assert {
        row.doc_id: row.text.split() for row in deduplicated
    } == reference_deduplicate(rows, settings)


def test_query_matches_sequential_reference(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    texts = dict(rows)
    deduplicated = queries.deduplicated_passages(spark, sample_dir).collect()
    assert {
        row.doc_id: row.text.lower().split() for row in deduplicated
    } == reference_deduplicate(rows, SpanSettings())
    assert all(
        len(row.text) + row.removed_chars == len(texts[row.doc_id])
        for row in deduplicated
    )
    assert all(
        (row.text == texts[row.doc_id]) == (row.removed_sentences == 0)
        for row in deduplicated
    )


def test_edge_case_rows(spark):
    long_text = "".join(
        f"Sentence number {number} is the only one of its kind. "
        for number in range(40_000)
    )
    cases = [
        (1, f"First. {PASSAGE}", f"First. {PASSAGE}", 0),
        (1, f"First. {PASSAGE}", f"First. {PASSAGE}", 0),
        (
            2,
            f" Before. {PASSAGE.upper().replace(' ', '  ')}\nAfter.",
            " Before.\nAfter.",
            4,
        ),
        (None, PASSAGE, "", 4),
        (3, long_text + PASSAGE, long_text, 4),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "Yes. No. Yes.", "Yes. No. Yes.", 0),
        (7, "Yes. No. Yes.", "Yes. No. Yes.", 0),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    deduplicated_df = remove_repeated_spans(docs)
    expected = sort_by_repr(
        (doc_id, text, n_removed) for doc_id, _, text, n_removed in cases
    )
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id", "text", "removed_sentences")
        == expected
    )
    assert_preserves_columns(
        deduplicated_df, docs, "removed_sentences", "removed_chars"
    )
    assert remove_repeated_spans(documents(spark, [])).collect() == []
