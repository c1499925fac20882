import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import queries
from stationcast.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    with_language,
)
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_by_repr,
    generate_text,
    collect_sorted_tuples,
)

ALPHABETS = {"aa": "etaoin", "bb": "etäößr"}
TRAINING_DOCS = [
    (seed, generate_text(seed, 80, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(6)
]


def make_labelled_documents(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (90, None, "cc"),
        (91, "", "cc"),
        (92, "zzz", None),
        TRAINING_DOCS[0],
    ]
    return fit_language_model(
        make_labelled_documents(spark, TRAINING_DOCS + edge_case_rows), order=3
    )


def reference_ppm_bits(training_texts, text, order):
    """Return the code length in bits under byte-level PPM with method C escapes and exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0, b"\xff" * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = context_counts.get(padded[pos - depth : pos], {})
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            if padded[pos] in counts:
                bits -= math.log2(counts[padded[pos]] / total)
                break
            bits -= math.log2(len(counts) / total) if counts else 0
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = [
        text.encode()
        for text in (
            "e",
            "",
            generate_text(50, 30, "etaoin"),
            generate_text(51, 30, "etäößr"),
            "Qué 語 e",
        )
    ]
    training_texts = {
        lang: [text.encode() for _, text, doc_lang in TRAINING_DOCS if doc_lang == lang]
        for lang in ALPHABETS
    }
    expected = [
        [reference_ppm_bits(training_texts[lang], text, 3) for lang in ALPHABETS]
        for text in texts
    ]
    assert list(model.trees) == list(ALPHABETS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-9)


@pytest.mark.parametrize("context", [b"eta", b"\xff\xff\xff", b"qqe", b"qqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    bits_once, bits_twice, bits_long = model.code_lengths(
        pa.array([b"tea no " * repeats for repeats in (1, 2, 700_001)])
    )
    np.testing.assert_allclose(
        bits_long, bits_once + 700_000 * (bits_twice - bits_once)
    )


def test_edge_case_rows(spark, model):
    identifiable_rows = [
        (1, generate_text(70, 20, "etäößr"), "aa"),
        *[(None, generate_text(71, 20, "etaoin"), None)] * 2,
    ]
    docs = make_labelled_documents(
        spark,
        [
            *identifiable_rows,
            (2, None, "aa"),
            (3, "", "aa"),
            (4, "12 + 3", "aa"),
            (5, "漢字仮名", "aa"),
        ],
    )
    scored_df = with_language(docs, model)
    assert_preserves_columns(scored_df, docs, "lang_pred", "score", "bits_per_byte")
    predictions = {row.doc_id: row[-3:] for row in scored_df.collect()}
    assert predictions[2] == predictions[3] == predictions[4] == ("und", 0, None)
    assert (predictions[1][0], predictions[None][0]) == ("bb", "aa")
    assert collect_sorted_tuples(
        drop_unidentified(docs, model), "doc_id", "text", "lang"
    ) == sort_by_repr(identifiable_rows)
    assert with_language(scored_df, model).columns == scored_df.columns


def test_untrained_model_and_empty_input(spark, model):
    untrained_model = fit_language_model(make_labelled_documents(spark, []))
    docs = documents(spark, [(1, "tea"), (2, "1")])
    assert (
        collect_sorted_tuples(
            with_language(docs, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(
        drop_unidentified(docs, untrained_model), "doc_id"
    ) == [(1,)]
    assert with_language(documents(spark, []), model).collect() == []


def test_breaks_ties_alphabetically_and_respects_size_limits(spark):
    rows = [
        (seed, generate_text(seed, 40), lang)
        for lang in ("yy", "xx")
        for seed in range(5)
    ]
    small_model = fit_language_model(
        make_labelled_documents(spark, rows), sample_bytes=1, max_grams=100
    )
    assert [len(tree.levels[-1][0]) for tree in small_model.trees.values()] == [50, 50]
    assert collect_sorted_tuples(
        with_language(documents(spark, [(1, "tea")]), small_model), "lang_pred", "score"
    ) == [("xx", 0.5)]


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
