import pytest

import corpus_pipeline
from stationcast.llm import mixing, queries
from stationcast.llm.token_store import read_document_index
from stationcast.sources.tables import create_small_dataframe
from stationcast.sources.workspace import materialize
from tests.llm.support import documents, generate_text

BENCHMARK_ITEM = generate_text(-1000, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 400), "xx", f"source {doc_id % 3}")
    for doc_id in range(40)
]
CLEAN_DOCS += [
    (None, generate_text(40, 400), None, None),
    (41, generate_text(41, 200_000), "xx", "source 0"),
]
LOW_QUALITY_DOCS = [
    (50, None, "xx", "source 0"),
    (51, "", None, None),
    (52, "1 2 3", "xx", "source 1"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, *CLEAN_DOCS[1][1:]),
    (61, CLEAN_DOCS[-1][1] + " tea", "xx", "source 1"),
]
CONTAMINATED_DOCS = [
    (
        70,
        f"{generate_text(70, 200)} {BENCHMARK_ITEM[:50]}x{BENCHMARK_ITEM[52:]}",
        "xx",
        "source 2",
    )
]


def write_data_folder(spark, folder, rows):
    documents(spark, rows, ", lang string, source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_filter_documents_and_token_order_matches_mix(spark, tmp_path):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    docs = queries.read(spark, data_dir, "documents")
    input_columns = docs.columns
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert sorted(repr(row.doc_id) for row in docs.collect()) == sorted(
            repr(row[0]) for row in expected_rows
        )
    assert (
        corpus_pipeline.mix_sources(spark, docs, data_dir).columns
        == docs.columns
        == input_columns
    )

    mixed_ids = (
        mixing.mix_sources(
            docs, mixing.temperature_weights(queries.SOURCE_SIZE_EXPONENT)
        )
        .select("doc_id")
        .collect()
    )
    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")
    assert result.orderBy("start").select("doc_id").collect() == mixed_ids
    assert (
        read_document_index(spark, f"{tmp_path}/tokens").count()
        == len(mixed_ids)
        > len(set(mixed_ids))
    )


@pytest.mark.parametrize("rows", [[], LOW_QUALITY_DOCS], ids=["empty", "unreadable"])
def test_returns_empty_result_without_valid_documents(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
