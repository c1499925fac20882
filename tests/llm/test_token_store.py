import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationcast.llm import queries
from stationcast.llm.frame_of_reference import BlockWriter, encode_blocks, read_ids
from stationcast.llm.token_store import read_document_index, read_tokens, write_tokens
from stationcast.llm.tokenizing import pack_ids, build_text_encoder
from tests.llm.support import documents, generate_text


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    encode_batch = build_text_encoder(Path(tokenizer_path()).read_text())
    return lambda text: list(encode_batch([b"The first.", text, b""]))[1]


def test_block_encoding_matches_known_bytes():
    ids = np.array([1000, 1003] * 128)
    ids[5] = 1000 + (0x1234 << 2) + 1
    data, sizes = encode_blocks(ids)
    header = b"\xe8\x03\x00\x00" + bytes([2, 1, 2])
    packed = b"\xcc\xc4" + b"\xcc" * 62
    assert data.tobytes() == header + packed + b"\x05\x34\x12" and sizes.tolist() == [
        74
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2000),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 99),
)
def test_any_id_range_round_trips(count, typical_bit_width, percentile, seed):
    rng = np.random.default_rng(seed)
    ids = np.where(
        rng.random(count) < 0.05,
        2**32 - 1,
        rng.integers(0, 2**typical_bit_width, count),
    ).tolist()
    writer = BlockWriter(file := io.BytesIO(), percentile)
    writer.append(pack_ids(ids[:7]))
    writer.append(pack_ids(ids[7:]))
    writer.finish()
    for start, stop in [(0, count), sorted(rng.integers(0, count + 1, 2).tolist())]:
        assert (
            read_ids(pa.BufferReader(file.getvalue()), start, stop).tolist()
            == ids[start:stop]
        )
    with pytest.raises(ValueError, match="complete"):
        read_ids(pa.BufferReader(file.getvalue()[:-1]), 0, count)


TEXT_FRAGMENTS = [
    *"aZ'sİıΣßÿŸЖ1.,!< \t\n\x0b\x1c\x00\xa0́̌J語😀",
    "'ll",
    "<|endoftext|>",
    "The",
    "...",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, library_ids, text):
    assert encode(text.encode()) == pack_ids(library_ids(text))


def test_alphabetic_character_encoding_matches_reference_tokenizer(encode, library_ids):
    text = " ".join(
        f"{chr(code_point)} A{chr(code_point)}b." for code_point in range(0x600)
    )
    assert encode(text.encode()) == pack_ids(library_ids(text))


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  words,\nand more."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert list(build_text_encoder(Path(path).read_text())([text.encode()])) == [
        pack_ids(expected)
    ]


def test_query_matches_reference_tokenizer(spark, tiny_dir, library_ids):
    docs = sorted(queries.read(spark, tiny_dir, "documents").collect())
    encoded = [[*library_ids(doc.text), 1] for doc in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]
    assert sorted(queries.token_files(spark, tiny_dir).collect()) == expected


def test_edge_case_rows_across_multiple_files(spark, tmp_path, library_ids):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "Long text. " * 110_000),
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(5, 45)]
    store_dir = str(tmp_path / "a store")
    write_tokens(
        documents(spark, rows), store_dir, tokenizer_path(), end_id=7, file_ids=200
    )
    index = read_document_index(spark, store_dir)
    stored_rows = sorted(read_tokens(index).collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, [*library_ids(text), 7]) for doc_id, text in rows
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )
    assert len({row.path for row in stored_rows}) > 10
    assert read_tokens(index.filter("doc_id = 20")).first().ids == [
        *library_ids(generate_text(20, 30)),
        7,
    ]


def test_preserves_input_order_regardless_of_file_size(spark, tmp_path):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 2000 - 20 * doc_id)) for doc_id in range(60)],
    )
    docs.repartitionByRange(5, -docs.doc_id).sortWithinPartitions(
        -docs.doc_id
    ).write.parquet(f"{tmp_path}/docs")
    stored_df = spark.read.parquet(f"{tmp_path}/docs")
    write_tokens(stored_df, f"{tmp_path}/store", tokenizer_path(), 1, order_by=[])
    index = read_document_index(spark, f"{tmp_path}/store").orderBy("start")
    assert [row.doc_id for row in index.collect()] == list(range(59, -1, -1))
    joined_df = stored_df.join(stored_df.select("doc_id"), "doc_id")
    write_tokens(joined_df, f"{tmp_path}/joined", tokenizer_path(), 1, order_by=[])
    assert read_document_index(spark, f"{tmp_path}/joined").count() == 60


def test_empty_input(spark, tmp_path):
    assert (
        queries.store_tokens(documents(spark, []), str(tmp_path), ["doc_id"]).collect()
        == []
    )
