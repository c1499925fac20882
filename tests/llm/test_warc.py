import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.warc_reader import read_index, read_records
from stationcast.llm.warc_writer import write_packages
from stationcast.llm.zip_directory import data_position, read_directory
from stationcast.sources.tables import create_small_dataframe
from tests.llm.support import sort_by_repr, generate_text, collect_sorted_tuples

CAPTURED_AT = datetime(2025, 3, 1, tzinfo=UTC)
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages(spark, rows):
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return pages.withColumns(
        dict.fromkeys(["payload", "identity", "original", "count"], F.lit("clash"))
    )


def expected_report(rows):
    original_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        original_id = original_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def write_third_party_package(
    path, index_name, index_method=zipfile.ZIP_STORED, archive_method=zipfile.ZIP_STORED
):
    """Write a synthetic third-party WACZ package with two non-gzipped WARC members and string offsets and lengths."""
    lines = []
    with zipfile.ZipFile(path, "w") as package:
        for name in ("a", "b"):
            record = f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 6\r\n\r\n{name}\r\n\r\n.\r\n\r\n"
            package.writestr(f"archive/{name}.warc", "padding" + record, archive_method)
            location = {
                "filename": f"{name}.warc",
                "offset": "7",
                "length": str(len(record)),
            }
            lines.append(f"org,example)/{name} 2025 {json.dumps(location)}\n".encode())
        index = b"".join(
            map(gzip.compress, lines) if index_name.endswith(".gz") else lines
        )
        package.writestr(f"indexes/{index_name}", index, index_method)
    return str(path)


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_central_directory_locates_every_member(zip64_from):
    contents = {"first": b"1" * 40, "zwölf/empty": b"", "last": b"PK\x05\x06" * 9}
    file = io.BytesIO()
    with patch.object(zipfile, "ZIP64_LIMIT", zip64_from), zipfile.ZipFile(
        file, "w"
    ) as package:
        package.comment = (
            b"PK\x05\x06 in a comment that is long enough to look like a record"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in file.getvalue()) == (zip64_from == 10)
    source = pa.BufferReader(file.getvalue())
    members = list(read_directory(source))
    assert {
        member.name: source.read_at(member.size, data_position(source, member))
        for member in members
    } == contents
    with pytest.raises(ValueError):
        list(read_directory(pa.BufferReader(file.getvalue()[:-70])))


def test_query_reports_every_page(spark, sample_dir):
    expected = expected_report(queries.read(spark, sample_dir, "pages").collect())
    assert collect_sorted_tuples(
        queries.archived_pages(spark, sample_dir), *REPORT_COLUMNS
    ) == sort_by_repr(expected)


EDGE_CASE_PAGES = [
    (3, None, None),
    (2, "", ""),
    (5, "http://example.org/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1"),
    *[(6, "http://example.org/ü", "same")] * 2,
    (None, "http://example.org/", "same"),
    (7, "http://example.org/long", "x" * 5_000_000),
    *[(page_id, "http://example.org/hot", "hot") for page_id in range(100, 700)],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_rows(spark, tmp_path, set_option, rows):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    make_pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_tuples(
        queries.archived_pages(spark, str(tmp_path)), *REPORT_COLUMNS
    ) == sort_by_repr(expected_report(rows))


def test_packages_roll_over_and_support_split_reads_and_standard_tools(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n, 60) if n > 3 else "tiny")
        for n in range(40)
    ]
    packages = write_packages(
        make_pages(spark, rows), str(tmp_path), CAPTURED_AT, 5, package_bytes=4000
    )
    paths = [row.path.removeprefix("file:") for row in packages.collect()]
    assert len(paths) > 3
    archives = [
        gzip.decompress(zipfile.Path(path, "archive/data.warc.gz").read_bytes())
        for path in paths
    ]
    assert sum(archive.count(b"WARC-Type: response") for archive in archives) == 40
    for split_bytes in (1, 333):
        records = read_records(read_index(packages, split_bytes))
        assert collect_sorted_tuples(records, "url", "payload") == sort_by_repr(
            (url, html.encode()) for _, url, html in rows
        )
    filtered_records = read_records(
        read_index(packages).filter("url = 'http://example.org/9'")
    )
    assert collect_sorted_tuples(filtered_records, "payload") == [
        (generate_text(9, 60).encode(),)
    ]


def test_reads_third_party_packages(spark, tmp_path):
    paths = [
        write_third_party_package(tmp_path / "plain.wacz", "index.cdx"),
        write_third_party_package(
            tmp_path / "deflated.wacz", "index.cdxj", zipfile.ZIP_DEFLATED
        ),
        write_third_party_package(tmp_path / "gzipped.wacz", "index.cdx.gz"),
    ]
    packages = create_small_dataframe(
        spark, zip([*paths, paths[0], None]), "path string"
    )
    payloads = collect_sorted_tuples(
        read_records(read_index(packages, split_bytes=20)), "payload"
    )
    assert payloads == [(b"a\r\n\r\n.",)] * 3 + [(b"b\r\n\r\n.",)] * 3


def test_non_seekable_package_raises_error_with_filename(spark, tmp_path):
    path = write_third_party_package(
        tmp_path / "squeezed.wacz", "index.cdx", archive_method=zipfile.ZIP_DEFLATED
    )
    with pytest.raises(
        PythonException, match="squeezed.wacz: Its archives are compressed"
    ):
        read_index(create_small_dataframe(spark, [(path,)], "path string")).collect()
