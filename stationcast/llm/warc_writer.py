"""Write pages as WARC 1.1 records in ZIP packages that follow the WACZ layout.

Each package contains one uncompressed member of individually gzipped records and a sorted CDXJ
index of their offsets. Payloads are deduplicated across the table; duplicates become revisit records.
"""

import base64
import gzip
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import limit_arrow_batch_size, to_utf8_bytes
from stationcast.operators.joins import join_lookup
from stationcast.sources import filesystem
from stationcast.sources.task_files import create_file, new_file_name
from stationcast.sources.workspace import materialize

PACKAGE_BYTES = 2**30

_MAX_PACKAGE_RECORDS = 2**17
_WARC_FILENAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PACKAGES_SCHEMA = "path string, n_records bigint"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the package manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ID, then
    URL, is written as a response and the rest as revisits. Null IDs sort last, null ``html`` becomes
    an empty payload, and a page without a URL gets a ``urn:page`` URI. Duplicate rows are written as
    identical records. Other columns are ignored, and empty input produces no packages.

    The manifest has ``path`` and ``n_records`` columns and is saved as the ``packages`` table.
    Readers should ignore files that it does not list.
    """
    limit_arrow_batch_size(pages)
    spark = pages.sparkSession
    output_dir, captured_at = filesystem.qualify_path(
        spark, folder
    ), captured_at.astimezone(UTC)
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("identity", F.unhex(F.sha2("payload", 256)))
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    )
    duplicate_payloads = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(first_page.alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    joined_df = join_lookup(
        hashed_pages,
        duplicate_payloads,
        ["identity"],
        "page_id",
        "left",
        key_counts=duplicate_payloads,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(*(cell.as_py() for cell in row), captured_at)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for record in records:
            path = f"{output_dir}/{new_file_name('.wacz')}"
            n_records = _write_package(path, chain([record], records), package_bytes)
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    manifest = joined_df.select("page_id", "url", "payload", "original").mapInArrow(
        write_partition, _PACKAGES_SCHEMA
    )
    manifest.write.parquet(f"{folder}/packages")
    return spark.read.schema(_PACKAGES_SCHEMA).parquet(f"{folder}/packages")


def _write_package(
    path: str, records: Iterator[tuple[str, dict, bytes]], package_bytes: int
) -> int:
    """Write records to one package until it reaches its size or record limit, and return the record count."""
    index_lines, size, digest = [], 0, hashlib.sha256()
    with create_file(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_FILENAME}", "w", force_zip64=True) as member:
            for key, fields, data in records:
                location = {
                    "filename": _WARC_FILENAME,
                    "offset": size,
                    "length": len(data),
                }
                index_lines.append(f"{key} {json.dumps(fields | location)}\n")
                size += member.write(data)
                digest.update(data)
                if size >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo("indexes/index.cdxj"), index)
        resources = [
            {
                "name": name,
                "path": f"{parent}/{name}",
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": n_bytes,
            }
            for parent, name, checksum, n_bytes in [
                ("archive", _WARC_FILENAME, digest, size),
                ("indexes", "index.cdxj", hashlib.sha256(index), len(index)),
            ]
        ]
        descriptor = {"profile": "data-package", "resources": resources}
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))
    return len(index_lines)


def _build_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: dict | None,
    captured_at: datetime,
) -> tuple[str, dict, bytes]:
    """Return the CDXJ key, CDXJ fields and gzipped WARC record for a page."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target_uri = _encode_url(page_id, url)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = original is not None and (original["page_id"], original["url"]) != (
        page_id,
        url,
    )
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = f"{block}\r\n\r\n".encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = _encode_url(
            original["page_id"], original["url"]
        )
        headers["WARC-Refers-To-Date"] = date
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    data = gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=3,
        mtime=0,
    )
    fields = {
        "url": target_uri,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "digest": digest,
    }
    return f"{_surt_key(target_uri)} {captured_at:%Y%m%d%H%M%S}", fields, data


def _record_id(page_id: int | None, url: bytes | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest)))}>"


def _encode_url(page_id: int | None, url: bytes | None) -> str:
    """Return a header-safe URL with whitespace and non-ASCII bytes percent-encoded."""
    if not url:
        return f"urn:page:{'unknown' if page_id is None else page_id}"
    return quote(url, safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the SURT key for a URL, reversing the host so that a site's pages sort together in the index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
