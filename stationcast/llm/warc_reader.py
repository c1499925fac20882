"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

One stage parses each package's central directory and divides its CDXJ indexes into splits. Later
stages parse the splits into a filterable DataFrame of byte ranges and fetch only those ranges.
A large package is therefore read in parallel, and a single record costs one range read.
"""

import base64
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.documents import chunked
from stationcast.llm.zip_directory import (
    DEFLATED,
    STORED,
    data_position,
    read_directory,
)
from stationcast.operators.joins import join_lookup
from stationcast.sources.task_files import open_random_access
from stationcast.sources.workspace import materialize
from stationcast.tasks import task_count

INDEX_SPLIT_BYTES = 2**22

_INDEX_READ_BYTES = 2**18
_RECORD_READ_BYTES = 2**22
_ROWS_PER_BATCH = 4096
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_STREAM = 16 + zlib.MAX_WBITS
_RAW_STREAM = -zlib.MAX_WBITS
_SPLIT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "index": pa.string(),
        **dict.fromkeys(
            ["method", "index_at", "index_size", "low", "high"], pa.int64()
        ),
        "archives": pa.map_(pa.string(), pa.list_(pa.int64())),
    }
)
_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["url", "timestamp", "mime", "path", "member"], pa.string()),
        **dict.fromkeys(["position", "length"], pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["record_id", "record_type", "url", "refers_to_record", "payload_digest"],
            pa.string(),
        ),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_index(packages: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES) -> DataFrame:
    """Read the CDXJ indexes of ``packages`` into one row per indexed record.

    The output columns are ``url``, ``timestamp``, ``mime``, ``path``, ``member``, ``position`` (the
    byte offset from the start of the package) and ``length``.

    Only the ``path`` column of ``packages`` is used; null and duplicate paths are dropped. A
    compressed index is read as a single split. A package that is corrupt, has no index or has
    ZIP-compressed archive members raises an error that includes its path.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            (
                split
                for path in paths
                for split in _plan_index_splits(path, split_bytes)
            ),
            _SPLIT_SCHEMA,
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        return _to_record_batches(
            (entry for split in splits for entry in _read_index_entries(split)),
            _ENTRY_SCHEMA,
        )

    n_partitions = task_count(packages.sparkSession)
    paths = (
        packages.select("path").dropna().repartition(n_partitions, "path").distinct()
    )
    splits = paths.mapInArrow(
        plan_splits, from_arrow_schema(_SPLIT_SCHEMA)
    ).repartition(n_partitions, "path", "index", "low")
    return splits.mapInArrow(read_splits, from_arrow_schema(_ENTRY_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each row from ``read_index``, coalescing nearby range reads.

    The output columns are ``record_id``, ``record_type``, ``url``, ``refers_to_record``,
    ``payload_digest`` (without the algorithm prefix), ``headers`` (keyed by lowercase name) and
    ``payload`` (without HTTP headers; empty for a revisit). A response whose payload does not match
    its SHA-1 digest raises an error.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        records = map(_parse_record, _fetch(ranges))
        for chunk in chunked(
            records, _RECORD_READ_BYTES, lambda record: len(record[-1]) + 1024
        ):
            yield from _to_record_batches(chunk, _RECORD_SCHEMA)

    # Indexes are sorted by URL, so repartition by offset to co-locate records that are adjacent in a package.
    return (
        index.select("path", "position", "length")
        .repartition(
            task_count(index.sparkSession),
            "path",
            F.expr(f"position div {_RECORD_READ_BYTES}"),
        )
        .sortWithinPartitions("path", "position")
        .mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from each revisit's referenced response; null for other records."""
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'")
    responses = (
        records.where("record_type = 'response'")
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.struct(*columns).alias("original"),
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = join_lookup(
        revisits, responses, ["refers_to_record"], "record_id", "left"
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _plan_index_splits(path: str, split_bytes: int) -> Iterator[tuple]:
    with open_random_access(path) as file:
        try:
            members = list(read_directory(file))
            archives = [
                member
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            ]
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if (
                archives
                and not indexes
                or any(index.method not in (STORED, DEFLATED) for index in indexes)
            ):
                raise ValueError("It has no readable index")
            if any(archive.method != STORED for archive in archives):
                raise ValueError(
                    "Its archives are compressed as members, which rules out range reads"
                )
            extents = [
                (archive.name, [data_position(file, archive), archive.size])
                for archive in archives
            ]
            positions = [data_position(file, index) for index in indexes]
        except ValueError as error:
            raise ValueError(f"Cannot read {path}: {error}") from error
    for index, position in zip(indexes, positions):
        size = index.stored_size
        step = (
            split_bytes
            if index.method == STORED and not index.name.endswith(".gz")
            else max(size, 1)
        )
        for start in range(0, size, step):
            yield path, index.name, index.method, position, size, start, min(
                start + step, size
            ), extents


def _read_index_entries(split: dict) -> Iterator[tuple]:
    """Yield the entries whose lines start in ``split``, reading from one byte earlier to find the line boundary."""
    archives = {
        name.removeprefix("archive/"): (name, *extent)
        for name, extent in split["archives"]
    }
    cursor, size = max(split["low"] - 1, 0), split["index_size"]
    with open_random_access(split["path"]) as file:
        chunks = (
            file.read_at(
                min(_INDEX_READ_BYTES, size - start), split["index_at"] + start
            )
            for start in range(cursor, size, _INDEX_READ_BYTES)
        )
        if split["method"] == DEFLATED:
            chunks = _inflate(chunks, _RAW_STREAM)
        if split["index"].endswith(".gz"):
            chunks = _inflate(chunks, _GZIP_STREAM)
        for line in _iter_lines(chunks):
            if size > split["high"] <= cursor:
                return
            if (
                cursor >= split["low"]
                and line.strip()
                and not line.startswith(b"!meta ")
            ):
                _, timestamp, fields = line.decode().split(" ", 2)
                fields = json.loads(fields)
                member, member_offset, member_size = archives[
                    fields["filename"].removeprefix("archive/")
                ]
                offset, length = int(fields["offset"]), int(fields["length"])
                if not 0 <= offset <= offset + length <= member_size:
                    raise ValueError(
                        f"The index of {split['path']} points outside {member}"
                    )
                location = split["path"], member, member_offset + offset, length
                yield fields.get("url"), timestamp, fields.get("mime"), *location
            cursor += len(line) + 1


def _inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated gzip or raw DEFLATE streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch(ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes of sorted ``(path, position, length)`` ranges, coalescing nearby ranges into one read."""
    for (path, _), group in groupby(
        ranges, lambda byte_range: (byte_range[0], byte_range[1] // _RECORD_READ_BYTES)
    ):
        spans = [(position, position + length) for _, position, length in group]
        read_start, read_stop = spans[0][0], max(stop for _, stop in spans)
        with open_random_access(path) as file:
            data = file.read_at(read_stop - read_start, read_start)
        yield from (
            data[start - read_start : stop - read_start] for start, stop in spans
        )


def _parse_record(data: bytes) -> tuple:
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_STREAM)
    header_bytes, _, body = data.partition(b"\r\n\r\n")
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(f"Not a whole WARC record: {data[:80]!r}")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "response" and algorithm.lower() == "sha1":
        actual_digest = hashlib.sha1(payload).digest()
        if digest.upper() not in (
            base64.b32encode(actual_digest).decode(),
            actual_digest.hex().upper(),
        ):
            raise ValueError(
                f"The payload of {headers.get('warc-record-id')} does not match its digest"
            )
    header_values = map(
        headers.get,
        ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"),
    )
    return *header_values, digest or None, list(headers.items()), payload


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, pa.struct(schema)))
