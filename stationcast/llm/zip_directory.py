"""Locate the members of a ZIP or ZIP64 file using a few range reads.

Record layouts follow PKWARE's APPNOTE.TXT, section 4.3, with unused fields skipped.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format for each record type.
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_DIRECTORY_END = b"PK\x05\x06", "<12xIIH"
_ZIP64_END = b"PK\x06\x06", "<40xQQ"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"

_ZIP64_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_LENGTH = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    header_at: int
    stored_size: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP file. Raises ``ValueError`` if the file is invalid, truncated or encrypted."""
    directory = file.read_at(*_directory_range(file))
    offset = 0
    while offset < len(directory):
        flags, method, stored_size, size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, offset
        )
        name_offset = offset + _record_size(_DIRECTORY_ENTRY)
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        size, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset], extra
        )
        yield Member(name, method, header_offset, stored_size, size)
        offset = name_offset + sum(lengths)


def data_position(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    header = file.read_at(_record_size(_LOCAL_HEADER), member.header_at)
    return member.header_at + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR)
        + _record_size(_DIRECTORY_END)
        + _MAX_COMMENT_LENGTH,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the comment, so only accept a record whose comment ends at EOF.
    offset = len(tail)
    while (offset := tail.rfind(_DIRECTORY_END[0], 0, offset)) >= 0:
        comment_size = len(tail) - offset - _record_size(_DIRECTORY_END)
        if (
            comment_size >= 0
            and _unpack(_DIRECTORY_END, tail, offset)[2] == comment_size
        ):
            break
    else:
        raise ValueError("No end of a ZIP directory was found")
    locator_offset = offset - _record_size(_ZIP64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (zip64_end_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
        return _unpack(
            _ZIP64_END, file.read_at(_record_size(_ZIP64_END), zip64_end_offset)
        )
    return _unpack(_DIRECTORY_END, tail, offset)[:2]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    offset = 0
    while _ZIP64_SENTINEL in values and offset + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(_ZIP64_SENTINEL)}Q", extra, offset + 4
                )
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        offset += 4 + length
    return values


def _unpack(record_spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or offset + _record_size(
        record_spec
    ) > len(data):
        raise ValueError(f"Expected a ZIP record that starts with {signature!r}")
    return struct.unpack_from(layout, data, offset)


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])
