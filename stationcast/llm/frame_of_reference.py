"""A seekable file format for uint32 ids, using patched frame-of-reference (PFOR) blocks (Zukowski et al., 2006).

All integers are little-endian. A file contains the blocks, then an index of uint64 byte offsets (the start
of each block and the end of the last), then a footer: the id count, the index offset and the magic bytes.

Each block encodes 256 ids; the last block is padded by repeating its final id. The block layout is:

- header: the minimum id (uint32), then ``width``, ``n_exceptions`` and ``patch_bytes`` (one byte each)
- deltas: the low ``width`` bits of each id minus the minimum; ``width`` covers a given percentile of the deltas
- exceptions: for each delta that overflows, its position in the block (one byte) and high bits (``patch_bytes``)
"""

import math
import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

IDS_PER_BLOCK = 256
PERCENTILE = 90
ID_TYPE = np.dtype("<u4")

_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_bytes", "u1")]
)
_FOOTER = "<QQ8s"
_MAGIC = b"PFOR256\x01"
_IDS_PER_BATCH = 512 * IDS_PER_BLOCK


class BlockWriter:
    """Streaming writer that appends ids to an open file, keeping only a bounded buffer and the index in memory."""

    def __init__(self, file: BinaryIO, percentile: float = PERCENTILE):
        self.n_ids = 0
        self._file, self._percentile = file, percentile
        self._waiting = bytearray()
        self._block_sizes = [np.zeros(1, np.int64)]

    def append(self, ids: bytes) -> None:
        """Append ids encoded as little-endian 32-bit integers."""
        self._waiting += ids
        self.n_ids += len(ids) // ID_TYPE.itemsize
        while len(self._waiting) >= _IDS_PER_BATCH * ID_TYPE.itemsize:
            self._encode(_IDS_PER_BATCH * ID_TYPE.itemsize)

    def finish(self) -> None:
        """Flush any buffered ids, then write the index and the footer."""
        if self._waiting:
            self._encode(len(self._waiting))
        offsets = np.concatenate(self._block_sizes).cumsum().astype("<u8")
        self._file.write(
            offsets.tobytes() + struct.pack(_FOOTER, self.n_ids, offsets[-1], _MAGIC)
        )

    def _encode(self, n_bytes: int) -> None:
        data, sizes = encode_blocks(
            np.frombuffer(self._waiting[:n_bytes], ID_TYPE), self._percentile
        )
        del self._waiting[:n_bytes]
        self._file.write(data.tobytes())
        self._block_sizes.append(sizes)


def read_ids(file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    footer_size = struct.calcsize(_FOOTER)
    n_ids, index_offset, magic = struct.unpack(
        _FOOTER, file.read_at(footer_size, file.size() - footer_size)
    )
    if magic != _MAGIC or not 0 <= start <= stop <= n_ids:
        raise ValueError(f"Not a complete id file that holds ids {start} to {stop}")
    start_block = start // IDS_PER_BLOCK
    stop_block = math.ceil(stop / IDS_PER_BLOCK)
    bounds = np.frombuffer(
        file.read_at(
            8 * (stop_block - start_block + 1), index_offset + 8 * start_block
        ),
        "<i8",
    )
    data = np.frombuffer(
        file.read_at(int(bounds[-1] - bounds[0]), int(bounds[0])), np.uint8
    )
    ids = np.empty((stop_block - start_block, IDS_PER_BLOCK), ID_TYPE)
    offsets = bounds[:-1] - bounds[0]
    for block_idx in range(0, len(ids), step := _IDS_PER_BATCH // IDS_PER_BLOCK):
        ids[block_idx : block_idx + step] = decode_blocks(
            data, offsets[block_idx : block_idx + step]
        )
    return ids.ravel()[
        start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
    ]


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids as PFOR blocks, returning the encoded bytes and the size of each block."""
    blocks = np.pad(
        ids.astype(ID_TYPE), (0, -len(ids) % IDS_PER_BLOCK), mode="edge"
    ).reshape(-1, IDS_PER_BLOCK)
    sorted_ids = np.sort(blocks, axis=1)
    bases = sorted_ids[:, 0]
    deltas = blocks - bases[:, None]
    widths = _bit_lengths(
        sorted_ids[:, max(math.ceil(IDS_PER_BLOCK * percentile / 100), 1) - 1] - bases
    )
    patch_bytes = (_bit_lengths(sorted_ids[:, -1] - bases) - widths + 7) // 8
    block_indices, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(ID_TYPE)[:, None]
    )
    n_exceptions = np.bincount(block_indices, minlength=len(blocks))
    headers = np.rec.fromarrays(
        [bases, widths, n_exceptions, patch_bytes], dtype=_HEADER
    )

    sizes = _HEADER.itemsize + _packed_size(widths) + n_exceptions * (1 + patch_bytes)
    data = np.empty(sizes.sum(), np.uint8)
    offsets = sizes.cumsum() - sizes
    _sliding_windows(data, _HEADER.itemsize)[offsets] = np.frombuffer(
        headers, np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width], bitorder="little").reshape(
            -1, _packed_size(width)
        )
        _sliding_windows(data, _packed_size(width))[
            offsets[has_width] + _HEADER.itemsize
        ] = packed
    _, exception_offsets = _locate_exceptions(headers, offsets)
    data[exception_offsets] = positions
    high_bits = deltas[block_indices, positions] >> widths[block_indices]
    for byte in range(patch_bytes.max()):
        has_byte = patch_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets in ``data``, returning one row of ids per block."""
    headers = _sliding_windows(data, _HEADER.itemsize)[offsets].view(_HEADER).ravel()
    widths = headers["width"].astype(np.int64)
    patch_bytes = headers["patch_bytes"]
    deltas = np.zeros((len(offsets), IDS_PER_BLOCK), ID_TYPE)
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        packed = _sliding_windows(data, _packed_size(width))[
            offsets[has_width] + _HEADER.itemsize
        ]
        bits = np.zeros((len(packed) * IDS_PER_BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[has_width] = (
            np.packbits(bits, bitorder="little")
            .view(ID_TYPE)
            .reshape(-1, IDS_PER_BLOCK)
        )
    block_indices, exception_offsets = _locate_exceptions(headers, offsets)
    high_bits = np.zeros(len(block_indices), np.int64)
    for byte in range(patch_bytes.max()):
        has_byte = patch_bytes[block_indices] > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    deltas[block_indices, data[exception_offsets]] |= (
        high_bits << widths[block_indices]
    ).astype(ID_TYPE)
    return deltas + headers["base"][:, None]


def _locate_exceptions(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception in the given blocks."""
    widths, counts, patch_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    block_indices = np.repeat(np.arange(len(headers)), counts)
    exception_indices = (
        np.arange(len(block_indices)) - (counts.cumsum() - counts)[block_indices]
    )
    list_offsets = offsets + _HEADER.itemsize + _packed_size(widths)
    return block_indices, list_offsets[block_indices] + exception_indices * (
        1 + patch_bytes[block_indices]
    )


def _packed_size(width):
    return width * (IDS_PER_BLOCK // 8)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + length]``."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)
