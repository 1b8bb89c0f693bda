"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block stores 128 values as offsets from the block minimum. The low bits of every value are bit-packed at the width
needed for a chosen percentile; values that need more bits store their high bits in an exception list. See Zukowski
et al., "Super-scalar RAM-CPU cache compression" (ICDE 2006). Block layout (little-endian):

    header       minimum u32, width u8, number of exceptions u8, bytes per exception u8
    low bits     one 16-byte bit plane per bit of the width, least significant first
    exceptions   their positions (one byte each), followed by their high bits
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from funnelworks.llm.arrays import lengths_to_offsets, concat_ranges
from funnelworks.llm.texts import get_byte_buffers, cut

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the offset of each block. The final block is padded by repeating the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), HEADER_DTYPE)
    header["minimum"] = blocks.min(1)
    blocks -= header["minimum"][:, None]

    sorted_blocks = np.sort(blocks, axis=1)
    header["width"] = widths = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
    )
    header["exception_bytes"] = exception_bytes = (
        _bit_length(sorted_blocks[:, -1]) - widths + 7
    ) // 8

    planes = np.empty((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, PLANE_BYTES
        )

    high_bits = blocks >> widths[:, None].astype(np.uint32)
    exception_indices = np.flatnonzero(high_bits != 0)
    header["exceptions"] = exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    high_bytes = high_bits.ravel()[exception_indices].view(np.uint8).reshape(-1, 4)
    return _interleave(
        (header.view(np.uint8), np.full(len(blocks), HEADER_DTYPE.itemsize)),
        (
            planes[np.arange(planes.shape[1]) < widths[:, None]].ravel(),
            widths * PLANE_BYTES,
        ),
        ((exception_indices % BLOCK_SIZE).astype(np.uint8), exception_counts),
        (
            high_bytes[
                np.arange(4) < exception_bytes[exception_indices // BLOCK_SIZE, None]
            ],
            exception_counts * exception_bytes,
        ),
    )


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte offsets in `starts`."""
    header = (
        data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    widths, exception_counts, exception_bytes = (
        header[field].astype(np.int64)
        for field in ("width", "exceptions", "exception_bytes")
    )
    plane_starts = starts + HEADER_DTYPE.itemsize
    exception_starts = plane_starts + widths * PLANE_BYTES

    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for low_bit in range(0, widths.max(initial=0), 8):
        byte = np.zeros(blocks.shape, np.uint8)
        for bit in range(low_bit, low_bit + 8):
            plane = np.zeros((len(starts), PLANE_BYTES), np.uint8)
            plane[widths > bit] = sliding_window_view(data, PLANE_BYTES)[
                plane_starts[widths > bit] + bit * PLANE_BYTES
            ]
            byte |= np.unpackbits(plane, bitorder="little").reshape(
                blocks.shape
            ) * np.uint8(1 << bit % 8)
        blocks |= byte.astype(np.uint32) << low_bit

    block_ids = np.repeat(np.arange(len(starts)), exception_counts)
    high_bytes = np.zeros((len(block_ids), 4), np.uint8)
    high_bytes[np.arange(4) < exception_bytes[block_ids, None]] = data[
        concat_ranges(
            exception_starts + exception_counts, exception_counts * exception_bytes
        )
    ]
    blocks[
        block_ids, data[concat_ranges(exception_starts, exception_counts)]
    ] |= high_bytes.view("<u4").ravel() << widths[block_ids].astype(np.uint32)
    return (blocks + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _interleave(
    *sections: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sections into contiguous blocks. Each section is a tuple of (bytes for all blocks, size per block)."""
    parts = [
        cut(data, lengths_to_offsets(sizes), pa.large_binary())
        for data, sizes in sections
    ]
    return get_byte_buffers(
        pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
    )
