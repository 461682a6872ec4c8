"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., "Super-Scalar RAM-CPU Cache Compression").

A block stores 128 unsigned 32-bit values as deltas from its minimum:

    header      minimum (4 bytes, little-endian), width, exception count, bytes per exception (1 each)
    planes      for each of the `width` low bits, 16 bytes holding that bit of every delta
    positions   1 byte per exception: the index of a delta that needs more than `width` bits
    overflows   the remaining high bits of each exception, little-endian

The last block is padded by repeating its last value.
"""

from __future__ import annotations

import math

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 128
DEFAULT_PERCENTILE = 90

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("overflow_bytes", "u1"),
    ]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _prefix_mask(counts: np.ndarray, length: int) -> np.ndarray:
    return np.arange(length) < counts[:, None]


def _section_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask per section of the bytes each block uses, with sections padded to their largest size in any block."""
    plane_bytes = headers["width"].astype(int) * _PLANE_BYTES
    position_mask = _prefix_mask(headers["exceptions"], headers["exceptions"].max())
    overflow_mask = (
        position_mask[:, :, None]
        & _prefix_mask(headers["overflow_bytes"], 4)[:, None, :]
    )
    header_mask = np.ones((len(headers), _HEADER.itemsize), bool)
    return [
        header_mask,
        _prefix_mask(plane_bytes, plane_bytes.max()),
        position_mask,
        overflow_mask.reshape(len(headers), -1),
    ]


def pack(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode `values`, returning the packed blocks and their byte offsets, including the final end offset.

    Each block uses the smallest bit width that fits `percentile` percent of its deltas.
    """
    if not len(values):
        return b"", np.zeros(1, np.int64)
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), "edge").reshape(
        -1, BLOCK_VALUES
    )
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    percentile_index = max(math.ceil(BLOCK_VALUES * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.sort(deltas)[:, percentile_index])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["overflow_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    masks = _section_masks(headers)
    planes = [
        np.packbits(deltas & (1 << bit) != 0, axis=1)
        for bit in range(headers["width"].max())
    ]
    position_mask = masks[2]
    exception_indices = np.nonzero(high_bits)
    positions = np.zeros(position_mask.shape, np.uint8)
    overflows = np.zeros(position_mask.shape, "<u4")
    positions[position_mask], overflows[position_mask] = (
        exception_indices[1],
        high_bits[exception_indices],
    )
    padded = np.hstack(
        [headers[:, None].view(np.uint8), *planes, positions, overflows.view(np.uint8)]
    )
    is_used = np.hstack(masks)
    return padded[is_used].tobytes(), lengths_to_offsets(
        np.count_nonzero(is_used, axis=1)
    )


def unpack(
    packed: bytes, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Return the values in [`start`, `end`), using `block_offsets` to decode only the blocks that contain them."""
    if start >= end:
        return np.zeros(0, "<u4")
    offsets = block_offsets[start // BLOCK_VALUES : math.ceil(end / BLOCK_VALUES) + 1]
    data = np.frombuffer(packed, np.uint8)
    headers = data[offsets[:-1, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    masks = _section_masks(headers)
    is_used = np.hstack(masks)
    padded = np.zeros(is_used.shape, np.uint8)
    padded[is_used] = data[offsets[0] : offsets[-1]]
    _, planes, positions, overflows = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )

    values = np.zeros((len(headers), BLOCK_VALUES), "<u4")
    for bit in reversed(range(headers["width"].max())):
        values <<= 1
        values |= np.unpackbits(
            planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES], axis=1
        )
    position_mask = masks[2]
    block_ids = np.nonzero(position_mask)[0]
    values[block_ids, positions[position_mask]] |= (
        overflows.copy().view("<u4")[position_mask] << headers["width"][block_ids]
    )
    values += headers["minimum"][:, None]
    return values.ravel()[start % BLOCK_VALUES :][: end - start]
