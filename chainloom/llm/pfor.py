"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block holds 256 values. All fields are little-endian:

    base       4 bytes   block minimum, subtracted from every value to give its residual
    width      1 byte    bit width needed for the chosen percentile of the residuals
    outliers   1 byte    number of residuals that exceed the bit width
    patch      1 byte    bytes needed for the high bits of the largest outlier
    low bits   32 bytes per bit of width
    outliers   per outlier, its position in the block (1 byte) and its high bits (`patch` bytes)

See Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006).
"""

from __future__ import annotations

from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("outliers", "u1"), ("patch", "u1")]
)
_WORD_BITS = 32
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte sizes, padding the last block with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    bases = blocks.min(axis=1)
    residuals = blocks - bases[:, None]
    sorted_residuals = np.sort(residuals, axis=1)
    widths = _bit_length(
        sorted_residuals[:, max(ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    )
    patch_sizes = (_bit_length(sorted_residuals[:, -1]) - widths + 7) // 8
    low_bit_masks = ((1 << widths) - 1).astype("<u4")[:, None]
    block_indices, positions = np.nonzero(residuals > low_bit_masks)
    outlier_counts = np.bincount(block_indices, minlength=len(blocks))

    block_sizes = (
        _HEADER_DTYPE.itemsize
        + widths * _BYTES_PER_BIT
        + outlier_counts * (1 + patch_sizes)
    )
    block_offsets = np.cumsum(block_sizes) - block_sizes
    data = np.empty(block_sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [bases, widths, outlier_counts, patch_sizes], _HEADER_DTYPE
    )
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[block_offsets] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in set(widths.tolist()) - {0}:
        has_width = widths == width
        packed = _pack_bits(residuals[has_width] & low_bit_masks[has_width], width)
        _sliding_windows(data, width * _BYTES_PER_BIT)[
            block_offsets[has_width] + _HEADER_DTYPE.itemsize
        ] = packed
    outlier_offsets = _compute_outlier_offsets(block_offsets, headers, block_indices)
    high_bits = residuals[block_indices, positions] >> widths[block_indices]
    data[outlier_offsets] = positions
    for byte in range(patch_sizes.max()):
        has_byte = patch_sizes[block_indices] > byte
        data[outlier_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data.tobytes(), block_sizes


def decode_blocks(encoded: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets into a flat array of values."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[block_offsets]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for width in set(widths.tolist()) - {0}:
        has_width = widths == width
        packed = _sliding_windows(data, width * _BYTES_PER_BIT)[
            block_offsets[has_width] + _HEADER_DTYPE.itemsize
        ]
        blocks[has_width] = _unpack_bits(packed, width)
    block_indices = np.repeat(np.arange(len(block_offsets)), headers["outliers"])
    outlier_offsets = _compute_outlier_offsets(block_offsets, headers, block_indices)
    high_bits = np.zeros(len(block_indices), "<u4")
    for byte in range(headers["patch"].max()):
        has_byte = headers["patch"][block_indices] > byte
        high_bits[has_byte] |= (
            data[outlier_offsets[has_byte] + 1 + byte].astype("<u4") << 8 * byte
        )
    blocks[block_indices, data[outlier_offsets]] |= high_bits << widths[block_indices]
    return (blocks + headers["base"][:, None]).ravel()


def _compute_outlier_offsets(
    block_offsets: np.ndarray, headers: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each outlier entry. `block_indices` must be in ascending order."""
    widths, counts, patch_sizes = (
        headers[name].astype(int) for name in ("width", "outliers", "patch")
    )
    section_offsets = block_offsets + _HEADER_DTYPE.itemsize + widths * _BYTES_PER_BIT
    ranks = np.arange(len(block_indices)) - (np.cumsum(counts) - counts)[block_indices]
    return section_offsets[block_indices] + ranks * (1 + patch_sizes[block_indices])


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each block. Every 32 values fill exactly `width` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        words[word_index] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= lane >> _WORD_BITS - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), "<u4")
    for lane_index in range(_WORD_BITS):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        lanes[lane_index] = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_index] |= words[word_index + 1] << _WORD_BITS - shift
    return (lanes & (1 << width) - 1).T.reshape(-1, BLOCK_SIZE)


def _sliding_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view whose row i is the `window_size` bytes starting at offset i."""
    return sliding_window_view(data, window_size, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
