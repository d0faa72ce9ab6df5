"""Aggregate counts per 64-bit key across all slices of a host, shuffling a few bytes per key.

Each slice range-partitions its sorted keys and sends one packet per key range. Each range sums the
counts and replies to each slice with the totals of the keys that were sent more than once.

Most keys occur once, so the exchange runs twice. The first round uses `truncate_keys` to filter out
nearly all unique keys without ever dropping a shared one. The second sends the remaining keys in
full. See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013).
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from zstandard import compress, decompress

from chainloom.llm.batches import changes

SLICE_KEY = ("host", "slice")
PACKET_SCHEMA = "host string, slice long, key_range long, packet binary"

_SLICES_PER_RANGE = 2
# Truncated key space size per key sent. About one in this many unique keys is a false positive.
_KEY_SPACE_FACTOR = 32
_PACKED_DTYPE = np.dtype("<u8")


def truncate_keys(keys: np.ndarray, num_host_keys: int) -> np.ndarray:
    """Truncate keys, preserving order, to just enough bits for about `num_host_keys` keys."""
    return keys // np.uint64(max(2**64 // (_KEY_SPACE_FACTOR * num_host_keys), 1))


def build_count_packets(
    slice_rows: pa.Table,
    keys: np.ndarray,
    key_ranges: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build a slice's `PACKET_SCHEMA` rows. Replies identify keys by their ascending `positions`."""
    boundaries = [*np.flatnonzero(changes(key_ranges)), len(key_ranges)]
    packets = [
        _pack(counts[start:end], positions[start:end], keys[start:end])
        for start, end in pairwise(boundaries)
    ]
    slice_columns = {
        name: pa.repeat(slice_rows[name][0], len(packets)) for name in SLICE_KEY
    }
    packet_columns = {
        "key_range": key_ranges[boundaries[:-1]],
        "packet": pa.array(packets, pa.binary()),
    }
    return pa.table(slice_columns | packet_columns)


def assign_key_ranges(keys: np.ndarray, num_slices: int) -> np.ndarray:
    """Return the range of each full key. The number of ranges grows with the host's slice count."""
    high_bits = (keys >> np.uint64(32)).astype(np.int64)
    return high_bits * ceil(num_slices / _SLICES_PER_RANGE) >> 32


def aggregate_count_packets(packets: DataFrame) -> GroupedData:
    """Sum the counts in each key range and return the replies grouped by destination slice."""
    return (
        packets.groupBy("host", "key_range")
        .applyInArrow(_sum_packet_counts, PACKET_SCHEMA)
        .groupBy(*SLICE_KEY)
    )


def decode_total_counts(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending positions of a slice's shared keys and their totals across all slices."""
    packets = replies.sort_by("key_range")["packet"].to_pylist()
    counts, positions = np.hstack(
        [np.empty((2, 0), _PACKED_DTYPE), *(_unpack(packet, 2) for packet in packets)]
    )
    return positions.astype(np.int64), counts.astype(np.int64)


def _sum_packet_counts(packets: pa.Table) -> pa.Table:
    unpacked = [_unpack(packet, 3) for packet in packets["packet"].to_pylist()]
    packet_ends = np.cumsum([columns.shape[1] for columns in unpacked])
    counts, positions, keys = np.hstack(unpacked)
    _, key_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_ids, counts).astype(_PACKED_DTYPE)[key_ids]
    shared_indices = np.flatnonzero(totals > counts)
    by_sender = np.split(
        shared_indices, np.searchsorted(shared_indices, packet_ends[:-1])
    )
    replies = pa.array(
        [
            _pack(totals[indices], positions[indices])
            for indices in by_sender
            if indices.size
        ],
        "binary",
    )
    senders = packets.drop_columns("packet").filter(
        [indices.size > 0 for indices in by_sender]
    )
    return senders.append_column("packet", replies)


def _pack(counts: np.ndarray, *sorted_columns: np.ndarray) -> bytes:
    """Delta-encode the sorted columns, then split all columns into byte planes and compress."""
    deltas = (
        np.diff(column.astype(_PACKED_DTYPE), prepend=np.uint64(0))
        for column in sorted_columns
    )
    values = np.array([counts.astype(_PACKED_DTYPE), *deltas], _PACKED_DTYPE)
    return compress(values[..., None].view(np.uint8).swapaxes(1, 2).tobytes(), 1)


def _unpack(packet: bytes, num_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(decompress(packet), np.uint8).reshape(
        num_columns, _PACKED_DTYPE.itemsize, -1
    )
    values = byte_planes.swapaxes(1, 2).copy().view(_PACKED_DTYPE)[..., 0]
    values[1:] = np.cumsum(values[1:], axis=1)
    return values
