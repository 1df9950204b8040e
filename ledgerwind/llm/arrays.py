"""NumPy helpers for ragged ranges and 64-bit hashes."""

from __future__ import annotations

import numpy as np


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums along the first axis, with a leading zero."""
    sums = np.zeros((len(values) + 1, *np.shape(values)[1:]), np.int64)
    np.cumsum(values, axis=0, dtype=np.int64, out=sums[1:])
    return sums


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of each element's range index and value."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - prefix_sums(lengths)[:-1])[range_indices],
    )


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct positions covered by fixed-width ranges. ``starts`` must be in ascending order."""
    clipped_starts = starts.copy()
    clipped_starts[1:] = np.maximum(starts[1:], starts[:-1] + width)
    return expand_ranges(clipped_starts, starts + width)[1]


def find_equal_pairs(
    queries: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` of all pairs of equal values."""
    return expand_ranges(
        np.searchsorted(sorted_values, queries, "left"),
        np.searchsorted(sorted_values, queries, "right"),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values; the inverse of ``to_bits``."""
    return np.packbits(bits, bitorder="little").view("<u8")
