"""Multi-index hashing for Hamming radius search over 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from functools import cache
from itertools import combinations, pairwise

import numpy as np

from ledgerwind.llm.arrays import find_equal_pairs


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with up to ``most`` bits set."""
    bit_combinations = (
        bits for count in range(most + 1) for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


class HammingIndex:
    """An index that splits fingerprints into bit blocks, with one sorted lookup table per block.

    Two fingerprints within ``radius`` have at least one block that differs by at most ``radius // blocks`` bits.
    Probing every table within that distance therefore produces no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._block_radius = radius // blocks
        self._tables = []
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
            values = self._block(fingerprints, low, high)
            order = np.argsort(values)
            self._tables.append((low, high, values[order], order))

    @staticmethod
    def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (fingerprints >> low) & ((1 << high - low) - 1)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the Hamming radius."""
        encoded_pairs = []
        for low, high, values, order in self._tables:
            masks = _bit_flip_masks(high - low, self._block_radius)
            probe_idx, table_idx = find_equal_pairs(
                (self._block(queries, low, high)[:, None] ^ masks).ravel(), values
            )
            query_idx = probe_idx // len(masks)
            stored_idx = order[table_idx]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            encoded_pairs.append(
                query_idx[within_radius] * len(order) + stored_idx[within_radius]
            )
        return np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(self._fingerprints)
        )
