"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np

from ledgerwind.llm.arrays import mix64, prefix_sums

_HASH_BASE = 0x9E3779B97F4A7C15
# Unicode has no letters or digits beyond its first four planes.
_NUM_CODE_POINTS = 0x40000
_CHARS_PER_CHUNK = 1_000_000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _unicode_categories() -> np.ndarray:
    return np.array(
        [unicodedata.category(chr(code)) for code in range(_NUM_CODE_POINTS)]
    )


@cache
def category_table(*prefixes: str) -> np.ndarray:
    """Return a boolean lookup table of the code points whose Unicode category starts with any of ``prefixes``.

    Callers must clip code points beyond the end of the table.
    """
    return np.any(
        [np.char.startswith(_unicode_categories(), prefix) for prefix in prefixes],
        axis=0,
    )


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and of its inverse, modulo ``2 ** 64``."""
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _find_words(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word start offsets, end offsets and hashes in chunks, since hashing uses tens of bytes per character."""
    chunk_start = 0
    while chunk_start <= len(text):
        chunk_end = text.find(" ", chunk_start + _CHARS_PER_CHUNK) + 1 or len(text) + 1
        codes = code_points(text[chunk_start:chunk_end])
        is_word_char = category_table("L", "M", "N").take(codes, mode="clip")
        starts, ends = (
            np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        # Polynomial hash over the chunk; the inverse power at each word's start makes its hash position-independent.
        powers, inverse_powers = _hash_powers(len(codes).bit_length())
        sums = np.add.reduceat(codes * is_word_char * powers[: len(codes)], starts)
        yield chunk_start + starts, chunk_start + ends, mix64(
            sums * inverse_powers[starts]
        )
        chunk_start = chunk_end


class Words:
    """The words in a batch of texts, indexed consecutively. A word is a case-folded run of letters, marks and digits.

    ``hashes`` and ``lengths`` have one entry per word. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        casefolded = [text.casefold() for text in texts]
        self._joined = " ".join(casefolded)
        self._starts, self._ends, self.hashes = map(
            np.concatenate, zip(*_find_words(self._joined), strict=True)
        )
        self.lengths = self._ends - self._starts
        self.bounds = np.searchsorted(
            self._starts, prefix_sums(np.array([len(text) + 1 for text in casefolded]))
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, start_index: int, count: int) -> list[str]:
        span = slice(start_index, start_index + count)
        return [
            self._joined[start:end]
            for start, end in zip(self._starts[span], self._ends[span], strict=True)
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and total word length of each shingle of ``width`` consecutive words."""
        count = max(0, len(self.hashes) - width + 1)
        hashes = np.zeros(count, np.uint64)
        for offset in range(width):
            hashes = hashes * _HASH_BASE + self.hashes[offset : offset + count]
        cumulative_lengths = prefix_sums(self.lengths)
        return (
            mix64(hashes),
            cumulative_lengths[width : width + count] - cumulative_lengths[:count],
        )
