"""Encode text into token IDs using the ``tokenizers`` library.

IDs are stored in a binary column of little-endian uint32 values; decode with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

from ledgerwind.llm.arrays import prefix_sums
from ledgerwind.llm.documents import select_texts
from ledgerwind.llm.workers import map_texts

ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 1024 * 1024

_WORD_CACHE_CAPACITY = 1 << 20
_WORDS_PER_CALL = 512
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# The byte-level pre-tokenizer never splits runs of Latin, Greek and Cyrillic letters, which are classified the same
# way in all recent Unicode versions.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{0530}-\x{10FFFF}]+$"
_PLAIN_WORDS_PER_TEXT = 64
_INVALID_UTF8_BYTE = 0xC0


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _splits_at_spaces(definition: dict) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and a following space, period or comma."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            not any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
            and all(
                "!" <= char <= "~" and char not in ".,"
                for char in added_token["content"]
            )
            for added_token in definition.get("added_tokens", ())
        )
    )


def _offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _array_from_offsets(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _split_words(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits occur only where a space or newline definitely follows non-whitespace, or a period or comma follows a-z.
    """
    offsets, data = _offsets_and_bytes(values)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    after_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], _MULTIBYTE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_word]] = is_boundary[punctuation[after_letter]] = (
        is_boundary[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(pa.large_binary(), word_offsets, data), np.searchsorted(
        word_offsets, offsets
    )


def _interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking the next value from ``first`` where ``mask`` is true, else from ``second``."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second.cast(first.type)]).take(indices)


class _BinaryArena:
    """Preallocated, fixed-size storage for binary values, indexed in insertion order."""

    def __init__(self, values: int, size: int) -> None:
        self._offsets = np.zeros(values + 1, np.int32)
        self._content = np.empty(size, np.uint8)

    def put(self, start_index: int, values: pa.Array) -> int:
        """Store as many values as fit, beginning at ``start_index``, and return the number stored."""
        offsets, data = _offsets_and_bytes(
            values[: len(self._offsets) - 1 - start_index]
        )
        start_byte = self._offsets[start_index]
        count = np.searchsorted(offsets, len(self._content) - start_byte, "right") - 1
        self._offsets[start_index : start_index + count + 1] = (
            start_byte + offsets[: count + 1]
        )
        self._content[start_byte : start_byte + offsets[count]] = data[: offsets[count]]
        return count

    def head(self, count: int) -> pa.Array:
        return _array_from_offsets(
            pa.binary(), self._offsets[: count + 1], self._content
        )


class _WordCache:
    """Token ID cache for up to ``capacity`` words, using a quarter of the memory of a dict.

    Lookups hash a word to a slot and compare it with the full stored word. Frequent words tend to appear early, so
    a hash collision keeps the existing entry, and the newer half of the entries is evicted when the cache is full.
    """

    def __init__(self, capacity: int) -> None:
        self._slots = np.full(4 * capacity, -1, np.int32)
        self._count = 0
        self._words = _BinaryArena(capacity, 16 * capacity)
        self._ids = _BinaryArena(capacity, 24 * capacity)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs for each word, calling ``encode`` on cache misses. ``words`` must be distinct."""
        slots = np.fromiter(
            map(xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.int64
        ) % len(self._slots)
        entries = self._slots[slots]
        cached_words = self._words.head(self._count).take(
            pa.array(entries, mask=entries < 0)
        )
        is_miss = (
            pc.not_equal(cached_words, words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        cached_ids = self._ids.head(self._count).take(entries[~is_miss])
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        is_free = entries[is_miss] < 0
        self._remember(
            slots[is_miss][is_free], new_words.filter(is_free), new_ids.filter(is_free)
        )
        return _interleave(is_miss, new_ids, cached_ids)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        count = min(
            self._words.put(self._count, words), self._ids.put(self._count, ids)
        )
        self._slots[slots[:count]] = np.arange(self._count, self._count + count)
        self._count += count
        if count < len(words):
            self._count //= 2
            self._slots[self._slots >= self._count] = -1


class _MergeOnlyTokenizer:
    """Apply only the BPE merges, skipping expensive pre-tokenization for words it would not split anyway.

    Words are batched into one string, separated by a byte that never occurs in UTF-8. The result matches the full
    tokenizer unless a merge contains that byte or an added token can occur inside a word.
    """

    def __init__(self, tokenizer: Tokenizer, vocab: dict[str, int]) -> None:
        self._merges = Tokenizer(tokenizer.model)
        # Byte-to-Unicode table: printable non-space bytes map to themselves, the rest to code points from 256 up.
        is_remapped = np.array(
            [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
        )
        self._characters = np.where(
            is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)
        ).astype("<u2")
        self._fence_id = vocab.get(chr(_INVALID_UTF8_BYTE))
        is_separator_safe = [
            token for token in vocab if chr(_INVALID_UTF8_BYTE) in token
        ] == [chr(_INVALID_UTF8_BYTE)]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.is_exact = is_separator_safe and not any(
            token.content.isalpha() for token in added_tokens
        )

    def ids(self, words: pa.Array) -> np.ndarray:
        offsets, data = _offsets_and_bytes(words)
        mapped_text = (
            self._characters[np.insert(data, offsets[1:], _INVALID_UTF8_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_starts = (offsets + np.arange(len(offsets)))[
            :-1:_PLAIN_WORDS_PER_TEXT
        ].tolist()
        chunks = [
            mapped_text[start:end]
            for start, end in pairwise([*chunk_starts, len(mapped_text)])
        ]
        encodings = (
            self._merges.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids[ids != self._fence_id]


class Encoder:
    """Encode texts to the same IDs as ``tokenizers``, without adding special tokens, padding or truncating.

    Byte-level BPE encodes each word independently, so only words missing from the per-process cache are tokenized,
    which is several times faster. Other tokenizer types fall back to encoding the full texts.
    """

    def __init__(
        self, definition: str, cache_capacity: int = _WORD_CACHE_CAPACITY
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(definition))
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._memory, self._bare = _WordCache(cache_capacity), _MergeOnlyTokenizer(
            self._tokenizer, vocab
        )

    def _ids(self, words: pa.Array) -> np.ndarray:
        word_strings = (
            words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = []
        for start in range(0, len(word_strings), _WORDS_PER_CALL):
            batch = [word_strings[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return np.array(ids, ID_TYPE)

    def _per_word(
        self, words: pa.Array, encode: Callable[[pa.Array], np.ndarray]
    ) -> pa.Array:
        ids = encode(words)
        # Tokens cover the words byte for byte, so cumulative token lengths locate the word boundaries.
        id_offsets = np.searchsorted(
            prefix_sums(self._token_bytes[ids]), _offsets_and_bytes(words)[0]
        )
        return _array_from_offsets(
            pa.large_binary(), id_offsets * ID_TYPE.itemsize, ids
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain &= self._bare.is_exact
        plain_ids = self._per_word(words.filter(is_plain), self._bare.ids)
        return _interleave(
            is_plain, plain_ids, self._per_word(words.filter(~is_plain), self._ids)
        )

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                values.to_pylist(), add_special_tokens=False
            )
            ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return np.concatenate(ids_per_text), prefix_sums(
                np.array([len(ids) for ids in ids_per_text])
            )
        words, text_offsets = _split_words(values)
        dict_encoded = words.dictionary_encode()
        distinct_word_ids = self._memory.recall(
            dict_encoded.dictionary, self._encode_words
        )
        offsets, data = _offsets_and_bytes(distinct_word_ids.take(dict_encoded.indices))
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    # Spark allocates one core per task, so the tokenizer's thread pool would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def build_id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token IDs between each pair of consecutive offsets into one binary value."""
    return _array_from_offsets(pa.large_binary(), offsets * ID_TYPE.itemsize, ids).cast(
        pa.binary()
    )


def make_text_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an executor-side wrapper around ``Encoder.encode`` that appends ``eos_id`` to each text.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_cached_encoder(definition.value).encode(values)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    return encode


def tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return one row per document, with token ``ids`` ending in ``eos_id``. Null or empty text yields only that ID."""
    encode = make_text_encoder(documents.sparkSession, tokenizer_path, eos_id)
    return map_texts(
        select_texts(documents),
        lambda values: [build_id_column(*encode(values))],
        "ids binary",
        ENCODING_SLICE_BYTES,
    )
