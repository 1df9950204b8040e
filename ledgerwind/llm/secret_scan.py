"""Detect and redact credentials.

Three patterns are always reported: a value assigned to a name like ``password``, a cloud access key, and a long hex
string. Any other long string near a sensitive keyword is scored by novelty: the bytes it adds to the compressed
size of its context, using a zstandard dictionary of common identifiers. Names, paths and placeholders compress
well and add little, while a random key adds roughly its own length. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.llm.documents import select_texts, text_or_empty
from ledgerwind.llm.workers import map_texts, prepare_workers

PLACEHOLDER = "[REDACTED]"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Words commonly used in identifiers and placeholders near credentials.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument attribute authentication authorization bearer
    buffer builder cache callback certificate change client config configuration connection content context
    controller create credentials current database default delete description digest directory dummy encoded
    encrypted encryption endpoint environment error example exception expiration expired factory field file filter
    format function generate generator handler hash header here identifier identity implementation initialize
    instance interface invalid key length listener loader local login manager maximum message method middleware
    minimum model name number object options parameter password path payload permission placeholder policy private
    process production properties provider public refresh register replace repository request required reset
    resolver resource response result sample secret security server service session settings signature storage
    store string test timeout token type update user username validate validation validator value variable
    verification version with your
""".split()

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"passw|passphrase|pwd|secret|token|key|credential|bearer|auth(?!or(?!i[sz]))|signature|cookie|session",
    re.ASCII | re.IGNORECASE,
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])")
_NUMBER_OR_URL_PATTERN = re.compile(r"[0-9TZ/_.+-]+|//[a-z0-9/_.-]+")
_NON_ALPHANUMERIC_BYTES = bytes(
    byte for byte in range(256) if not bytes([byte]).isalnum()
)
# On long strings, entropy coding adapts to the alphabet, so random hex costs only half a byte per character.
_HEX_NOVELTY, _LEARNING_BYTES = 0.5, 32
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, novelty: double>>"
)


@dataclass(frozen=True)
class NoveltyRules:
    """Settings for compression-based secret detection.

    A candidate has at least ``min_length`` characters and a sensitive keyword in the preceding ``reach`` characters.
    It is reported if it adds ``min_novelty`` compressed bytes per character to the ``context`` characters on either
    side. ``identifiers`` form the compression dictionary; extend them with words specific to your codebase.
    """

    min_length: int = 16
    reach: int = 48
    context: int = 1024
    min_novelty: float = 0.75
    identifiers: tuple[str, ...] = tuple(IDENTIFIER_WORDS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None


def _normalize_text(text: str) -> bytes:
    """Keep only ASCII letters and digits, so that ``api_key`` and ``api-key`` are equivalent."""
    return text.encode().translate(None, _NON_ALPHANUMERIC_BYTES)


def _is_benign(candidate: str) -> bool:
    """Check whether a string is a date, number, plain URL or just words. These can score high but are not secrets."""
    n_non_word_chars = sum(map(str.isalnum, _WORD_PATTERN.sub("", candidate)))
    return n_non_word_chars <= len(candidate) // 10 or bool(
        _NUMBER_OR_URL_PATTERN.fullmatch(candidate)
    )


class SecretScanner:
    """Scans individual texts for secrets using a precomputed compression dictionary."""

    def __init__(self, rules: NoveltyRules = NoveltyRules()) -> None:
        self._rules = rules
        self._candidate = re.compile(
            rf"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{{{rules.min_length - 2},}}[A-Za-z0-9+/_-]=*"
        )
        dictionary_bytes = _normalize_text("".join(rules.identifiers))
        # Pad inputs, as short ones are stored uncompressed. Reversing keeps the letter frequencies but not the words.
        self._filler = dictionary_bytes[::-1]
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Only the optimal parser uses matches as short as the parts of an identifier.
        params = zstandard.ZstdCompressionParameters.from_level(
            13,
            source_size=2 * rules.context,
            min_match=3,
            strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=0,
        )
        dictionary.precompute_compress(compression_params=params)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed bytes per character, excluding copies of the candidate from its context."""
        candidate = text[start:end]
        context_size = self._rules.context
        context = (
            text[end : end + context_size] + text[max(0, start - context_size) : start]
        )
        baseline = (
            self._filler + _normalize_text(context.replace(candidate, "")).lower()
        )
        # Lowercase words only: their casing is stylistic, while casing elsewhere contributes entropy.
        normalized = _normalize_text(
            _WORD_PATTERN.sub(lambda match: match[0].lower(), candidate)
        )
        return (
            len(self._compress(baseline + normalized)) - len(self._compress(baseline))
        ) / len(candidate)

    def _shaped(self, text: str) -> Iterator[Span]:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span(), self.novelty(text, *match.span(1)))
        for kind, pattern in (
            ("access", _ACCESS_KEY_PATTERN),
            ("hex", _LONG_HEX_PATTERN),
        ):
            for match in pattern.finditer(text):
                yield Span(kind, *match.span(), None)

    def _novel(self, text: str, pattern_spans: Sequence[Span]) -> Iterator[Span]:
        """Yield high-novelty spans not covered by any of ``pattern_spans``, which must be sorted by start."""
        starts = [span.start for span in pattern_spans]
        max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
        last_end = None
        for match in self._candidate.finditer(text):
            start, end = match.span()
            # A multiline key has a sensitive keyword only before its first line.
            is_continuation = (
                last_end is not None
                and start - last_end <= 2
                and text[start - 1] == "\n"
            )
            if not is_continuation and not _SENSITIVE_KEYWORD_PATTERN.search(
                text, max(0, start - self._rules.reach), start
            ):
                continue
            if max_ends[bisect_left(starts, start + 1)] >= end or _is_benign(match[0]):
                continue
            novelty = self.novelty(text, start, end)
            if novelty >= min(
                self._rules.min_novelty, _HEX_NOVELTY + _LEARNING_BYTES / (end - start)
            ):
                last_end = end
                yield Span("novel", start, end, novelty)

    def scan(self, text: str) -> list[Span]:
        """Return all spans sorted by start offset, with ties in ``KINDS`` order."""
        pattern_spans = sorted(self._shaped(text), key=lambda span: span.start)
        return sorted(
            [*pattern_spans, *self._novel(text, pattern_spans)],
            key=lambda span: span.start,
        )

    def redact(self, text: str, placeholder: str) -> str | None:
        """Replace each group of overlapping spans with one placeholder. Return ``None`` if there are no spans."""
        segments, position = [], 0
        for span in self.scan(text):
            if span.start >= position:
                segments.append(text[position : span.start])
            position = max(position, span.end)
        return placeholder.join([*segments, text[position:]]) if segments else None


@lru_cache(maxsize=1)
def _get_cached_scanner(rules: NoveltyRules) -> SecretScanner:
    return SecretScanner(rules)


def scan_secrets(
    documents: DataFrame, rules: NoveltyRules = NoveltyRules()
) -> DataFrame:
    """Return one row per document with the ``spans`` of detected secrets. Null or empty text has no spans.

    A span has a ``kind``, ``start`` and ``end`` (code point offsets, end-exclusive). Spans of the same kind never
    overlap. An assignment span includes the name, and its value's ``novelty`` distinguishes placeholders from real
    secrets. ``novelty`` is null for access keys and hex strings.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [list(map(_get_cached_scanner(rules).scan, texts.to_pylist()))]

    return map_texts(select_texts(documents), scan_batch, _SPANS_SCHEMA)


def redact_secrets(
    documents: DataFrame,
    rules: NoveltyRules = NoveltyRules(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact every secret in ``text``, preserving all rows and columns. Null text stays null.

    If an ``n_chars`` column exists, it is recomputed for the redacted texts.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = _get_cached_scanner(rules)
        return pa.array(
            [scanner.redact(text.as_py(), placeholder) for text in texts], pa.string()
        )

    redacted_df = documents.select(
        F.struct("*").alias("row"), redact_batch(text_or_empty()).alias("changed")
    )
    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.coalesce(F.length("changed"), "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")
