"""Detect license names and notices in documents, including reflowed, shortened or edited notices.

One suffix automaton indexes the words of all templates. A single pass over a document finds the longest run of
consecutive template words ending at each position. Sufficiently long runs that appear in the same order in the
document and a template are chained, and chains with enough template coverage are reported. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm.documents import select_texts
from ledgerwind.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerwind.llm.suffix_automaton import SuffixAutomaton
from ledgerwind.llm.workers import rows_to_columns, map_texts

MAX_TEMPLATE_WORDS = 500_000

_SCHEMA = (
    "n_words long, "
    "findings array<struct<label: string, is_name: boolean, start: long, end: long, coverage: double>>"
)
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matched word runs.

    Runs of at least ``min_run`` words are chained across gaps of up to ``max_gap`` words. A chain must cover at
    least ``min_coverage`` of its template and ``min_words`` words; shorter templates must match in full.
    """

    min_run: int = 3
    max_gap: int = 12
    min_coverage: float = 0.6
    min_words: int = 8


class _Chain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


def split_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _build_chains(
    runs: Iterable[tuple[int, int, int]], max_gap: int
) -> Iterator[_Chain]:
    """Yield the best chain ending at each run. ``runs`` must be (end, length, template end) in document order."""
    active_chains: list[_Chain] = []
    for end, length, template_end in runs:
        active_chains = [
            chain for chain in active_chains if end - length - chain.end <= max_gap
        ]
        best_chain = _Chain(length, end - length, end, template_end)
        for chain in active_chains:
            gain = min(length, end - chain.end, template_end - chain.template_end)
            if gain > 0 and template_end - length - chain.template_end <= max_gap:
                best_chain = max(
                    best_chain,
                    _Chain(chain.covered + gain, chain.start, end, template_end),
                )
        active_chains.append(best_chain)
        yield best_chain


def _select_non_overlapping(chains: Iterable[_Chain]) -> list[_Chain]:
    """Select non-overlapping chains, preferring higher coverage. ``chains`` must be sorted by end offset."""
    selected: list[_Chain] = []
    for chain in chains:
        while (
            selected
            and chain.start < selected[-1].end
            and chain.covered > selected[-1].covered
        ):
            selected.pop()
        if not selected or chain.start >= selected[-1].end:
            selected.append(chain)
    return selected


class LicenseMatcher:
    """A template matcher backed by a suffix automaton, with a size limit that keeps it safe to broadcast."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        config: ChainingConfig = ChainingConfig(),
    ) -> None:
        tokenized = [split_words(template.text.encode()) for template in templates]
        self._templates = templates
        self._chaining = config
        self._sizes = [len(words) for words in tokenized]
        if sum(self._sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan with them in parts"
            )
        self._automaton = SuffixAutomaton(tokenized)
        self._shortest_run = min([config.min_run, *self._sizes])

    def _runs(
        self, words: list[bytes]
    ) -> dict[int, dict[tuple[int, int], tuple[int, int, int]]]:
        """Return each template's runs that meet the minimum length, keyed by (document start, template start)."""
        automaton = self._automaton
        runs = defaultdict(dict)
        known_words = compress(
            enumerate(words), map(automaton.alphabet.__contains__, words)
        )
        for end, max_length, state in automaton.matching_statistics(known_words):
            if max_length >= self._shortest_run:
                for template_idx, template_end, length in automaton.matches(
                    state, max_length, self._shortest_run
                ):
                    if length >= min(self._chaining.min_run, self._sizes[template_idx]):
                        runs[template_idx][end - length, template_end - length] = (
                            end,
                            length,
                            template_end,
                        )
        return runs

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the license findings sorted by start offset."""
        words = split_words(text)
        config = self._chaining
        findings = []
        for template_idx, runs in self._runs(words).items():
            template, size = self._templates[template_idx], self._sizes[template_idx]
            if template.is_name:
                chains = [
                    _Chain(size, end - size, end, size)
                    for end, length, _ in runs.values()
                    if length == size
                ]
            else:
                required_words = min(
                    size, max(config.min_words, config.min_coverage * size)
                )
                candidates = _build_chains(sorted(runs.values()), config.max_gap)
                chains = _select_non_overlapping(
                    chain for chain in candidates if chain.covered >= required_words
                )
            findings += [
                (
                    template.label,
                    template.is_name,
                    chain.start,
                    chain.end,
                    chain.covered / size,
                )
                for chain in chains
            ]
        return len(words), sorted(findings, key=lambda finding: (finding[2:], finding))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return one row per document with ``n_words`` and its license ``findings``.

    Each finding has the template's ``label`` and ``is_name``, the word offsets ``start`` and ``end`` (zero-based,
    end-exclusive) and ``coverage``, the fraction of template words matched. Each occurrence is reported separately.
    Null or empty text has zero words and no findings.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(
        LicenseMatcher(templates, config)
    )

    def scan_batch(texts: pa.Array) -> list:
        return rows_to_columns(
            map(matcher.value.scan, texts.cast(pa.large_binary()).to_pylist())
        )

    return map_texts(select_texts(documents), scan_batch, _SCHEMA)
