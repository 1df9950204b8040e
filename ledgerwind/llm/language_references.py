"""Per-language reference distributions of character classes and common words in typical prose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Regex character classes. Any other character except ASCII whitespace counts as a symbol.
CHARACTER_CLASSES = {
    "small letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:!?'"()¿¡…„\p{Pd}\p{Pi}\p{Pf}""",
}


@dataclass(frozen=True)
class LanguageReference:
    """Expected character and word distributions for a language.

    ``characters`` holds the relative frequencies of whitespace, each of ``CHARACTER_CLASSES`` and symbols.
    ``words`` maps selected lowercase words to relative frequencies; the remaining mass covers all other words.
    """

    characters: tuple[float, ...]
    words: Mapping[str, float]


# Approximate character class frequencies for Latin-script prose.
_LATIN_PROSE = (0.16, 0.775, 0.025, 0.008, 0.03, 0.002)

# The most frequent function words of each language, in roughly descending order of frequency.
_COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}


def _zipf_shares(words: str) -> dict[str, float]:
    """Estimate word frequencies with the Zipf-Mandelbrot law: 6% for the top word, 29% for the top 20 combined."""
    return {word: 0.105 / (rank + 0.75) for rank, word in enumerate(words.split(), 1)}


REFERENCES = {
    language: LanguageReference(_LATIN_PROSE, _zipf_shares(words))
    for language, words in _COMMON_WORDS.items()
}
