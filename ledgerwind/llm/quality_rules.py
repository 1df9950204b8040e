"""Filter out documents that do not read like prose, using only built-in Spark functions and no shuffle.

Two base rules reject short and repetitive texts. Each text's character-class and common-word histograms are then
compared with those of each reference language by Jensen-Shannon distance. The character distance catches symbol
spam and all-caps text, and the word distance catches keyword lists and menus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.llm.documents import text_or_empty
from ledgerwind.llm.expressions import let, array_sum
from ledgerwind.llm.language_references import (
    CHARACTER_CLASSES,
    REFERENCES,
    LanguageReference,
)

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum Jensen-Shannon distance, with extra tolerance for short texts.

    The squared distance caused by sampling noise is inversely proportional to the sample size, so the squared
    threshold is increased by ``noise / n_words``. The check is skipped for texts shorter than ``min_words``.
    """

    distance: float
    noise: float
    min_words: int

    def exceeded(self, distance: Column, n_words: Column) -> Column:
        threshold = F.sqrt(
            self.distance**2 + self.noise / F.greatest(n_words, F.lit(1))
        )
        return (n_words >= self.min_words) & (distance > threshold)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DistanceLimit = DistanceLimit(distance=0.15, noise=1.25, min_words=20)
    words: DistanceLimit = DistanceLimit(distance=0.28, noise=3.5, min_words=50)
    references: Mapping[str, LanguageReference] = field(default_factory=REFERENCES.copy)


def jensen_shannon_distance(counts: Column, reference: Sequence[float]) -> Column:
    """Return the distance (0 to 1) between a histogram and a reference distribution, or 1 if all counts are zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column, total: Column) -> Column:
        probs = F.transform(histogram, lambda count: count / total)
        terms = F.zip_with(
            probs,
            F.lit([float(prob) for prob in reference]),
            lambda p, q: kl_term(p, q) + kl_term(q, p),
        )
        return F.when(
            total > 0, F.sqrt(F.greatest(array_sum(terms, "double") / 2, F.lit(0.0)))
        ).otherwise(1.0)

    return let(
        counts,
        lambda histogram: let(
            array_sum(histogram), lambda total: compute_distance(histogram, total)
        ),
    )


def _class_counts(text: Column, n_chars: Column, classes: Sequence[str]) -> Column:
    """Return the character count for each class, followed by the count of unclassified characters.

    ``n_chars`` is the original total: some characters of the first class may already be stripped from ``text``.
    """
    if not classes:
        return F.array(n_chars)
    return let(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(n_chars - F.length(rest)),
            _class_counts(rest, F.length(rest), classes[1:]),
        ),
    )


def _extract_terms(text: Column) -> Column:
    """Extract all sequences of letters, lowercased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _value_counts(values: Column) -> Column:
    """Map each distinct array value to its count. Intended for low-cardinality arrays."""

    def count_value(value: Column) -> Column:
        return F.struct(value, F.size(values) - F.size(F.array_remove(values, value)))

    return F.map_from_entries(F.transform(F.array_distinct(values), count_value))


def _word_histogram(
    term_counts: Column, n_terms: Column, vocabulary: Sequence[str]
) -> Column:
    """Return each vocabulary word's count in ``term_counts``, followed by the out-of-vocabulary count."""
    counts = F.transform(
        F.lit(list(vocabulary)),
        lambda word: F.coalesce(F.try_element_at(term_counts, word), F.lit(0)),
    )
    return let(
        counts,
        lambda in_vocab: F.concat(
            in_vocab, F.array((n_terms - array_sum(in_vocab)).cast("int"))
        ),
    )


def _nearest_language(
    text: Column, histogram: Column, references: Mapping[str, LanguageReference]
) -> Column:
    """Find the reference language that minimizes the sum of the character and word distances."""
    vocabulary = sorted(
        {word for reference in references.values() for word in reference.words}
    )

    def compare(
        language: str, char_counts: Column, term_counts: Column, n_terms: Column
    ) -> Column:
        words = references[language].words
        word_distance = jensen_shannon_distance(
            _word_histogram(term_counts, n_terms, list(words)),
            [*words.values(), max(0.0, 1 - sum(words.values()))],
        )
        return F.struct(
            F.lit(language).alias("language"),
            jensen_shannon_distance(char_counts, references[language].characters).alias(
                "char_distance"
            ),
            word_distance.alias("word_distance"),
        )

    def select_nearest(stats: Column) -> Column:
        distances = F.array(
            *(
                compare(language, stats.characters, stats.common, stats.n_terms)
                for language in references
            )
        )
        scored = F.transform(
            distances,
            lambda x: F.struct(x.char_distance + x.word_distance, x.alias("one")),
        )
        return F.array_min(scored).one

    def compute_stats(terms: Column) -> Column:
        return F.struct(
            histogram.alias("characters"),
            let(
                F.filter(terms, lambda term: term.isin(vocabulary)), _value_counts
            ).alias("common"),
            F.size(terms).alias("n_terms"),
        )

    return let(let(_extract_terms(text), compute_stats), select_nearest)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(whitespace)) != ""
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Each must start with its key so that duplicates sort together."""

    def filter_duplicates(ordered: Column, keys: Column) -> Column:
        equals_next = F.zip_with(
            keys,
            F.slice(keys, 2, F.size(keys)),
            lambda current_key, next_key: current_key == next_key,
        )
        return let(
            equals_next,
            lambda mask: F.filter(
                ordered, lambda _, i: F.get(mask, i) | F.get(mask, i - 1)
            ),
        )

    return let(
        F.sort_array(entries),
        lambda ordered: let(
            F.transform(ordered, key), partial(filter_duplicates, ordered)
        ),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-gram hashes are sorted first, each with its start index packed into the low 32 bits, so only a few candidates
    need a string comparison.
    """

    def ngram_indices(start: Column) -> list[Column]:
        return [start, *(start + offset for offset in range(1, _WINDOW_WORDS))]

    def hash_ngram(word: Column, start: Column) -> Column:
        next_words = (F.get(words, i) for i in ngram_indices(start)[1:])
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(
            start.cast("long")
        )

    def format_ngram(start: Column) -> Column:
        return F.concat_ws(" ", *(F.get(words, i) for i in ngram_indices(start)), start)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _find_duplicate_entries(
        F.transform(first_words, hash_ngram), lambda entry: F.shiftright(entry, 32)
    )
    ngrams = F.transform(
        candidates, lambda entry: format_ngram(entry.bitwiseAND(0xFFFFFFFF).cast("int"))
    )
    duplicates = _find_duplicate_entries(
        ngrams, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
    )
    starts = F.transform(
        duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda start: F.array(*ngram_indices(start))))
        )
    )


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    def extract_features(words: Column) -> Column:
        # Strip a-z and whitespace first so the character-class regexes have little text to scan.
        stripped = F.regexp_replace(text, f"[{ascii_lowercase}{whitespace}]+", "")
        return F.struct(
            words.alias("words"),
            F.length(F.concat_ws("", words)).alias("chars"),
            stripped.alias("unusual"),
        )

    def build_metrics(features: Column) -> Column:
        counts = {
            "n_words": F.size(features.words),
            "word_chars": features.chars,
            "n_symbols": F.regexp_count(features.unusual, F.lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_repeated_windows(features.words),
        }
        class_counts = _class_counts(
            features.unusual, features.chars, list(CHARACTER_CLASSES.values())
        )
        histogram = F.concat(F.array(F.length(text) - features.chars), class_counts)
        return F.struct(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            ).alias("counts"),
            _nearest_language(text, histogram, rules.references).alias("nearest"),
        )

    return let(
        let(F.array_remove(F.split(text, f"[{whitespace}]"), ""), extract_features),
        build_metrics,
    )


def _primary_language(documents: DataFrame) -> Column:
    """Return the primary language subtag, lowercased."""
    language_tag = F.col("lang") if "lang" in documents.columns else F.lit(None)
    return F.substring_index(F.lower(language_tag.cast("string")), "-", 1)


def _assess_quality(documents: DataFrame, rules: QualityRules) -> Column:
    """Return all metrics and the filter result as one struct, evaluated once per row wherever it is used."""
    has_reference = F.coalesce(
        _primary_language(documents).isin("", *map(str.lower, rules.references)),
        F.lit(True),
    )

    def apply_rules(metrics: Column) -> Column:
        counts, nearest = metrics.counts, metrics.nearest
        too_short = counts.n_words < rules.min_words
        repetitive = (
            100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
        )
        reason = (
            F.when(too_short, "too short")
            .when(repetitive, "repetitive")
            .when(
                has_reference
                & rules.characters.exceeded(nearest.char_distance, counts.n_words),
                "odd characters",
            )
            .when(
                has_reference
                & rules.words.exceeded(nearest.word_distance, counts.n_words),
                "odd words",
            )
        )
        return (
            counts.withField("base_failed", too_short | repetitive)
            .withField("kept", reason.isNull())
            .withField("reason", reason)
            .withField("nearest_language", nearest.language)
            .withField("char_distance", nearest.char_distance)
            .withField("word_distance", nearest.word_distance)
        )

    return let(
        let(text_or_empty(), lambda text: _compute_metrics(text, rules)), apply_rules
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its quality metrics, a ``kept`` flag and any rejection ``reason``.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated trigrams. Null or empty text has zero counts and is rejected as too short.

    Each text is compared with the nearest reference, so an incorrect, null or missing ``lang`` is tolerated. If
    ``lang`` names a language without a reference, only the base rules apply.
    """
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.inline(F.array(_assess_quality(documents, rules))),
    )


def keep_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with all columns. Rows are evaluated independently."""
    return documents.where(_assess_quality(documents, rules).kept)


def learn_references(
    trusted_df: DataFrame, languages: Sequence[str], words: int = 20
) -> dict[str, LanguageReference]:
    """Build references for ``QualityRules`` from all trusted documents whose ``lang`` is in ``languages``.

    Languages with no words in the corpus are omitted.
    """
    texts = trusted_df.select(
        _primary_language(trusted_df).alias("language"), text_or_empty().alias("text")
    )
    texts = texts.where(F.col("language").isin(list(languages)))
    stripped = F.regexp_replace("text", f"[{whitespace}]+", "")
    class_counts = let(
        stripped,
        lambda text: _class_counts(
            text, F.length(text), list(CHARACTER_CLASSES.values())
        ),
    )
    histogram = let(
        class_counts,
        lambda counts: F.array_prepend(
            counts, F.length("text") - array_sum(counts, "int")
        ),
    )
    counts_df = texts.select(
        "language",
        F.posexplode(F.array_append(histogram, F.size(_extract_terms(F.col("text"))))),
    )
    totals = (
        counts_df.groupBy("language")
        .pivot("pos", list(range(len(CHARACTER_CLASSES) + 3)))
        .sum("col")
        .collect()
    )

    grouped_terms = texts.select(
        "language", F.explode(_extract_terms(F.col("text"))).alias("term")
    ).groupBy("language", "term")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "term")
    )
    top_terms = (
        grouped_terms.count()
        .withColumn("place", rank)
        .where(F.col("place") <= words)
        .drop("place")
        .collect()
    )
    return {
        language: LanguageReference(
            tuple(count / sum(char_counts) for count in char_counts),
            {
                term: count / n_terms
                for term_language, term, count in top_terms
                if term_language == language
            },
        )
        for language, *char_counts, n_terms in totals
        if n_terms
    }
