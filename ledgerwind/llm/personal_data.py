"""PII detection and masking using only Spark built-in functions, with no shuffle.

For each kind of PII, a regular expression finds non-overlapping candidate spans from left to right. A validator,
such as a checksum, filters them. Context keywords then adjust each score, and spans meeting the threshold are reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.llm.documents import text_or_empty
from ledgerwind.llm.expressions import let, prefix_scan
from ledgerwind.llm.recognizers import NON_PII_CONTEXT_PATTERN, RECOGNIZERS, Recognizer


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for scoring PII spans.

    Within ``reach`` characters of a span, a context keyword adds ``bonus`` and a non-PII keyword subtracts ``penalty``.
    """

    reach: int = 40
    bonus: float = 0.3
    penalty: float = 0.2
    min_score: float = 0.5
    recognizers: Sequence[Recognizer] = RECOGNIZERS


def _contains_keyword(context: Column, keyword_pattern: str) -> Column:
    return context.rlike(rf"(?<!\p{{L}})(?:{keyword_pattern})(?!\p{{L}})").cast("int")


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, scoring: ScoringConfig
) -> Column:
    """Return one recognizer's validated spans that meet the score threshold.

    The text alternates between gaps and matches, so a cumulative sum of their lengths gives each match's offsets.
    """

    def build_span(matches: Column, gaps: Column, end: Column, index: Column) -> Column:
        context_chars = F.lit(scoring.reach)
        match = F.get(matches, index)
        surrounding_text = F.lower(
            F.concat_ws(
                " ",
                F.right(F.get(gaps, index), context_chars),
                F.left(F.get(gaps, index + 1), context_chars),
            )
        )
        score = let(
            surrounding_text,
            lambda context: recognizer.score
            + scoring.bonus * _contains_keyword(context, recognizer.context)
            - scoring.penalty * _contains_keyword(context, NON_PII_CONTEXT_PATTERN),
        )
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            (end - F.length(match)).cast("long").alias("start"),
            end.cast("long").alias("end"),
            F.least(F.round(score, 6), F.lit(1.0)).alias("score"),
        )
        return F.when(recognizer.confirm(match), span)

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_offsets = prefix_scan(
            F.transform(
                matches,
                lambda match, index: F.length(F.get(gaps, index)) + F.length(match),
            ),
            add,
        )
        candidates = F.transform(
            end_offsets, lambda end, index: build_span(matches, gaps, end, index)
        )
        return F.filter(candidates, lambda span: span.score >= scoring.min_score)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        ),
    )


def find_pii_spans(text: Column, scoring: ScoringConfig = ScoringConfig()) -> Column:
    """Return the PII spans in a non-null text, in recognizer order and then by start offset."""

    def run_recognizers(trigger_chars: Column) -> Column:
        spans_by_kind = [
            F.when(
                trigger_chars.rlike(f"[{recognizer.clue}]"),
                _find_recognizer_spans(text, recognizer, scoring),
            )
            for recognizer in scoring.recognizers
        ]
        return F.flatten(F.array_compact(F.array(*spans_by_kind)))

    trigger_char_class = "".join(
        dict.fromkeys(recognizer.clue for recognizer in scoring.recognizers)
    )
    return let(F.regexp_replace(text, f"[^{trigger_char_class}]+", ""), run_recognizers)


def find_personal_data(
    documents: DataFrame, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Return one row per document with its PII ``spans``. Null and empty texts have no spans.

    Each span has a ``kind``, ``start`` and ``end`` (code point offsets, end-exclusive) and a ``score`` capped at 1.
    Spans of different kinds may overlap.
    """
    # The explode makes Spark compute the spans once, however often downstream steps select or filter on them.
    spans = F.explode(F.array(find_pii_spans(text_or_empty(), scoring)))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), spans.alias("spans")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind. Spans must be sorted by start; overlaps merge into the first span."""

    def build_masked_text(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= previous_end,
                F.concat(slice_text(previous_end, span.start), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(running_max_ends), F.size(characters)),
        )

    # Every substring call scans the string from the start, so slice an array of characters instead.
    return let(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda characters: let(
            prefix_scan(spans["end"], F.greatest),
            lambda running_max_ends: build_masked_text(characters, running_max_ends),
        ),
    )


def mask_personal_data(
    documents: DataFrame, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows and columns.

    A null text stays null.
    """
    sorted_spans = F.sort_array(
        F.transform(
            find_pii_spans(text_or_empty(), scoring),
            lambda span: F.struct(
                span.start.alias("start"),
                -span.end,
                span.end.alias("end"),
                span.kind.alias("kind"),
            ),
        )
    )
    text = F.col("text")
    return documents.withColumn(
        "text",
        let(
            sorted_spans,
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        ),
    )
