import math
import re
from collections import Counter
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from ledgerwind.llm.language_references import (
    CHARACTER_CLASSES,
    REFERENCES,
    LanguageReference,
)
from ledgerwind.llm.quality_rules import (
    QualityRules,
    assess_quality,
    keep_quality,
    learn_references,
)
from ledgerwind.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows, get_executed_plan

# Original sample texts written for these tests.
ENGLISH_TEXT = """The harbour office opens at 7 in the morning, and by then most of the boats have already left. Anyone who
wants a berth for the night must call ahead, because the north quay is being rebuilt and only 40 places remain. Last
winter a storm tore away part of the old wall. The council says that work should end in May, although few people here
believe it will."""
GERMAN_TEXT = """Das Hafenamt öffnet um sieben Uhr, und dann sind die meisten Boote schon auf dem Wasser. Wer für die Nacht
einen Platz braucht, muss sich vorher melden, weil der Kai im Norden neu gebaut wird. Im letzten Winter hat ein Sturm
einen Teil der alten Mauer weggerissen. Die Stadt sagt, dass die Arbeit im Mai zu Ende geht, doch das glaubt hier kaum
jemand."""


def compute_expected_row(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def reference_jensen_shannon_distance(counts, reference):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(reference)) / 2)


def test_base_metrics_match_reference_implementation(spark, corpus_dir, sample_rows):
    rng, fragments = Random(1), [
        "a",
        "b",
        "a\x01",
        "A",
        "1",
        "é|",
        "<#>",
        "\u00a0",
        *"     \n\n\t\r",
    ]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(300)),
    ]
    result_df = quality_verdicts(spark, corpus_dir(rows))
    actual = result_df.collect()
    assert_same_rows(
        [row[:7] for row in actual], [compute_expected_row(*row) for row in rows]
    )
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in actual
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_distances_use_nearest_language_reference(spark):
    texts = {"en": f"{ENGLISH_TEXT} #1 — ½ 😀", "de": GERMAN_TEXT}
    for row in assess_quality(
        make_documents(spark, enumerate(texts.values()))
    ).collect():
        language, text = list(texts.items())[row.doc_id]
        reference, terms = REFERENCES[language], regex.findall(r"\p{L}+", text.lower())
        class_counts = [
            len(regex.findall(f"[{char_class}]", text))
            for char_class in (r"\s", *CHARACTER_CLASSES.values())
        ]
        word_counts = [terms.count(word) for word in reference.words]
        word_frequencies = [
            *reference.words.values(),
            1 - sum(reference.words.values()),
        ]
        char_distance = reference_jensen_shannon_distance(
            [*class_counts, len(text) - sum(class_counts)], reference.characters
        )
        word_distance = reference_jensen_shannon_distance(
            [*word_counts, len(terms) - sum(word_counts)], word_frequencies
        )
        assert row[-3:] == (
            language,
            pytest.approx(char_distance),
            pytest.approx(word_distance),
        )


def test_rejects_low_quality_documents_with_expected_reason(spark):
    keywords = " ".join(
        word
        for word in prose(1, 400).split()
        if word.lower().strip(".") not in REFERENCES["en"].words
    )
    expected_reasons = {
        ENGLISH_TEXT: None,
        GERMAN_TEXT: None,
        prose(1, 50): None,
        prose(1, 49): "too short",
        f"{ENGLISH_TEXT} {ENGLISH_TEXT}": "repetitive",
        ENGLISH_TEXT.upper(): "odd characters",
        ENGLISH_TEXT.replace(" ", "### "): "odd characters",
        keywords: "odd words",
    }
    input_df = make_documents(spark, enumerate(expected_reasons))
    for variant_df in (
        input_df.drop("lang"),
        input_df.withColumn("lang", F.lit("EN-gb")),
    ):
        assert_same_rows(
            assess_quality(variant_df).select("doc_id", "reason"),
            enumerate(expected_reasons.values()),
        )
    rows_without_reference = assess_quality(
        input_df.withColumn("lang", F.lit("fi"))
    ).collect()
    assert all(row.kept != row.base_failed for row in rows_without_reference)


def test_quality_verdicts_agree_with_sample_labels(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir).where("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_learns_references_for_new_languages(spark):
    training_df = make_documents(
        spark, enumerate(["Ja on, ja", "ei 7 #on ja", None])
    ).withColumn("lang", F.lit("fi-FI"))
    learned_references = learn_references(training_df, ["fi", "et"], words=2)
    assert learned_references == {
        "fi": LanguageReference(
            (0.25, 0.55, 0.05, 0.05, 0.05, 0.05), {"ja": 3 / 6, "on": 2 / 6}
        )
    }
    mislabelled_df = make_documents(spark, [(1, GERMAN_TEXT)]).withColumn(
        "lang", F.lit("fi")
    )
    assert [
        assess_quality(mislabelled_df, QualityRules(references=r)).first().kept
        for r in (REFERENCES, learned_references)
    ] == [1, 0]


def test_quality_filter_returns_passing_rows_unchanged(spark):
    input_df = make_documents(spark, EDGE_CASE_ROWS)
    passing_texts = {prose(2, 40_000), *map(prose, range(8))}
    assert_same_rows(
        keep_quality(input_df),
        [row for row in input_df.collect() if row.text in passing_texts],
    )


def test_empty_corpus(spark, corpus_dir):
    assert quality_verdicts(spark, corpus_dir([])).collect() == []
