import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from ledgerwind.llm.licenses import LicenseMatcher
from ledgerwind.llm.queries import license_labels
from ledgerwind.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import assert_same_rows, get_executed_plan

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_NOTICE = next(
    template.text for template in NOTICE_TEMPLATES if template.label == "bsd"
)


def reference_license_summary(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan_notices(text, matcher=LicenseMatcher()):
    return [
        (label, *rest)
        for label, is_name, *rest in matcher.scan(text.encode())[1]
        if not is_name
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcx", max_size=15))
def test_matching_statistics_equal_longest_common_suffix_lengths(sequences, text):
    def common_suffix_length(sequence, end, text_end):
        return max(
            n
            for n in range(min(end, text_end) + 1)
            if sequence[end - n : end] == text[text_end - n : text_end]
        )

    automaton = SuffixAutomaton(sequences)
    known_tokens = [
        (i, token) for i, token in enumerate(text) if token in automaton.alphabet
    ]
    for (i, _), (text_end, length, state) in zip(
        known_tokens, automaton.matching_statistics(known_tokens), strict=True
    ):
        matches = [
            (n, end, common_suffix_length(s, end, i + 1))
            for n, s in enumerate(sequences)
            for end in range(1, len(s) + 1)
        ]
        assert (text_end, length) == (i + 1, max(match[2] for match in matches))
        assert sorted(automaton.matches(state, length, 1)) == [
            match for match in matches if match[2]
        ]


def test_counts_every_license_name_occurrence(spark, corpus_dir, sample_rows):
    license_edge_cases = [
        "MIT license MIT_LICENSE\nmit-license é mit licenses xmit license mit\u00a0license MİT license",
        "general general public license apache public license the GNU Lesser General Public License",
        prose(1, 20_000) + " Apache License",
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *enumerate(license_edge_cases)]
    result_df = license_labels(spark, corpus_dir(rows))
    actual = result_df.collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_license_summary(*row) for row in rows]
    )
    for row in actual:
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            "",
            *labels,
        }
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in actual}
    assert "Exchange" not in get_executed_plan(result_df)


def test_every_notice_fully_matches_inside_block_comment():
    for template in NOTICE_TEMPLATES:
        matches = scan_notices(
            f"{prose(1, 10)}\n * " + template.text.replace(" ", "\n * ")
        )
        assert (template.label, 10, 1.0) in [
            (label, start, coverage) for label, start, _, coverage in matches
        ]


def test_matches_chain_across_edits_but_not_long_gaps_or_reordering():
    words = BSD_NOTICE.split()
    first = " ".join(words[:11])
    second = " ".join(words[11:])
    assert scan_notices(f"{first} by Quill Ltd {second}") == [("bsd", 0, 24, 1.0)]
    assert scan_notices(BSD_NOTICE.replace("binary", "object")) == [
        ("bsd", 0, 21, 20 / 21)
    ]
    assert scan_notices(f"{BSD_NOTICE} {BSD_NOTICE}") == [
        ("bsd", 0, 21, 1.0),
        ("bsd", 21, 42, 1.0),
    ]
    assert (
        scan_notices(f"{first} {prose(1, 40)} {second}")
        == scan_notices(f"{second} {first}")
        == scan_notices(prose(2, 5000))
        == []
    )


def test_reports_match_nested_in_longer_template_match():
    matcher = LicenseMatcher(
        [
            LicenseTemplate("long", "a b c d e f"),
            LicenseTemplate("short", "c d e"),
            LicenseTemplate("none", "?"),
        ]
    )
    assert scan_notices("a b c d e f", matcher) == [
        ("long", 0, 6, 1.0),
        ("short", 2, 5, 1.0),
    ]


def test_empty_corpus(spark, corpus_dir):
    assert license_labels(spark, corpus_dir([])).collect() == []
