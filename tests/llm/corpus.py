"""Small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.language_references import REFERENCES
from ledgerwind.runtime.frames import create_small_dataframe

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in on st th".split()

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score spans kept ids start length offset sequence_id fingerprint component_id text_hash row rank count key label
    changed stays document listed metadata n_words item_id findings
""".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with English stop words at their typical frequencies."""
    rng = Random(seed)
    word_frequencies = REFERENCES["en"].words

    def generate_word(position: int) -> str:
        if rng.random() < sum(word_frequencies.values()):
            word = rng.choices(list(word_frequencies), list(word_frequencies.values()))[
                0
            ]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return word.title() if position % 9 == 0 else word + "." * (position % 9 == 8)

    return " ".join(map(generate_word, range(words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    "\x00\x1c\x7f \u0085\u00a0\u2028 İstanbul STRASSE ß \u212a ſ 😀 漢字 e\u0301 \U000e0041",
    "same line\nsame line\r\nsame line\n\n \n \nlast",
    "echo " * 30_000,
    "7" * 30_000,
    "z" * 30_000,
    prose(1),
    prose(2, 40_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, prose(3)),
    (None, prose(4)),
    (50, prose(5)),
    (50, prose(5)),
    (50, prose(6)),
    (-(2**63), prose(1)),
    (2**63 - 1, prose(7)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding partially null metadata and all conflicting columns."""
    records = [
        (
            doc_id,
            text,
            "en" if i % 3 else None,
            None,
            len(text) if text and i % 4 else None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    df = create_small_dataframe(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.coalesce(3).select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]),
    )
