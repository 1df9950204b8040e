import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from ledgerwind.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from ledgerwind.llm.hamming_index import HammingIndex
from ledgerwind.llm.queries import benchmark_contamination
from ledgerwind.llm.words import Words
from ledgerwind.runtime.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents, prose
from tests.support import assert_same_rows, get_executed_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_shingles(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def reference_fingerprint(words, width):
    hashes = Words([" ".join(words)]).shingles(width)[0].tolist()
    weighted_hashes = list(
        zip(
            hashes,
            (len("".join(shingle)) for shingle in reference_shingles(words, width)),
            strict=True,
        )
    )
    bit_sums = (
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def reference_matches(texts, items, config):
    """Find matches by brute force, comparing every window to every item without an index or prefilter."""
    for text_index, text in enumerate(texts):
        for item_id, item in items:
            words, item_words, matches = text.split(), item.split(), []
            width = min(config.shingle_words, len(item_words))
            for start in range(len(words) - len(item_words) + 1):
                window = words[start : start + len(item_words)]
                window_counts, item_counts = (
                    Counter(reference_shingles(tokens, width))
                    for tokens in (window, item_words)
                )
                overlap, total = (
                    len("".join(map("".join, counts.elements())))
                    for counts in (
                        window_counts & item_counts,
                        window_counts + item_counts,
                    )
                )
                if 2 * overlap / total >= config.min_similarity:
                    distance = (
                        reference_fingerprint(window, width)
                        ^ reference_fingerprint(item_words, width)
                    ).bit_count()
                    matches += [(2 * overlap / total, -start)] * (
                        distance <= config.radius
                    )
            if matches:
                yield text_index, item_id, -max(matches)[1], len(item_words), max(
                    matches
                )[0]


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (10, 4), (17, 6)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] * 2
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(len(fingerprints))
    )
    queries = [value ^ mask for value, mask in zip(fingerprints, masks, strict=True)]
    actual = HammingIndex(np.array(fingerprints, np.uint64), radius, blocks).search(
        np.array(queries, np.uint64)
    )
    expected = [
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    ]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(2, 0.5, 12, 4), MatchConfig(3, 0.7, 5, 6)]
)
def test_indexed_search_matches_brute_force(matching):
    rng = Random(1)
    vocabulary = "a bb ccc dddd ee f".split()
    items = [
        (i, " ".join(rng.choices(vocabulary, k=size)))
        for i, size in enumerate([1, 3, 5, 9, 9, 20, 45, 60])
    ]

    def perturb(item):
        return " ".join(
            word if rng.random() < 0.97 else "zzz"
            for word in item.split()
            if rng.random() < 0.98
        )

    texts = [
        " ".join(perturb(item) for _, item in rng.choices(items, k=rng.randrange(4)))
        for _ in range(30)
    ]
    expected = list(reference_matches(texts, items, matching))
    assert any(match[-1] < 1 for match in expected)
    assert_same_rows(BenchmarkIndex(items, matching).matches(texts), expected)


def test_word_hashes_are_independent_of_position():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 3
    words = Words(texts)
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold()) for text in texts]
    tokens = words.spelled(0, len(words.hashes))
    assert tokens == sum(expected, []) and np.diff(words.bounds).tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )


def test_matching_tolerates_case_punctuation_and_single_word_edits():
    item = prose(10, 60)
    words = item.split()
    texts = [
        f"{prose(11, 7)} “{item.upper().replace(' ', ' — ')}” {prose(12)}",
        " ".join([*words[:30], "other", *words[31:]]),
        " ".join(words[:30]),
        " ".join(words[30:]),
    ]
    exact_match, fuzzy_match = sorted(
        BenchmarkIndex([(9, item)], MatchConfig()).matches(texts)
    )
    assert exact_match == (0, 9, 7, 60, 1.0)
    assert fuzzy_match[:4] == (1, 9, 0, 60) and 0.8 < fuzzy_match[4] < 1


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_dir, sample_rows
):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.casefold())))

    items = [
        normalize(text)
        for text in pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    counts = [
        (doc_id, sum(map(normalize(text).__contains__, items)))
        for doc_id, text in sample_rows
    ]
    assert any(count for _, count in counts)
    expected = [
        (doc_id, count > 0, count, float(count > 0)) for doc_id, count in counts
    ]
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def test_edge_case_rows_are_evaluated_independently(spark, corpus_dir):
    items = [
        (1, prose(3, 20)),
        (1, prose(3, 20)),
        (None, prose(5, 30)),
        (2, None),
        (3, "?!"),
        (4, "Two, words"),
    ]
    items.append((5, " ".join(EDGE_CASE_TEXTS[-1].split()[-25:])))
    contaminated_texts = {prose(3), prose(5), "two words", EDGE_CASE_TEXTS[-1]}
    report_df = benchmark_contamination(
        spark, corpus_dir(EDGE_CASE_ROWS, items)
    ).select("doc_id", "n_items")
    assert_same_rows(
        report_df,
        [(doc_id, int(text in contaminated_texts)) for doc_id, text in EDGE_CASE_ROWS],
    )
    input_df = make_documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        input_df, create_small_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert clean_df.columns == input_df.columns
    assert_same_rows(
        clean_df,
        [row for row in input_df.collect() if row.text not in contaminated_texts],
    )


def test_multi_block_benchmark_returns_same_matches_without_shuffle(spark):
    benchmark_df = create_small_dataframe(
        spark, [(seed, prose(seed, 20)) for seed in range(5)], ITEM_SCHEMA
    )
    combined_text = " ".join(map(prose, range(5)))
    corpus_df = make_documents(
        spark,
        [(1, prose(1)), (9, prose(9)), (None, combined_text), (None, combined_text)],
    )
    block_config = MatchConfig(benchmark_block_chars=400)
    matches_df = find_benchmark_matches(corpus_df, benchmark_df, block_config)
    assert_same_rows(
        matches_df.select("doc_id", "item_id"),
        [(1, 1), *[(None, seed) for seed in range(5)] * 2],
    )
    assert_same_rows(
        contamination_report(corpus_df, benchmark_df, block_config),
        contamination_report(corpus_df, benchmark_df),
    )
    plan = get_executed_plan(matches_df)
    assert plan.count("MapInArrow") == 3 and "Exchange" not in plan


def test_empty_tables(spark, corpus_dir):
    assert benchmark_contamination(spark, corpus_dir([], [(1, "item")])).collect() == []
    assert benchmark_contamination(spark, corpus_dir([(1, "text")], [])).collect() == [
        (1, False, 0, 0.0)
    ]
