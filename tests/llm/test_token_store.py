import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwind.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ledgerwind.llm.queries import TOKENIZER, stored_token_digests
from ledgerwind.llm.task_files import manifest_path
from ledgerwind.llm.token_store import read_token_store, write_token_store
from ledgerwind.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" \n" * 12,
    *"a é ß à 7 's 'll ' . 😀 漢 \u180e \u200b \x00 <|endoftext|>".split(" "),
]


def split_token_ids(ids, bounds):
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).to_str())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert split_token_ids(*encoder.encode(pa.array(["skipped", *texts])[1:])) == list(
        map(library_ids, texts)
    )


def test_encoding_matches_reference_for_each_character(encoder, library_ids):
    texts = [f"{c} {c}a {c}{c}s. a{c},a.{c} it's,{c}" for c in map(chr, range(0x600))]
    assert split_token_ids(*encoder.encode(pa.array(texts))) == list(
        map(library_ids, texts)
    )


def test_added_tokens_with_punctuation_are_not_split():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    texts = ["so e.g. this, sequel."]
    for added_token in ("equ", "e.g."):
        tokenizer.add_tokens([added_token])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            split_token_ids(*Encoder(tokenizer.to_str()).encode(pa.array(texts)))
            == expected
        )


@pytest.mark.parametrize("capacity", [1, 20, 300])
def test_cache_evictions_and_collisions_do_not_change_token_ids(library_ids, capacity):
    encoder = Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).to_str(), capacity
    )
    for text in [*map(prose, range(6)), "long" * 2000, "a", *map(prose, range(6))]:
        assert split_token_ids(*encoder.encode(pa.array([text]))) == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    texts = ["Two  Words", "", prose(1)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        split_token_ids(*Encoder(tokenizer.to_str()).encode(pa.array(texts)))
        == expected
    )


def build_plane_file(documents, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(documents):
        writer.add(
            pa.array([doc_id or None], pa.int64()),
            np.array(ids, ID_TYPE),
            np.array([0, len(ids)]),
        )
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=30), max_size=5),
    st.builds(PlaneLayout, st.integers(1, 20), st.sampled_from([1, 8])),
)
def test_plane_file_round_trip(documents, layout):
    reader = PlaneReader(pa.BufferReader(build_plane_file(documents, layout)))
    assert reader.doc_ids.to_pylist() == [
        doc_id or None for doc_id in range(len(documents))
    ]
    assert [
        reader.read(*reader.bounds[i : i + 2]).tolist() for i in range(len(documents))
    ] == documents


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_empty_planes_add_little_overhead_and_corruption_is_isolated_per_chunk(
    plane_bits,
):
    ids = np.random.default_rng(1).integers(0, 256, 100_000)
    content = bytearray(build_plane_file([ids], PlaneLayout(20_000, plane_bits)))
    assert len(content) < 1.05 * len(ids)
    content[100] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(39_990, 40_010).tolist() == ids[39_990:40_010].tolist()
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


def test_all_rows_are_stored_in_doc_id_order(
    spark, corpus_dir, sample_rows, library_ids
):
    rows = [*reversed(sample_rows), *EDGE_CASE_ROWS]
    actual = sorted(
        stored_token_digests(spark, corpus_dir(rows)).collect(),
        key=lambda row: row.start,
    )
    encoded = [
        (doc_id, np.array([*library_ids(text), 2], "<u4")) for doc_id, text in rows
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))


def test_multi_file_store_ignores_orphan_files_and_rejects_overwrite(
    spark, tmp_path, library_ids
):
    rows = [(seed, prose(seed)) for seed in range(12)]
    store_dir = tmp_path / "token store 100%"
    write_args = (
        make_documents(spark, rows),
        str(store_dir),
        resolve_tokenizer_path(TOKENIZER),
        70_000,
    )
    write_token_store(*write_args, PlaneLayout(100, plane_bits=1), file_ids=400)
    assert len(list(store_dir.glob("*.planes"))) > 4
    (store_dir / "0000000-00000-lostattempt.planes").write_bytes(b"cut off")
    stored = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in stored] == [
        [*library_ids(t), 70_000] for _, t in rows
    ]
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)


def test_skewed_duplicate_rows_are_distributed_across_tasks(spark, tmp_path):
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 2001) AS doc_id", "'one text' AS text"
    )
    write_token_store(skewed_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), 2)
    assert (
        max(
            file.n_documents
            for file in spark.read.parquet(manifest_path(str(tmp_path))).collect()
        )
        < 2000
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == sorted(
        row.doc_id for row in skewed_df.collect()
    )


def test_no_documents(spark, corpus_dir):
    assert stored_token_digests(spark, corpus_dir([])).collect() == []
