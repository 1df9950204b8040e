from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerwind.llm.queries import TOKENIZER
from ledgerwind.llm.tokens import resolve_tokenizer_path
from ledgerwind.runtime.frames import create_small_dataframe
from tests.llm.corpus import make_documents


@pytest.fixture(scope="session")
def sample_rows(data_dir) -> list[tuple[int, str]]:
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    """Return a factory that writes documents and optional benchmark items and labels to a temporary directory."""

    def write_corpus(rows, benchmark=None, labels=None) -> str:
        output_dir = tmp_path_factory.mktemp("corpus")
        make_documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
        if benchmark is not None:
            create_small_dataframe(
                spark, benchmark, "item_id long, text string"
            ).write.parquet(f"{output_dir}/benchmark.parquet")
        if labels is not None:
            create_small_dataframe(
                spark, labels, "doc_id long, quality int"
            ).write.parquet(f"{output_dir}/labels.parquet")
        return str(output_dir)

    return write_corpus


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
