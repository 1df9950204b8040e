from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from ledgerwind.llm.near_duplicates import near_duplicate_groups
from ledgerwind.llm.queries import TOKENIZER, read_table
from ledgerwind.llm.stages import run_stages
from ledgerwind.llm.token_store import read_token_store, write_token_store
from ledgerwind.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, corpus_dir, library_ids
):
    long_text = prose(1, 3000)
    benchmark_item = prose(9, 30)
    # The password is a dummy value.
    rows = [
        (1, long_text.replace(" ", " ### ")),
        (2, long_text),
        (3, long_text + " edit"),
        (4, f"{prose(4)} {benchmark_item}"),
        (5, f"{prose(5)} password=madeupvalue"),
        (6, prose(6)),
        (6, prose(6)),
        (7, None),
        (None, prose(8)),
    ]
    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, corpus_dir(rows, [(1, benchmark_item)]))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {2: long_text, 5: f"{prose(5)} [REDACTED]", 6: prose(6), None: prose(8)}
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_and_empty_input(spark, corpus_dir, rows):
    input_dir = corpus_dir(rows, [(None, None)])
    input_df = read_table(spark, input_dir)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, input_df, input_dir)
        assert bool(result_df.collect()) == bool(rows)
        assert result_df.dtypes == input_df.dtypes or name == "packing"


def test_intermediate_table_is_materialized_then_deleted_after_next_write(spark):
    stage_dirs, exists_by_stage = [], []

    def stage(spark, df, data_dir):
        stage_dirs.extend(
            {Path(urlparse(file).path).parent for file in df.inputFiles()}
        )
        exists_by_stage.append([stage_dir.exists() for stage_dir in stage_dirs])
        return df.selectExpr("id + 1 AS id")

    assert run_stages(spark, spark.range(1), "", [("next", stage)] * 3).collect() == [
        (3,)
    ]
    assert exists_by_stage == [[], [True], [False, True]] and not any(
        map(Path.exists, stage_dirs)
    )


def test_results_are_correct_after_task_retries(spark, tmp_path, library_ids):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")

    rows = [(doc_id, prose(doc_id % 5)) for doc_id in range(15)]
    input_df = make_documents(spark, rows).select("doc_id", "text")
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    groups_df = near_duplicate_groups(flaky_df).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(doc_id, doc_id % 5) for doc_id, _ in rows])
    write_token_store(flaky_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), 0)
    stored_df = read_token_store(spark, str(tmp_path)).select("doc_id", "n_tokens")
    assert_same_rows(
        stored_df, [(doc_id, len(library_ids(text)) + 1) for doc_id, text in rows]
    )
