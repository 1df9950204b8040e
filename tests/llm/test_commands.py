from ledgerwind.llm.cli import main
from ledgerwind.llm.queries import TOKENIZER
from ledgerwind.llm.token_store import read_token_store
from ledgerwind.llm.tokens import resolve_tokenizer_path
from ledgerwind.llm.warc_files import header_value, read_archives
from tests.llm.corpus import prose
from tests.llm.test_web_archives import HTML_PAGE, make_response_record


def test_document_commands_write_expected_row_counts(spark, corpus_dir, tmp_path):
    input_dir = corpus_dir(
        [(1, prose(1)), (2, prose(1)), (3, "short")], [(1, prose(1, 20))], []
    )
    tokenizer_args = [
        "--tokenizer",
        resolve_tokenizer_path(TOKENIZER),
        "--end-id",
        "50256",
    ]
    expected_counts = {
        ("quality",): 2,
        ("secrets",): 3,
        ("personal-data", "--report"): 3,
        ("licenses",): 3,
        ("dedup", "--max-distance", "1"): 2,
        ("decontaminate", "--benchmark", f"{input_dir}/benchmark.parquet"): 1,
        ("score", "--labels", f"{input_dir}/labels.parquet"): 3,
        ("pack", *tokenizer_args, "--length", "2048"): 1,
    }
    for (command, *options), expected_count in expected_counts.items():
        main(
            [
                command,
                f"{input_dir}/documents.parquet",
                f"{tmp_path}/{command}",
                *options,
            ],
            spark,
        )
        assert spark.read.parquet(f"{tmp_path}/{command}").count() == expected_count
    main(
        [
            "tokenize",
            f"{input_dir}/documents.parquet",
            f"{tmp_path}/ids",
            *tokenizer_args,
        ],
        spark,
    )
    assert read_token_store(spark, f"{tmp_path}/ids").count() == 3


def test_derive_writes_warc_metadata_and_conversion_records(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        make_response_record("a", HTML_PAGE).to_bytes()
    )
    main(["derive", f"{tmp_path}/crawl.warc", f"{tmp_path}/derived"], spark)
    headers_df = read_archives(spark, f"{tmp_path}/derived").select(
        *map(header_value, ("WARC-Type", "WARC-Refers-To"))
    )
    assert headers_df.collect() == [
        ("metadata", "<urn:test:a>"),
        ("conversion", "<urn:test:a>"),
    ]
