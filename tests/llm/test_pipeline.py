from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.llm import quality_rules, secret_scan
from barloom.llm.bpe import default_tokenizer_path
from barloom.llm.corpus import DOCUMENT_COLUMNS
from barloom.llm.shingles import SimilarityConfig
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    plan_uses_python,
    table,
    with_conflicting_columns,
)

# Fake credential for testing.
SECRET = "password=madeup123"
BENCHMARK_ITEMS = [(0, generate_text(50, 30))]
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_docs = [(doc_id, generate_text(100 + doc_id, 100)) for doc_id in range(10)]
    docs = [
        *clean_docs,
        (20, generate_text(20, 100).upper()),
        (21, clean_docs[1][1]),
        (22, f"{clean_docs[2][1]} and more"),
        (23, f"{generate_text(23, 50)} {generate_text(50, 10)}"),
        (24, f"{generate_text(24, 50)} {SECRET}"),
        (25, None),
        (-1, clean_docs[3][1].upper()),
    ]
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in [*clean_docs, (24, f"{generate_text(24, 50)} <SECRET>")]
    ]
    assert sort_rows(
        corpus_pipeline.run(spark, folder(tmp_path, docs, BENCHMARK_ITEMS)).select(
            "doc_id", "token_ids"
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [EDGE_CASE_DOCS[i] for i in (4, 6, 7, 8, 11)]),
        ("near_duplicates", [*EDGE_CASE_DOCS[:7], *EDGE_CASE_DOCS[8:]]),
        ("decontamination", EDGE_CASE_DOCS),
        # The very long word "abab..." is redacted because it consists entirely of hex digits.
        (
            "secret_scan",
            [
                (doc_id, "<SECRET>" if doc_id == 9008 else text)
                for doc_id, text in EDGE_CASE_DOCS
            ],
        ),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, tmp_path, name, kept):
    data_dir = folder(tmp_path, EDGE_CASE_DOCS, BENCHMARK_ITEMS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(
            docs_df, "failed_rules", "digest", "hit_words", "secrets"
        ),
        data_dir,
    )
    assert result_df.dtypes == docs_df.dtypes and result_df.columns == list(
        DOCUMENT_COLUMNS
    )
    assert sort_rows(result_df) == sort_rows(
        row.values() for row in table(kept).to_pylist()
    )
    assert name in ("near_duplicates", "decontamination") or not plan_uses_python(
        result_df
    )


def test_bpe_stage_encodes_edge_case_rows(spark):
    result_df = STAGES["bpe_encoding"](
        spark,
        with_conflicting_columns(
            create_docs_df(spark, EDGE_CASE_DOCS), "n_tokens", "token_ids"
        ),
        "",
    )
    expected = [(doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_DOCS]
    assert sort_rows(result_df.selectExpr("doc_id", "n_tokens > 0")) == sort_rows(
        expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(tmp_path, [])).count() == 0


def test_failed_run_resumes_and_input_change_invalidates_checkpoints(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []
    output_dir = str(tmp_path / "output")

    def make_drop_stage(doc_id, condition="true"):
        def run_stage(spark, docs_df, sf_dir):
            stage_calls.append(doc_id)
            return docs_df.filter(
                f"doc_id != {doc_id} AND assert_true({condition}, 'stopped') IS NULL"
            )

        return f"without_{doc_id}", run_stage

    data_dir = folder(
        tmp_path, [(i, generate_text(i, 5)) for i in range(4)], BENCHMARK_ITEMS
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1, "doc_id < 3")],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id")
    ) == [(2,), (3,)]
    assert stage_calls == [0, 1, 1]

    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    printed_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_counts == [
        ["without_0", "3"],
        ["without_1", "2"],
    ] and stage_calls == [0, 1, 1]

    folder(tmp_path, [(i, generate_text(i, 5)) for i in range(5)], BENCHMARK_ITEMS)
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id")
    ) == [(2,), (3,), (4,)]


def test_config_or_tokenizer_change_invalidates_checkpoints(
    spark, tmp_path, monkeypatch
):
    stage_calls = []
    data_dir = folder(tmp_path, [(1, "text")], BENCHMARK_ITEMS)
    tokenizer_path = tmp_path / Path(default_tokenizer_path()).name
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs_df, sf_dir: stage_calls.append(1) or docs_df)],
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    for content in ("one", "one", "two"):
        tokenizer_path.write_text(content)
        corpus_pipeline.run(spark, data_dir, tmp_path / "output")
    assert len(stage_calls) == 2
    overrides = {
        "POLICY": quality_rules.STRICT_POLICY,
        "SIMILARITY": SimilarityConfig(4),
        "SECRET_RULES": secret_scan.BASE_RULES,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(corpus_pipeline, name, value)
        corpus_pipeline.run(spark, data_dir, tmp_path / "output")
    assert len(stage_calls) == 5


def test_deduplication_of_same_id_and_text_is_order_independent(spark):
    rows = [
        (1, generate_text(1, 30), lang, source, 5)
        for lang in ("en", "de", None)
        for source in ("web", None)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    input_dfs = (
        spark.createDataFrame(ordered_rows, schema)
        for ordered_rows in (rows, rows[::-1])
    )
    results = [
        sort_rows(STAGES["near_duplicates"](spark, docs_df, ""))
        for docs_df in input_dfs
    ]
    assert results[0] == results[1] and len(results[0]) == 1 and results[0][0] in rows
