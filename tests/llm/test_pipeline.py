"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortloom.llm import queries
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

QUESTION = generate_text(500, 20, 300)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80, 300)) for doc_id in range(30)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 80, 300).upper().replace(" ", "!! "))
    for n in range(10)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    injected_docs = [
        (201, CLEAN_DOCS[1][1]),
        (202, f"{CLEAN_DOCS[2][1]} and more"),
        (203, f"{generate_text(203, 60, 300)} {QUESTION}"),
        (204, f"{generate_text(204, 60, 300)} jo@mail.example"),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[:25] + LOW_QUALITY_DOCS[:8]
    ]
    tables = {
        "documents": create_local_dataframe(
            spark,
            CLEAN_DOCS + LOW_QUALITY_DOCS + injected_docs,
            "doc_id bigint, text string",
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_drops_or_redacts_injected_docs_and_keeps_clean_docs(spark, folder):
    processor = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    expected_docs = [*CLEAN_DOCS, (204, f"{generate_text(204, 60, 300)} [EMAIL]")]
    assert_rows(
        corpus_pipeline.run(spark, folder).drop("n_tokens"),
        [(doc_id, processor.encode(text)) for doc_id, text in expected_docs],
    )


def test_pipeline_resumes_at_first_missing_or_stale_stage(
    spark, folder, tmp_path, monkeypatch
):
    stage_names = list(dict(corpus_pipeline.STAGES))
    input_dir = shutil.copytree(folder, tmp_path / "in")

    def run_and_record_stages(fail_at=None):
        started_stages = []

        def run_stub_stage(name, spark, docs, sf_dir):
            started_stages.append(name)
            if name == fail_at:
                raise ConnectionError("cluster lost")
            return docs.filter(F.col("doc_id") != stage_names.index(name))

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(n, partial(run_stub_stage, n)) for n in stage_names],
        )
        result_df = corpus_pipeline.run(spark, str(input_dir), str(tmp_path / "out"))
        assert_rows(result_df.filter("doc_id < 100"), CLEAN_DOCS[len(stage_names) :])
        return started_stages

    with pytest.raises(ConnectionError):
        run_and_record_stages(fail_at="personal_data")
    assert run_and_record_stages() == ["personal_data", "sentencepiece"]
    assert run_and_record_stages() == []
    new_items_df = create_local_dataframe(
        spark, [(2, generate_text(501, 20))], "item_id bigint, text string"
    )
    new_items_df.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    assert run_and_record_stages() == [
        "decontamination",
        "personal_data",
        "sentencepiece",
    ]


def test_stage_outputs_are_plain_parquet_directories(
    spark, folder, tmp_path, monkeypatch
):
    stages = [("few", lambda spark, docs, sf_dir: docs.filter("doc_id < 3"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    incomplete_dir = tmp_path / "few" / "1"
    incomplete_dir.mkdir(parents=True)
    corpus_pipeline.run(spark, folder, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == [
        "few"
    ] and incomplete_dir.is_dir()
    assert_rows(spark.read.parquet(f"{tmp_path}/few/2"), CLEAN_DOCS[:3])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_schema(spark, folder, name, rows):
    docs = documents(spark, rows).select(
        F.lit(None).cast("bigint").alias("n_chars"), "*"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert_rows(result_df.select("doc_id"), docs.select("doc_id"))
    elif name == corpus_pipeline.STAGES[0][0]:
        assert result_df.dtypes == docs.dtypes and set(result_df.collect()) <= set(
            docs.collect()
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert_rows(result_df, docs)
