"""End-to-end and per-stage edge-case tests for the corpus pipeline. The credential is fake."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents,
    make_labelled_texts,
    make_edge_case_documents,
    make_prose,
)
from tests.together import run_checks_concurrently

STAGES = dict(corpus_pipeline.STAGES)
SECRET = "password=5f1c9e07ab34d268c1"
LABELLED_ROWS = make_labelled_texts(random.Random(1), 300)
ORIGINAL_TEXT = make_prose(random.Random(2), 300)
NEAR_DUPLICATE_TEXTS = [
    f"{ORIGINAL_TEXT} {SECRET} end",
    ORIGINAL_TEXT,
    ORIGINAL_TEXT.replace(" ", " extra ", 1),
    ORIGINAL_TEXT,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [row[0] for row in LABELLED_ROWS] + NEAR_DUPLICATE_TEXTS
    make_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    corpus.labels(spark, LABELLED_ROWS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_receives_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == corpus.DOCUMENTS_SCHEMA.names
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    packed_df = corpus_pipeline.run(spark, folder)

    non_toxic_ids = {n for n, (_, _, toxic) in enumerate(LABELLED_ROWS) if not toxic}
    high_quality_ids = {n for n in non_toxic_ids if LABELLED_ROWS[n][1]}
    duplicate_ids = set(range(300, 304))
    assert stage_inputs["quality"].keys() == non_toxic_ids | duplicate_ids
    assert stage_inputs["near_duplicates"].keys() == high_quality_ids | duplicate_ids
    assert (
        stage_inputs["secrets"].keys()
        == high_quality_ids | {300}
        == {row.doc_id for row in packed_df.collect()}
    )
    redacted = stage_inputs["packing"][300]
    assert redacted.text == f"{ORIGINAL_TEXT} password=[SECRET] end"
    assert redacted.n_chars == len(redacted.text)


@pytest.fixture(scope="module")
def checks(request, spark, folder):
    def check_stage(name):
        stage = STAGES[name]
        conflicting_columns = dict.fromkeys(
            ("score", "key", "document", "secrets", "ids"), F.lit("mine")
        )
        docs = (
            make_edge_case_documents(spark)
            .union(make_documents(spark, [ORIGINAL_TEXT], [77]))
            .withColumns(conflicting_columns)
        )
        result = stage(spark, docs, folder)
        assert name == "packing" or result.dtypes == docs.dtypes
        assert 77 in {row.doc_id for row in result.collect()}
        assert stage(spark, make_documents(spark, []), folder).collect() == []

    yield from run_checks_concurrently(request, check_stage)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_column_conflicts_and_empty_input(checks, name):
    checks(name=name).result()
