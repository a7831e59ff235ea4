"""Test the pipeline end to end on documents with injected data quality issues."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from lossrun.llm.batches import store
from tests.llm.samples import (
    collect_sorted_by_id,
    preserves_colliding_columns,
    generate_text,
    table,
    with_colliding_columns,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(500, 60)
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(["aa", "bb"] * 30)
]
EDGE_CASE_DOCS = [
    (100, None, "aa"),
    (101, "", None),
    (102, generate_text(102, 80, "cc"), None),
    (103, " | ".join(generate_text(103, 80).split()), "aa"),
    (104, "kalo mi", "aa"),
    (105, CLEAN_DOCS[0][1] + " kalo", "aa"),
    CLEAN_DOCS[1],
    (106, f"{generate_text(106, 80)}({PASSAGE})", "aa"),
    (107, f"{generate_text(107, 80)}[{PASSAGE}]", "aa"),
    (108, generate_text(108, 30_000), None),
    (None, generate_text(109, 80), "aa"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [(*row, None, len(row[1] or "")) for row in CLEAN_DOCS + EDGE_CASE_DOCS]
    docs = with_colliding_columns(
        table(spark, rows, INPUT_SCHEMA), "kept", "score", "spans"
    )
    folder = str(tmp_path_factory.mktemp("unlabelled"))
    outputs = {"input": collect_sorted_by_id(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, folder))
        outputs[name] = collect_sorted_by_id(docs)
    return outputs


def test_each_stage_drops_only_expected_documents(results):
    ids = [{row.doc_id for row in rows} for rows in results.values()]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [{100, 101, 102}, {103, 104}, {105}, set(), set()]
    assert [row.doc_id for row in results["near_duplicates"]].count(1) == 1


def test_removes_only_the_duplicated_passage(results):
    for before, after in zip(
        results["near_duplicates"], results["repeated_spans"], strict=True
    ):
        assert after.text == before.text.replace(PASSAGE, "") and after.n_chars == len(
            after.text
        )


def test_all_stages_except_last_preserve_input_columns(results):
    for rows in list(results.values())[:-1]:
        assert rows[0].__fields__ == results["input"][
            0
        ].__fields__ and preserves_colliding_columns(rows)
        assert {(row.kept, row.score, row.spans) for row in rows} == {
            ("kept", "score", "spans")
        }


def test_downstream_stages_handle_null_text(spark, tmp_path):
    docs = table(
        spark, [(1, None, None, None, None), (2, "", None, None, 0)], INPUT_SCHEMA
    )
    for stage in (
        corpus_pipeline.keep_one_of_each,
        corpus_pipeline.cut_repeated_passages,
    ):
        assert collect_sorted_by_id(
            stage(spark, docs, str(tmp_path))
        ) == collect_sorted_by_id(docs)
    assert corpus_pipeline.keep_content(spark, docs, str(tmp_path)).collect() == []
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert [(row.doc_id, row.length) for row in collect_sorted_by_id(packed)] == [
        (1, 1),
        (2, 1),
    ]


def test_downstream_stages_handle_duplicate_rows(spark, tmp_path):
    docs = table(spark, [(1, PASSAGE, None, None, len(PASSAGE))] * 2, INPUT_SCHEMA)
    cleaned_docs = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cleaned_docs.collect() == [(1, "", None, None, 0)] * 2
    first, second = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert first.ids == second.ids and {first.offset, second.offset} == {
        0,
        first.length,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], INPUT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_packs_most_documents_and_cleans_up_intermediate_state(
    spark, sample_folder
):
    scratch_dir = Path(urlparse(store(spark.range(1)).inputFiles()[0]).path).parents[1]
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    paths_before = set(scratch_dir.iterdir())
    conf_before = spark.conf.getAll
    packed = corpus_pipeline.run(spark, sample_folder)
    assert (
        len(set(scratch_dir.iterdir()) - paths_before) == 1
        and spark.conf.getAll == conf_before
    )
    total_docs = spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    assert (
        0.6 * total_docs < packed.select("doc_id").distinct().count() < 0.9 * total_docs
    )
