"""Tests that each corpus pipeline stage takes effect and that clean documents are preserved."""

from collections import Counter

import pytest

import corpus_pipeline
from flightlens.workspace import as_table
from tests.llm.support import (
    SCHEMAS,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 80 + doc_id % 400) for doc_id in range(100, 1000, 6)
}
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = {
    doc_id + 1: text.upper().replace(" ", " $$ ")
    for doc_id, text in list(CLEAN_DOCS.items())[:50]
}
UNIQUE_TEXT = generate_text(2002, 90)
DUPLICATE_DOCS = {
    2000: CLEAN_DOCS[394],
    2001: CLEAN_DOCS[394].replace("\n", " ", 1),
    2002: f"{UNIQUE_TEXT} {CLEAN_DOCS[400]}",
}


def write_tables(spark, data_dir, docs_df, labels) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    rows = [
        (doc_id, text, f"source{doc_id % 5}")
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items()
    ] + edge_case_rows()
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), corpus_df, labels)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = as_table(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_synthetic_doc_ids(rows) -> set[int]:
    return {row.doc_id for row in rows} & set(
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS
    )


def test_stages_preserve_document_columns(results):
    assert {tuple(rows[0].asDict()) for rows in list(results.values())[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }


def test_removes_low_quality_documents_then_near_duplicates(results):
    assert get_synthetic_doc_ids(results["quality"]) == set(CLEAN_DOCS | DUPLICATE_DOCS)
    assert get_synthetic_doc_ids(results["near_duplicates"]) == {*CLEAN_DOCS, 2002}


def test_removes_repeated_passage_and_preserves_clean_texts(results):
    rows_by_id = {row.doc_id: row for row in results["repeated_passages"]}
    assert split_words(rows_by_id[2002].text) == split_words(
        UNIQUE_TEXT
    ) and rows_by_id[2002].n_chars == len(rows_by_id[2002].text)
    assert {doc_id: rows_by_id[doc_id].text for doc_id in CLEAN_DOCS} == CLEAN_DOCS


def test_encodes_every_row_from_mix_stage(results):
    mix_counts = Counter(row.doc_id for row in results["mix"])
    assert {mix_counts[doc_id] for doc_id in CLEAN_DOCS} <= {
        0,
        1,
        2,
    } and mix_counts.total() > len(results["repeated_passages"])
    assert Counter(row.doc_id for row in results["encode"]) == mix_counts
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in results["encode"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, name, stage):
    rows = stage(
        spark, with_conflicting_columns(documents(spark, edge_case_rows())), "unused"
    ).collect()
    assert rows and {row.doc_id for row in rows} <= {
        doc_id for doc_id, _ in edge_case_rows()
    }
    assert len(rows) == len(edge_case_rows()) or name in ("near_duplicates", "mix")


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )
