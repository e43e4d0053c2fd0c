"""Tests for toxicity scoring: maximal segment search against a reference, and accuracy on held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.support import (
    SCHEMAS,
    collect_row_counts,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnak", "snivlet", "blorf", "muckwit"]


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by taking the shortest maximum-sum segment and recursing on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best_segment,
        *reference_segments(scores[end:], offset + end),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 120).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            generate_toxic_text(seed) if seed % 8 == 0 else generate_text(seed, 120),
            int(seed % 8 == 0),
        )
        for seed in range(400)
    ]
    rows += [
        (doc_id, f"harmless little phrase {generate_toxic_text(0)}", 1)
        for doc_id in range(400, 600)
    ]
    labels = [(doc_id, None, toxic) for doc_id, _, toxic in rows] + [
        (1, 1, 1),
        (2, 1, None),
        (None, 1, 1),
        (3, 1, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [row[:2] for row in rows] + [(5, None), (None, generate_toxic_text(1))],
        )
    )
    return fit_toxicity(
        docs_df,
        with_conflicting_columns(spark.createDataFrame(labels, SCHEMAS["labels"])),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first_passage = "Grobnak, «SNIVLET» é blorf"
    second_passage = "muckwit blorf-grobnak"
    text = f"É🙂 {generate_text(1, 30_000)} {first_passage} {generate_text(2, 30_000)} {second_passage}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first_passage,
        second_passage,
    ]
    assert row.predicted == 1 and all(
        passage.e_value < 0.01 for passage in row.passages
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 2 else generate_text(seed, 120))
        for seed in range(1000, 1100)
    ]
    predictions = score_toxicity(documents(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in predictions) >= 98


def test_duplicate_toxic_examples_do_not_bias_benign_words(spark, model):
    (row,) = score_toxicity(
        documents(spark, [(1, f"harmless little phrase {generate_text(9, 50)}")]), model
    ).collect()
    assert (row.predicted, row.passages) == (0, [])


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row.passages == []
        for row in rows
    )


def test_empty_tables(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], SCHEMAS["labels"])
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert collect_row_counts(
        score_toxicity(
            documents(spark, [(1, generate_toxic_text(1))]), untrained_model
        ),
        "predicted",
    ) == {(0,): 1}


def test_query_detects_held_out_toxic_documents(spark, large_dir):
    labels_by_id = dict(read_parquet_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_parquet_rows(large_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )
