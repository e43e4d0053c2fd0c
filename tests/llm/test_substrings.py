"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, isnull, lit

from flightlens.llm import queries, queries_sql, substrings
from flightlens.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    collect_row_counts,
    documents,
    edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_rows, run_sql


def reference_substring_removal(rows, window: int = 20) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            remaining_text,
        )
    return [results[row] for row in rows]


def collect_removal_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_df.collect()
    )


def generate_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize(
    "window, letters", [(1, "abcdefgh"), (5, "abc"), (8, "ab"), (20, "aaaaaaab")]
)
def test_removes_overlapping_repeats(spark, window, letters):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-99, 99), 60)
    rows = [
        (doc_id, " ".join(rng.choices(letters, k=rng.randrange(90))))
        for doc_id in doc_ids
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, chunk_bytes=200
    )
    assert collect_removal_results(result_df) == Counter(
        reference_substring_removal(rows, window)
    )


def test_multi_stage_shuffle_matches_reference(spark):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abc", k=40))) for doc_id in range(60)]
    result_df = remove_repeated_passages(
        documents(spark, rows), window=7, chunk_bytes=200, fan_out=3
    )
    assert collect_removal_results(result_df) == Counter(
        reference_substring_removal(rows, 7)
    )


def test_twenty_word_threshold_applies_at_every_offset(spark):
    rows = []
    for length in (19, 20):
        for offset in range(11):
            passage = generate_numbered_words(f"p{length}.{offset}.", length)
            for prefix_length in (offset, 0, 3, 17):
                rows.append(
                    (
                        len(rows),
                        f"{generate_numbered_words(f'd{len(rows)}.', prefix_length)} {passage} end{len(rows)}",
                    )
                )
    expected = reference_substring_removal(rows)
    assert Counter(row[2] for row in expected) == {0: 55, 20: 33}
    assert collect_removal_results(
        remove_repeated_passages(documents(spark, rows))
    ) == Counter(expected)


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\ny  a\tb c d\n\nz\n c d e \n"),
        (None, "b c d q"),
        (3, "A b c"),
    ]
    actual = remove_repeated_passages(documents(spark, rows), window=3).collect()
    assert {
        row.doc_id: (row.text, [tuple(span) for span in row.removed]) for row in actual
    } == {
        1: ("a b c d e", []),
        2: (" x\ny  z\n ", [(2, 6), (7, 10)]),
        3: ("A b c", []),
        None: ("q", [(0, 3)]),
    }


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )
    result_df = remove_repeated_passages(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert collect_removal_results(result_df) == Counter(
        reference_substring_removal(edge_case_rows())
    )
    unchanged_columns = ("doc_id", "text", "chunk", "others", "`a.b`", "tags.k")
    assert collect_row_counts(result_df, *unchanged_columns) == collect_row_counts(
        docs_df, *unchanged_columns
    )


def test_duplicate_id_ordering_is_independent_of_chunk_size(spark):
    docs_df = documents(
        spark, [(7, f"{generate_numbered_words('p', 30)} end{i}") for i in range(40)]
    )
    large_chunk_result, small_chunk_result = (
        collect_removal_results(remove_repeated_passages(docs_df, chunk_bytes=size))
        for size in (1 << 20, 100)
    )
    assert large_chunk_result == small_chunk_result
    assert Counter(row[2] for row in large_chunk_result) == {0: 1, 30: 39}


def test_duplicate_rows_are_processed_once_and_keep_their_column_values(
    spark, monkeypatch
):
    passage = generate_numbered_words("p", 25)
    rows = [(1, passage), (3, f"own {passage}")] + [
        (2, f"{passage} end"),
        (None, None),
        (None, ""),
    ] * 2000
    docs_df = documents(spark, [(*row, str(i)) for i, row in enumerate(rows)])
    cut_documents_spy = Mock(wraps=substrings._cut_documents)
    monkeypatch.setattr(substrings, "_cut_documents", cut_documents_spy)
    result_df = remove_repeated_passages(docs_df)
    assert cut_documents_spy.call_args.args[0].count() == 4
    assert collect_removal_results(result_df) == Counter(
        reference_substring_removal(rows)
    )
    assert collect_row_counts(
        result_df, "source", isnull("text")
    ) == collect_row_counts(docs_df, "source", isnull("text"))


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    executed_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert executed_plan.count("FileScan") == 1


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_returns_sha256_of_remaining_words(spark, medium_dir):
    reference_rows = reference_substring_removal(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected = Counter(
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in reference_rows
    )
    sql_result = run_sql(
        queries_sql.REPEATED_PASSAGES,
        documents=pq.read_table(f"{medium_dir}/documents.parquet"),
    )
    assert (
        collect_row_counts(queries.repeated_passages(spark, medium_dir))
        == expected
        == Counter(to_sorted_rows(sql_result))
    )
