"""Tests for token counts against full-text encoding with the `tokenizers` library."""

import sys
from collections import Counter

import pytest
import regex
from tokenizers import Regex, Tokenizer, normalizers

from flightlens.llm import queries
from flightlens.llm.pretokens import resolve_tokenizer_path
from flightlens.llm.token_counts import (
    PieceCounter,
    count_tokens,
    count_pretoken_pieces,
)
from tests.llm.support import (
    collect_row_counts,
    documents,
    edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))


def reference_token_counts(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def get_newer_unicode_chars() -> str:
    """Return letters and numbers recognized by `regex` but missing from the tokenizer libraries' Unicode tables."""
    alphanumeric_pattern = r"[\p{L}\p{N}]+"
    matches = regex.findall(
        alphanumeric_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return normalizers.Replace(Regex(alphanumeric_pattern), "").normalize_str(
        "".join(matches)
    )


@pytest.mark.parametrize("common_pretokens", [0, 20, 100_000])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, counter, common_pretokens
):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    assert collect_row_counts(
        count_tokens(docs_df, counter, common_pretokens)
    ) == Counter(reference_token_counts(edge_case_rows()))


def test_counts_match_reference_for_newer_unicode_chars(spark, counter):
    rows = list(
        enumerate(f"it{char}'s 1{char}'ll" for char in get_newer_unicode_chars()[::50])
    )
    assert collect_row_counts(count_tokens(documents(spark, rows), counter)) == Counter(
        reference_token_counts(rows)
    )


def test_each_pretoken_is_counted_once(spark, counter):
    docs_df = documents(spark, [(1, "the the the<|endoftext|>"), (2, "the zqxj")])
    expected = [("the", 2, 1), (" the", 2, 1), ("<|endoftext|>", 1, 1), (" zqxj", 1, 4)]
    assert collect_row_counts(count_pretoken_pieces(docs_df, counter)) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, "")]])
def test_tables_without_tokens(spark, counter, rows):
    assert collect_row_counts(count_tokens(documents(spark, rows), counter)) == Counter(
        [(1, 0, 0)] * len(rows)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PieceCounter.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_flags_long_documents(spark, small_dir):
    expected = reference_token_counts(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(
        queries.document_token_counts(spark, small_dir)
    ) == Counter((*row, row[2] > 1024) for row in expected)
