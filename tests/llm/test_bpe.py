"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.bpe import (
    ByteCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from flightlens.llm.pretokens import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(codec: ByteCodec, *texts: str) -> list[list[int]]:
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@pytest.fixture(scope="module")
def codec():
    return ByteCodec.from_file(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(queries.RANKS_FILE)


def test_model_scores_byte_mapped_pieces_by_negative_rank(codec):
    model = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
    assert (model.id_to_piece(262), model.get_score(262)) == ("Ġthe", -262)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF)) | st.text("ab' sl\n1.　漢🙂"),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, library, texts):
    assert encode(codec, *texts) == [library.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_token_ids_match_tiktoken_for_every_code_point(codec, library, plane):
    code_points = [
        code_point
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{chr(code_point)}'s " for code_point in code_points)
    assert encode(codec, text) == [library.encode_ordinary(text)]


def test_token_ids_match_tiktoken_for_alternate_vocabulary():
    ranks_file = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    alternate_codec = ByteCodec.from_file(resolve_tokenizer_path(ranks_file))
    assert encode(alternate_codec, *texts) == build_tiktoken_encoding(
        ranks_file
    ).encode_ordinary_batch(texts)


def test_ties_merge_leftmost_and_whole_tokens_need_no_merges():
    codec = ByteCodec(BYTE_RANKS | {b"aa": 256, b"xyz": 300})
    assert encode(codec, "aaa", "xyz", "xyzx") == [
        [256, 97],
        [300],
        [120, 121, 122, 120],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteCodec({b"a": 0})


def in_two_steps(docs, codec):
    return decode_documents(encode_documents(docs, codec), codec)


@pytest.mark.parametrize("round_trip", [in_two_steps, encode_and_decode])
def test_edge_case_rows_round_trip(spark, codec, library, round_trip):
    rows = round_trip(
        with_conflicting_columns(documents(spark, edge_case_rows())), codec
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark, codec):
    token_id_lists = [None, [], [64, 65], [64, -1], [50256], [None]]
    token_ids_df = spark.createDataFrame(
        [(token_ids,) for token_ids in token_id_lists], "token_ids array<int>"
    )
    assert [
        row.decoded
        for row in decode_documents(token_ids_df.coalesce(1), codec).collect()
    ] == [b"", b"", b"ab", *[None] * 3]


@pytest.mark.parametrize("round_trip", [in_two_steps, encode_and_decode])
def test_empty_table(spark, codec, round_trip):
    assert round_trip(documents(spark, []), codec).collect() == []


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, library):
    expected = Counter()
    for doc_id, text in read_parquet_rows(small_dir, "documents", "doc_id", "text"):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected[doc_id, len(token_ids), *digests] += 1
    result_df = queries.bpe_round_trip(spark, small_dir)
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("on_texts(") == plan.count("ArrowEvalPython") == 1
    assert collect_row_counts(result_df) == expected
