"""Tests for batch pre-tokenization against per-text regex matching."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"'' stremvldS\n\t1.\0\x1c\x85\xa0é½漢🙂",
    "'re",
    "'ll",
    "'ve",
    "<end>",
    "<end>>",
    "<en",
    "d>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5
)


def split(pretokenizer: PreTokenizer, texts: list[str | bytes]) -> list[list[str]]:
    unique_pretokens, indices, offsets = pretokenizer.split_batch(
        pa.array(texts, pa.binary())
    )
    return [
        unique_pretokens.take(indices[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\s*[^\s\p{N}]+|\s+"])
@settings(max_examples=1000, deadline=None)
@given(texts=BATCHES)
def test_batch_split_matches_per_text_regex(pattern, texts):
    assert split(PreTokenizer(pattern), texts) == [
        regex.findall(pattern, text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(BATCHES)
def test_special_tokens_stay_intact_and_act_as_boundaries(texts):
    special_tokens = ["<end>", "<end>>"]

    def reference_split(text: str) -> list[str]:
        parts = regex.split("(<end>>|<end>)", text)
        return [
            pretoken
            for part in parts
            for pretoken in (
                [part] if part in special_tokens else regex.findall(SPLIT_PATTERN, part)
            )
        ]

    assert split(PreTokenizer(reserved=special_tokens), texts) == list(
        map(reference_split, texts)
    )


def test_no_pretoken_spans_two_texts():
    texts = ["we'", "ll", "we'l", "l ", "", "a  ", "b", *EDGE_CASE_TEXTS[1:]]
    assert split(PreTokenizer(), texts) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_invalid_utf8_decodes_to_replacement_characters():
    # Synthetic input with deliberately invalid UTF-8.
    assert split(PreTokenizer(), [b"a\xc3", b"\xa9 b"]) == [["a", "�"], ["�", " b"]]
