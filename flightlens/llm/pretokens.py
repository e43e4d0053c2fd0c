"""Shared utilities for byte-level tokenizers: pre-tokenization and the mapping from bytes to printable characters."""

import os
import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers

from flightlens.llm.batches import decoded, lengths_to_offsets, mark_run_starts

# The pre-tokenization regex used by the public byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The four character classes and the contraction suffixes that `SPLIT_PATTERN` distinguishes.
_SYMBOL, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE_SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that are visible Latin-1 characters map to themselves; the rest map to code points starting at U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)
}


def bytes_to_visible_chars(data: bytes) -> str:
    """Map each byte to one visible character."""
    return data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the `tokenizers` library's Unicode tables, which differ from Python's."""
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for class_id, class_pattern in _CLASS_PATTERNS.items():
        class_filter = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{class_pattern}]+"), ""
        )
        classes[_code_points(class_filter.normalize_str(characters))] = class_id
    return classes


def _mark_default_boundaries(
    joined: str, offsets: np.ndarray, character_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of `SPLIT_PATTERN` match boundaries, vectorized over all texts delimited by `offsets`."""
    code_points = _code_points(joined + "\0")
    classes = character_classes[code_points]
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[offsets] = True
    is_boundary = mark_run_starts(classes) | is_text_boundary

    # Split off the last character of a whitespace run when more text follows. If it is a space, it joins the next run.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE_SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter))
                & ~is_text_boundary[matches + i]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _mark_pattern_boundaries(
    joined: str, offsets: np.ndarray, pattern: str
) -> np.ndarray:
    """Return a mask of match boundaries for an arbitrary pattern, processing one text at a time."""
    split = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "isolated"
    ).pre_tokenize_str
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[offsets] = True
    for text_start, text_end in zip(offsets, offsets[1:]):
        is_boundary[
            [text_start + start for _, (start, _) in split(joined[text_start:text_end])]
        ] = True
    return is_boundary


class PreTokenizer:
    """Splits texts into matches of `pattern`. Special tokens in `reserved` are extracted first and never split.

    `SPLIT_PATTERN` uses a vectorized implementation over the whole batch, which is several times faster than the regex.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN, reserved: Sequence[str] = ()):
        self._pattern = pattern
        self._classes = _character_classes()
        reserved_pattern = "|".join(
            map(re.escape, sorted(reserved, key=len, reverse=True))
        )
        self._reserved = re.compile(reserved_pattern) if reserved else None

    def split_batch(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and per-text offsets into the indices."""
        strings = decoded(texts)
        joined = "".join(strings)
        offsets = lengths_to_offsets([len(text) for text in strings])
        reserved_spans = self._reserved_ranges(joined, offsets)
        is_boundary = self._cuts(joined, np.union1d(offsets, reserved_spans))
        for start, end in reserved_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        data = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = map(pa.py_buffer, (byte_offsets[boundaries].astype(np.int32), data))
        encoded = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _reserved_ranges(self, joined: str, offsets: np.ndarray) -> np.ndarray:
        text_spans = zip(offsets, offsets[1:]) if self._reserved else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._reserved.finditer(joined, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, joined: str, offsets: np.ndarray) -> np.ndarray:
        if self._pattern == SPLIT_PATTERN:
            return _mark_default_boundaries(joined, offsets, self._classes)
        return _mark_pattern_boundaries(joined, offsets, self._pattern)
