"""Tokenise text on ASCII whitespace, using Spark expressions or arrays within tasks."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, trim

from flightlens.llm.batches import lengths_to_offsets
from flightlens.llm.tables import null_to_empty

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def normalise_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse whitespace to single spaces, returning an empty string for null."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


class WordBatch:
    """A batch of tokenised texts, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` is `data[offsets[t]:offsets[t + 1]]` and contains `counts[t]`
    words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        word_byte_table = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def code_point_range(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert the word range [`start_word`, `end_word`) to code point offsets within its text."""
        byte_offsets = np.array(
            [self.offsets[text_index], self.starts[start_word], self.ends[end_word - 1]]
        )
        text_start, start, stop = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, stop - text_start

    def array(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self._inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
