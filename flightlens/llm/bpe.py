"""Byte-level BPE encoding and decoding, using a SentencePiece model built directly from a table of ranks.

SentencePiece merges the adjacent pair whose merged piece scores highest, leftmost first. This is equivalent to
byte-level BPE when tokens use byte-mapped characters, scores are negated ranks and normalisation is disabled. No
training or shuffle is needed: the model is about a megabyte and is serialised with the tasks.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from flightlens.llm.batches import (
    slice_by_size,
    build_list_array,
    map_texts,
    lengths_to_offsets,
)
from flightlens.llm.pretokens import SPLIT_PATTERN, PreTokenizer, bytes_to_visible_chars

# Field numbers and enum values from SentencePiece's public protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field of a protobuf message."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_piece(piece: str, rank: int, piece_type: int) -> bytes:
    return _encode_field(
        _PIECES,
        _encode_field(_PIECE, piece.encode())
        + _encode_field(_SCORE, -float(rank))
        + _encode_field(_KIND, piece_type),
    )


def serialise_model(tokens: list[bytes | None]) -> bytes:
    """Serialise a SentencePiece BPE model whose piece `i` is `tokens[i]`.

    Placeholders for unused ranks and the required unknown piece contain a space, so no byte-mapped text matches them.
    """
    pieces = [
        (
            _encode_piece(bytes_to_visible_chars(token), rank, _NORMAL)
            if token
            else _encode_piece(f"<unused {rank}>", rank, _CONTROL)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_piece("<unknown piece>", len(tokens), _UNKNOWN))
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, False) for flag in disabled_flags
    )
    return (
        b"".join(pieces)
        + _encode_field(_TRAINER, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER, normalizer_spec)
    )


class ByteCodec:
    """A byte-level BPE encoder and decoder. `ranks` maps each token to its id, and lower ids merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
        self.model = serialise_model(tokens)
        self._tokens = pa.array(tokens, pa.binary())
        self._pretokenizer = PreTokenizer(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteCodec":
        """Load a `.tiktoken` file with one base64 token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token. An exact vocabulary match maps to its own id, even if no merges produce it."""
        pretokens = pretokens.cast(pa.binary())
        mapped_pretokens = [
            bytes_to_visible_chars(pretoken)
            for pretoken in pretokens.to_numpy(zero_copy_only=False)
        ]
        merged_ids = pa.array(
            self._processor.encode(mapped_pretokens, num_threads=1),
            pa.list_(pa.int32()),
        )
        exact_ids = pc.index_in(pretokens, self._tokens)
        return pc.if_else(
            exact_ids.is_valid(),
            build_list_array(exact_ids, np.arange(len(exact_ids) + 1)),
            merged_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, running BPE once per distinct pre-token in the batch."""
        unique_pretokens, indices, text_offsets = self._pretokenizer.split_batch(texts)
        ids = self._merge(unique_pretokens).take(indices)
        return build_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Return empty bytes for a null list, and null for a list with an invalid id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        pieces = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            build_list_array(pieces, lengths_to_offsets(_list_lengths(ids))), b""
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def encode_documents(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Encode the full `text` into `token_ids`, replacing any existing column of that name.

    Special-token strings are encoded as ordinary text. Null or empty text produces an empty list. Rows are
    encoded independently, so duplicate rows and nulls in other columns are preserved.
    """
    return docs.withColumn("token_ids", map_texts("text", codec.encode, "array<int>"))


def _encode_with_derived_column(
    docs: DataFrame, codec: ByteCodec, output_col: str, data_type: str, derive: Callable
) -> DataFrame:
    """Like `encode_documents`, but also derive `output_col` from the texts and their ids in the same Python worker."""

    def encode_and_derive(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, derive(texts, ids)], ["ids", "derived"])

    encoded = docs.withColumn(
        "token_ids",
        map_texts(
            "text", encode_and_derive, f"struct<ids: array<int>, derived: {data_type}>"
        ),
    )
    return encoded.withColumns(
        {"token_ids": col("token_ids.ids"), output_col: col("token_ids.derived")}
    )


def encode_and_decode(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    return _encode_with_derived_column(
        docs, codec, "decoded", "binary", lambda _, ids: codec.decode(ids)
    )


def encode_and_verify(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Like `encode_documents`, but also add a `round_trip` flag for whether the ids decode to the original text."""
    return _encode_with_derived_column(
        docs,
        codec,
        "round_trip",
        "boolean",
        lambda texts, ids: pc.equal(codec.decode(ids), texts),
    )


def decode_documents(encoded: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, replacing any existing column of that name.

    A null list decodes to empty bytes. A list with an out-of-vocabulary id decodes to null.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(_list_lengths(ids)):
                yield codec.decode(ids[row_slice])

    return encoded.withColumn("decoded", decode("token_ids"))
