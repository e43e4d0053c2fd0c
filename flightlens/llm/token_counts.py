"""Count tokens without materialising token ids.

Tokens never cross pre-token boundaries, so a text's token count is the sum of its pre-tokens' piece counts. Pieces
are counted once per distinct pre-token in the corpus, joined to each document's pre-token frequencies, and summed.

The most frequent pre-tokens would be hot keys in that join, so they are broadcast, then joined and summed map-side.
All others go through a shuffle join, so the counts do not depend on the broadcast threshold.
"""

import json
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    when,
    zeroifnull,
)

from flightlens.llm.batches import (
    build_list_array,
    map_texts,
    lengths_to_offsets,
    slice_by_text_bytes,
    to_utf8_bytes,
)
from flightlens.llm.pretokens import PreTokenizer, bytes_to_visible_chars
from flightlens.llm.tables import document_digest, null_to_empty
from flightlens.workspace import as_table

# Limits on the broadcast table: the number of pre-tokens and the size of each in bytes.
MAX_COMMON_PRETOKENS = 250_000
_MAX_COMMON_PRETOKEN_BYTES = 32

_FREQUENCIES_SCHEMA = (
    "struct<common_tokens: bigint, rare: array<struct<pretoken: string, n: bigint>>>"
)


class PieceCounter:
    """Counts subword pieces using a byte-level tokenizer, loaded from its `tokenizers` JSON definition.

    Added tokens, such as an end-of-text marker, count as one token when they appear literally in a text.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pretokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        uses_byte_level_regex = pretokenizer_config.get(
            "type"
        ) == "ByteLevel" and pretokenizer_config.get("use_regex", True)
        has_unsupported_options = any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if (
            not uses_byte_level_regex
            or pretokenizer_config["add_prefix_space"]
            or config["normalizer"]
            or has_unsupported_options
        ):
            raise ValueError(
                "only byte-level tokenizers that leave the text as it is are supported"
            )
        self._definition = definition
        self._added = {token["content"].encode() for token in added_tokens}
        self.pretokenizer = PreTokenizer(
            reserved=[token["content"] for token in added_tokens]
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceCounter":
        """Read a tokenizer's `.json` file. Executors do not need the file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _model(self):
        return tokenizers.Tokenizer.from_str(self._definition).model

    def count(self, pretokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        tokenize = self._model.tokenize
        counts = [
            (
                1
                if pretoken in self._added
                else len(tokenize(bytes_to_visible_chars(pretoken)))
            )
            for pretoken in pretokens.to_pylist()
        ]
        return pa.array(counts, pa.int32())


def _corpus_frequencies(
    batches: Iterator[pa.RecordBatch], pretokenizer: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pre-tokens in each batch of texts with their occurrence counts."""
    for batch in batches:
        partial_counts = []
        for row_slice in slice_by_text_bytes(batch["text"]):
            distinct, codes, _ = pretokenizer.split_batch(batch["text"][row_slice])
            partial_counts.append(
                pa.table({"pretoken": distinct, "n": np.bincount(codes)})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("pretoken", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _document_frequencies(
    texts: pa.Array, pretokenizer: PreTokenizer, common: pa.Table
) -> pa.StructArray:
    """Return each text's token count from `common` pre-tokens, and the frequencies of its remaining pre-tokens."""
    distinct, codes, bounds = pretokenizer.split_batch(texts)
    pair_keys, counts = np.unique(
        np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | codes,
        return_counts=True,
    )
    codes = pair_keys & 0xFFFFFFFF
    bounds = np.searchsorted(pair_keys >> 32, np.arange(len(texts) + 1))
    piece_counts = (
        common["pieces"]
        .take(pc.index_in(distinct, common["pretoken"]))
        .fill_null(0)
        .to_numpy()[codes]
    )
    rare_indices = np.flatnonzero(piece_counts == 0)
    rare_entries = pa.StructArray.from_arrays(
        [distinct.take(codes[rare_indices]), counts[rare_indices]], ["pretoken", "n"]
    )
    columns = [
        np.diff(lengths_to_offsets(piece_counts * counts)[bounds]),
        build_list_array(rare_entries, np.searchsorted(rare_indices, bounds)),
    ]
    return pa.StructArray.from_arrays(columns, ["common_tokens", "rare"])


def _collect_top_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short pre-tokens with their piece counts.

    Uses a frequency histogram to avoid sorting the vocabulary.
    """
    short_pretokens = vocabulary.filter(
        octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES
    )
    binned = short_pretokens.withColumn("level", floor(8 * log2("occurrences")))
    histogram = sorted(binned.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), running_total in zip(
            histogram, accumulate(count for _, count in histogram)
        )
        if running_total <= limit
    ]
    return (
        binned.filter(col("level").isin(top_levels))
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )


def count_pretoken_pieces(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct `pretoken` in the corpus with its `occurrences` and number of `pieces`."""
    return (
        docs.select(to_utf8_bytes("text").alias("text"))
        .mapInArrow(
            partial(_corpus_frequencies, pretokenizer=counter.pretokenizer),
            "pretoken string, n bigint",
        )
        .groupBy("pretoken")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn("pieces", map_texts("pretoken", counter.count, "int"))
    )


def count_tokens(
    docs: DataFrame,
    counter: PieceCounter,
    max_common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each full text, without adding BOS or EOS tokens.

    Both counts are 0 for a null or empty text. Returns one row per input row, even if its `doc_id` is null or
    duplicated. Other columns are ignored.
    """
    vocabulary = as_table(count_pretoken_pieces(docs, counter))
    common = _collect_top_pretokens(vocabulary, max_common_pretokens)
    count_frequencies = partial(
        _document_frequencies, pretokenizer=counter.pretokenizer, common=common
    )
    with_frequencies = docs.select(
        "doc_id",
        document_digest().alias("digest"),
        octet_length(null_to_empty("text")).alias("n_bytes"),
        map_texts("text", count_frequencies, _FREQUENCIES_SCHEMA).alias("frequencies"),
    )
    # Only a document's first row carries its precomputed counts. With no rare pre-tokens, its digest is the join key.
    is_first = coalesce("place", lit(0)) == 0
    rare_pretokens = with_frequencies.select(
        "*", posexplode_outer("frequencies.rare").alias("place", "entry")
    ).select(
        "doc_id",
        "digest",
        coalesce("entry.pretoken", F.hex("digest")).alias("pretoken"),
        "entry.n",
        when(is_first, struct("n_bytes", "frequencies.common_tokens")).alias("known"),
    )
    token_count = zeroifnull(col("n") * col("pieces")) + zeroifnull(
        "known.common_tokens"
    )
    totals = (
        rare_pretokens.join(vocabulary, "pretoken", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.max("known.n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            F.count("known").alias("copies"),
        )
    )
    exploded_totals = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_totals.select(
        "doc_id",
        col("n_bytes").cast("bigint"),
        expr("tokens div copies").alias("n_tokens"),
    )
