"""Substring deduplication: remove repeated passages using fixed-size blocks as anchors.

Each document is split into blocks of half a window. Every window then contains a whole block, its *anchor*, so a
window can only repeat where a word n-gram (a *run*) matches a block. The search has three steps:

1. **Probe.** Index the blocks by hash, and look up the block-length n-gram starting at each word.
2. **Extend.** Expand each hit and each matched anchor into the windows that contain it. Group these windows by a
   96-bit hash, and mark all but the earliest as duplicates. Extending all hits of an anchor at once, rather than
   pairwise, keeps the work linear when a million documents share a passage.
3. **Remove.** Merge overlapping duplicate windows into maximal passages, and remove them from the text.

Documents are partitioned into *chunks* of a few megabytes, and hashes into the same number of *buckets*. Each chunk
deduplicates its hashes before sending them to their buckets, so no passage becomes a hot key. The texts are shuffled
once, and all three steps reuse that shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    octet_length,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from flightlens.llm.batches import build_list_array, lengths_to_offsets, mark_run_starts
from flightlens.llm.parcels import FAN_OUT, SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from flightlens.llm.tables import column_named, document_digest, null_to_empty
from flightlens.llm.words import WordBatch
from flightlens.operators.combining import lookup_join
from flightlens.workspace import as_table

WINDOW_WORDS = 20
CHUNK_BYTES = 6 << 20

_DOCUMENT = ("doc_id", "digest")
_RESULT = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"

# The bucket id supplies additional bits of the n-gram hash. A collision only costs an extension that finds no match.
_RUNS = [("run", "<u4"), ("is_block", "?"), ("chunk", "<u4")]
_HITS = [("run", "<u4"), ("bucket", "<u4")]
_EXTENSIONS = [
    ("high", "<u8"),
    ("low", "<u4"),
    ("unnamed", "?"),
    ("doc_id", "<i8"),
    ("chunk", "<u4"),
    ("place", "<u4"),
]
_REPEATS = [("place", "<u4")]

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset:].take(starts)
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _isin_hashes(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute `np.isin` for hashes, prefiltering on the low bits so most values skip the binary search."""
    targets = np.sort(targets)
    low_bits_mask = values.dtype.type((1 << 22) - 1)
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[targets & low_bits_mask] = True
    found = prefilter[values & low_bits_mask]
    candidates = values[found]
    found[found] = (
        targets.take(np.searchsorted(targets, candidates), mode="clip") == candidates
    )
    return found


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[mark_run_starts(values)]


def _find_repeated_anchors(
    ngram_hashes: np.ndarray, is_block: np.ndarray
) -> np.ndarray:
    """Return the block hashes that occur more than once in `ngram_hashes`."""
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = _deduplicate_sorted(
        sorted_hashes[~mark_run_starts(sorted_hashes)]
    )
    return duplicate_hashes[_isin_hashes(duplicate_hashes, ngram_hashes[is_block])]


def _mark_covered_positions(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class _Chunk:
    """The documents in a chunk, sorted by id and digest."""

    def __init__(self, rows: pa.Table):
        self.number = rows["chunk"][0].as_py()
        self.rows = rows.sort_by(
            [("doc_id", "ascending"), ("digest", "ascending")]
        ).combine_chunks()
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.unnamed = self.rows["doc_id"].is_null().to_numpy()
        self.words = WordBatch(self.rows["text"].chunk(0))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent hashes of each word."""
        distinct, codes = self.words.vocabulary()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, distinct.to_numpy(zero_copy_only=False))
        )
        digest_halves = np.frombuffer(digests, "<u8")
        return digest_halves[::2].take(codes), digest_halves[1::2].take(codes)


@dataclass(frozen=True)
class _SearchConfig:
    """Settings shared by all tasks: the window size in words and the shuffle routes between chunks and buckets."""

    window: int
    runs: ShuffleRoute
    hits: ShuffleRoute
    extensions: ShuffleRoute
    repeats: ShuffleRoute

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.runs.addresses >> 32

    def runs_of(
        self, words: WordBatch, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start index, its packed bucket and hash, and whether it is a block."""
        starts = np.flatnonzero(words.remaining() >= self.block)
        hashes = _hash_ngrams(word_hashes, starts, self.block)
        return (
            starts,
            self.bucket(hashes) << 32 | hashes & 0xFFFFFFFF,
            words.positions()[starts] % self.block == 0,
        )


def _emit_ngrams(rows: pa.Table, search: _SearchConfig) -> pa.Table:
    """Send a chunk's deduplicated n-gram hashes to their buckets, flagging those that are blocks."""
    chunk = _Chunk(rows)
    _, keys, is_block = search.runs_of(chunk.words, chunk.word_hashes()[0])
    flagged_keys = _deduplicate_sorted(keys << 1 | is_block)
    return search.runs.send(
        flagged_keys >> 33,
        run=flagged_keys >> 1,
        is_block=flagged_keys & 1,
        chunk=chunk.number,
    )


def _probe_blocks(parcels: pa.Table, search: _SearchConfig) -> pa.Table:
    """Match a bucket's n-grams against its blocks, and send both sides of each match to their source chunks."""
    records = search.runs.receive(parcels)
    ngram_hashes = np.ascontiguousarray(records["run"])
    hits = records[
        _isin_hashes(
            ngram_hashes, _find_repeated_anchors(ngram_hashes, records["is_block"])
        )
    ]
    return search.hits.send(hits["chunk"], run=hits["run"], bucket=hits["to"])


def _expand_hits_to_windows(
    rows: pa.Table, parcels: pa.Table, search: _SearchConfig
) -> pa.Table:
    """Hash the candidate windows around a chunk's hits and send them to their buckets."""
    chunk = _Chunk(rows)
    received_hits = search.hits.receive(parcels)
    words = chunk.words
    word_hashes = chunk.word_hashes()
    starts, keys, is_block = search.runs_of(words, word_hashes[0])
    received_keys = (
        received_hits["bucket"].astype(np.uint64) << 32 | received_hits["run"]
    )
    hits = starts[
        _isin_hashes(
            keys,
            np.concatenate([received_keys, _find_repeated_anchors(keys, is_block)]),
        )
    ]
    is_candidate = _mark_covered_positions(
        np.maximum(hits - search.block + 1, 0), hits + 1, len(words)
    )
    window_starts = np.flatnonzero(is_candidate & (words.remaining() >= search.window))

    high, low = (
        _hash_ngrams(hashes, window_starts, search.window) for hashes in word_hashes
    )
    order = np.lexsort((low, high))
    local_duplicates = order[~mark_run_starts(high[order], low[order])]
    # Duplicates within the chunk need no further comparison. Send them to the chunk's own bucket with a zero hash.
    buckets = search.bucket(high)
    buckets[local_duplicates], high[local_duplicates], low[local_duplicates] = (
        chunk.number,
        0,
        0,
    )
    doc_indices = np.searchsorted(words.bounds, window_starts, side="right") - 1
    source_fields = {
        "unnamed": chunk.unnamed[doc_indices],
        "doc_id": chunk.doc_ids[doc_indices],
        "chunk": chunk.number,
        "place": window_starts,
    }
    return search.extensions.send(buckets, high=high, low=low, **source_fields)


def _find_duplicate_windows(parcels: pa.Table, search: _SearchConfig) -> pa.Table:
    """Send each chunk the start positions of its windows that duplicate an earlier window."""
    windows = search.extensions.receive(parcels)
    order = np.lexsort(
        [windows[field] for field in ("chunk", "doc_id", "unnamed", "low", "high")]
    )
    is_duplicate = (windows["high"] == 0) & (windows["low"] == 0)
    is_duplicate[
        order[~mark_run_starts(windows["high"][order], windows["low"][order])]
    ] = True
    return search.repeats.send(
        windows["chunk"][is_duplicate], place=windows["place"][is_duplicate]
    )


def _remove_chunk_passages(
    rows: pa.Table, parcels: pa.Table, search: _SearchConfig
) -> pa.Table:
    """Remove repeated passages and their trailing whitespace from a chunk's rows."""
    chunk = _Chunk(rows)
    words = chunk.words
    window_starts = search.repeats.receive(parcels)["place"].astype(np.int64)
    is_removed = _mark_covered_positions(
        window_starts, window_starts + search.window, len(words)
    )
    passage_starts = np.flatnonzero(
        is_removed & (~np.roll(is_removed, 1) | (words.positions() == 0))
    )
    passage_ends = (
        np.flatnonzero(
            is_removed & (~np.roll(is_removed, -1) | (words.remaining() == 1))
        )
        + 1
    )
    doc_indices = np.searchsorted(words.bounds, passage_starts, side="right") - 1
    passage_offsets = np.searchsorted(passage_starts, words.bounds)

    byte_starts = words.starts[passage_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[passage_ends],
        words.offsets[doc_indices + 1],
    )
    retained_bytes = np.concatenate(
        np.split(words.data, np.column_stack([byte_starts, byte_ends]).ravel())[::2]
    )
    offsets = (
        words.offsets - lengths_to_offsets(byte_ends - byte_starts)[passage_offsets]
    )
    texts = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets.astype(np.int32), retained_bytes))
    )
    spans = pa.StructArray.from_arrays(
        [
            passage_starts - words.bounds[doc_indices],
            passage_ends - words.bounds[doc_indices],
        ],
        ["start", "end"],
    )
    return pa.table(
        {
            **{name: chunk.rows[name] for name in (*_DOCUMENT, "others")},
            "text": texts.take(
                pa.array(
                    np.arange(len(texts)), mask=chunk.rows["text"].is_null().to_numpy()
                )
            ),
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(passage_ends - passage_starts)[passage_offsets]
            ),
            "removed": build_list_array(spans, passage_offsets),
        }
    )


def _cut_documents(documents: DataFrame, search: _SearchConfig) -> DataFrame:
    """Run all three steps on rows of `doc_id`, `digest`, `text` and `others`, unique by (`doc_id`, `digest`)."""
    # Range-partition by digest, so chunk ids order documents with equal ids the same way the digest does.
    chunk_id = shiftright(
        (shiftright("digest", 32) + (1 << 31)) * search.runs.addresses, 32
    )
    chunked = documents.select(chunk_id.alias("chunk"), *_DOCUMENT, "text", "others")

    def apply_per_bucket(step: Callable, received: GroupedData) -> DataFrame:
        return received.applyInArrow(
            lambda parcels: step(parcels, search), SHUFFLE_BLOCK_SCHEMA
        )

    def apply_per_chunk(
        step: Callable,
        received: GroupedData,
        schema: StructType | str = SHUFFLE_BLOCK_SCHEMA,
    ) -> DataFrame:
        cogrouped = chunked.toDF(*chunked.columns).groupBy("chunk").cogroup(received)
        return cogrouped.applyInArrow(
            lambda rows, parcels: step(rows, parcels, search), schema
        )

    ngrams = chunked.groupBy("chunk").applyInArrow(
        lambda rows: _emit_ngrams(rows, search), SHUFFLE_BLOCK_SCHEMA
    )
    hits = apply_per_bucket(_probe_blocks, search.runs.deliver(ngrams))
    extensions = apply_per_chunk(_expand_hits_to_windows, search.hits.deliver(hits))
    repeats = apply_per_bucket(
        _find_duplicate_windows, search.extensions.deliver(extensions)
    )
    result_schema = StructType(
        [*chunked.select(*_DOCUMENT, "others").schema, *StructType.fromDDL(_RESULT)]
    )
    return apply_per_chunk(
        _remove_chunk_passages, search.repeats.deliver(repeats), result_schema
    )


def _remove_passages_from_duplicate_rows(
    rows: DataFrame, duplicate_keys: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Run `_cut_documents` on input where each `document` in `duplicate_keys` has arbitrarily many rows.

    Those rows would all land in one chunk and cause skew, so only one is processed and its result is joined back.
    """

    def join_on_document(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.withColumn("document", struct(*_DOCUMENT)), lookup, ["document"], how
        )

    unique_rows = join_on_document(rows, duplicate_keys, "left_anti")
    duplicate_rows = join_on_document(rows, duplicate_keys, "left_semi")
    cleaned = as_table(
        _cut_documents(
            unique_rows.unionByName(duplicate_rows.dropDuplicates(["document"])), search
        )
    )
    result_lookup = join_on_document(cleaned, duplicate_keys, "left_semi").drop(
        *_DOCUMENT, "others"
    )
    cleaned_duplicates = join_on_document(
        duplicate_rows.select(
            *_DOCUMENT, "others", isnotnull("text").alias("has_text")
        ),
        result_lookup,
        "inner",
    )
    cleaned_duplicates = cleaned_duplicates.withColumn(
        "text", when(col("has_text"), null_to_empty("text"))
    ).drop("has_text")
    return join_on_document(cleaned, duplicate_keys, "left_anti").unionByName(
        cleaned_duplicates
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also occurs earlier in the corpus.

    "Earlier" means a smaller `doc_id`, or an earlier start position in the same document. Windows are matched against
    the original input, words must match exactly, and the remaining text keeps its whitespace. Adds or replaces the
    columns `n_words`, `n_removed` and `removed` (the maximal passages, as zero-based, half-open word index ranges).

    Returns one row per input row. A null text stays null and has no words. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and text count as one document and get the same result.
    Each task needs memory of about 30 times `chunk_bytes` or the longest text, whichever is larger.
    """
    result_columns = StructType.fromDDL(_RESULT).names
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in result_columns
    ]
    rows = docs.select(
        col("doc_id").cast("bigint"),
        document_digest().alias("digest"),
        col("text").cast("string"),
        struct(*map(column_named, passthrough_columns)).alias("others"),
    )
    by_document = rows.groupBy(*_DOCUMENT)
    doc_stats = as_table(
        by_document.agg(
            count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
        )
    )
    total_bytes, has_duplicates = doc_stats.agg(
        F.sum("bytes"), F.max("rows") > 1
    ).first()
    n_chunks = max(
        math.ceil((total_bytes or 0) / chunk_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _SearchConfig(
        window,
        *(
            ShuffleRoute(fields, n_chunks, fan_out)
            for fields in (_RUNS, _HITS, _EXTENSIONS, _REPEATS)
        )
    )

    duplicate_keys = doc_stats.filter(col("rows") > 1).select(
        struct(*_DOCUMENT).alias("document")
    )
    cleaned = (
        _remove_passages_from_duplicate_rows(rows, duplicate_keys, search)
        if has_duplicates
        else _cut_documents(rows, search)
    )
    retained_columns = [
        name
        for name in docs.columns
        if name in passthrough_columns or name.lower() == "text"
    ]
    return cleaned.select("others.*", *result_columns).select(
        *map(column_named, retained_columns), *result_columns[1:]
    )
