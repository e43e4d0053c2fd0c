"""Near-duplicate detection using SimHash, with an exact tiled comparison of fingerprints.

Fingerprints within Hamming distance `radius` have population counts (popcounts) that differ by at most `radius`. The
same bound holds for the sum of per-segment differences. Distinct fingerprints are therefore tiled by their segment
popcounts, and only tiles within that bound are compared, using XOR and popcount. Larger corpora use more segments,
which keeps tiles small and prunes a larger fraction of tile pairs. Pruning never drops a match.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from flightlens.llm.batches import build_list_array, map_texts, lengths_to_offsets
from flightlens.llm.components import EDGES_SCHEMA, connected_components, contract_edges
from flightlens.llm.tables import column_named, document_digest
from flightlens.llm.words import WordBatch
from flightlens.operators.combining import lookup_join
from flightlens.workspace import as_table

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 2048

_SEED = 42
_PAIRS_PER_BATCH = 1 << 16


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch(texts)
    normalised = (
        pc.binary_join(
            build_list_array(words.array().cast(pa.binary()), [0, len(words)]), b" "
        )[0]
        .as_py()
        .lower()
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    remaining = words.remaining()
    shingle_starts = np.flatnonzero(
        (remaining >= shingle_words) | (words.positions() == 0)
    )
    shingle_ends = shingle_starts + np.minimum(remaining[shingle_starts], shingle_words)
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(normalised[start:end], _SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    majority_bits = np.zeros((len(texts), 64), bool)
    for text_index, text_hashes in enumerate(
        np.split(hash_bytes, np.searchsorted(shingle_starts, words.bounds[1:-1]))
    ):
        majority_bits[text_index] = (
            np.unpackbits(text_hashes, axis=1).sum(axis=0, dtype=np.uint32)
            > len(text_hashes) // 2
        )
    return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint, by strict bitwise majority of the XXH64 (seed 42) shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by single spaces. A shorter text forms
    a single shingle. Returns 0 if the text is null or has no words.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _segment_masks(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return bit masks for the fewest segments that keep tiles within `tile_size`, assuming random fingerprints."""
    for n_segments in range(1, 17):
        segment_bits = [range(offset, 64, n_segments) for offset in range(n_segments)]
        max_tile_fraction = math.prod(
            math.comb(len(bits), len(bits) // 2) / 2 ** len(bits)
            for bits in segment_bits
        )
        if n_fingerprints * max_tile_fraction <= tile_size:
            break
    return (
        np.array([sum(1 << bit for bit in bits) for bits in segment_bits], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _enumerate_popcount_deltas(n_segments: int, radius: int) -> list[list[int]]:
    """List all possible changes in the segment popcounts when at most `radius` bits flip."""
    if not n_segments:
        return [[]]
    deltas = range(-radius, radius + 1)
    return [
        [delta, *rest]
        for delta in deltas
        for rest in _enumerate_popcount_deltas(n_segments - 1, radius - abs(delta))
    ]


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles by segment popcounts, hash-partitioning groups larger than `tile_size`."""
    popcounts = array(
        *(bit_count(col("fingerprint").bitwiseAND(lit(mask))) for mask in masks)
    )
    with_popcounts = fingerprints.select("fingerprint", popcounts.alias("counts"))
    part_counts = with_popcounts.groupBy("counts").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    return (
        lookup_join(with_popcounts, part_counts, ["counts"])
        .groupBy("counts", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    batch_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + batch_size, None] ^ right) <= radius
        )
        if len(matches):
            yield np.stack(
                [left[start + matches // len(right)], right[matches % len(right)]]
            ).view(np.int64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def to_uint64(tile: pa.ListScalar) -> np.ndarray:
        return tile.values.to_numpy().view(np.uint64)

    tile_pairs = (
        pair for batch in batches for pair in zip(batch["visitors"], batch["members"])
    )
    return contract_edges(
        edges
        for left, right in tile_pairs
        for edges in _find_pairs_within_radius(
            to_uint64(left), to_uint64(right), radius
        )
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`node`, `parent`) that connect all fingerprints within Hamming distance `radius`.

    The `fingerprint` column must be unique. Each task reduces its matches to a spanning forest, which avoids emitting
    every pair in a dense group.
    """
    masks = _segment_masks(fingerprints.count(), tile_size)
    tiles = as_table(_build_tiles(fingerprints, masks, tile_size))
    forward_deltas = [
        delta
        for delta in _enumerate_popcount_deltas(len(masks), radius)
        if delta >= [0] * len(masks)
    ]
    probe_tiles = tiles.withColumn("step", explode(lit(forward_deltas))).select(
        zip_with("counts", "step", lambda popcount, delta: popcount + delta).alias(
            "counts"
        ),
        struct("counts", "part").alias("home"),
        col("members").alias("visitors"),
    )
    # Tile comparison is CPU-heavy relative to the data size, so repartition to spread the pairs evenly.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        probe_tiles.join(tiles, "counts")
        .filter(col("home") <= struct("counts", "part"))
        .repartition(n_partitions, "home", "counts", "part")
        .select("visitors", "members")
        .mapInArrow(partial(_compare_tiles, radius=radius), EDGES_SCHEMA)
    )


def _document_sort_key() -> Column:
    """Build a key that identifies a document and sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, document_digest().alias("digest")
    )


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        _document_sort_key().alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )


def _group_fingerprints(
    signatures: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its first `document` and the `root` of its connected component."""
    distinct = as_table(
        signatures.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    roots = connected_components(link_fingerprints(distinct, radius, tile_size))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the minimum id reachable through edges of Hamming distance at most `radius`. It is null only if
    every id in the group is null. Null and empty texts have fingerprint 0 and are matched like any other. Rows that
    share an id are matched on text alone, and other columns are ignored.
    """
    signatures = as_table(_compute_signatures(docs, shingle_words))
    with_roots = _group_fingerprints(signatures, radius, tile_size)
    component_ids = with_roots.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    components = lookup_join(
        with_roots.select("fingerprint", "root"), component_ids, ["root"]
    )
    return lookup_join(signatures, components, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum id, with all its columns.

    Ties are broken by a hash of the text and then by the other columns, so the result is deterministic.
    """
    with_roots = _group_fingerprints(
        _compute_signatures(docs, shingle_words), radius, tile_size
    )
    join_keys = [zeroifnull("document.doc_id").alias("doc_id"), "document.digest"]
    representatives = (
        with_roots.groupBy("root")
        .agg(F.min("document").alias("document"))
        .select(*join_keys)
    )
    tiebreaker = struct(
        *(column_named(name) for name in docs.columns if name != "text"),
        col("text").isNull()
    )
    rows = docs.select(
        _document_sort_key().alias("document"),
        tiebreaker.cast("string").alias("tie"),
        struct("*").alias("row"),
    )
    # The window and the join use the same top-level key columns, so the texts are shuffled only once.
    return (
        rows.select(*join_keys, "tie", "row")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("doc_id", "digest").orderBy("tie")),
        )
        .filter(col("place") == 1)
        .join(representatives, ["doc_id", "digest"])
        .select("row.*")
    )
