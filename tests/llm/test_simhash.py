"""Tests for SimHash grouping against brute-force pairwise fingerprint comparison."""

import random
from collections import Counter

import pytest
import xxhash

from flightlens.llm import queries
from flightlens.llm.components import EDGES_SCHEMA, connected_components
from flightlens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from flightlens.session import default_settings
from tests.llm.support import (
    collect_row_counts,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius: int = 2) -> list[set[int]]:
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= radius
                for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    result = []
    for group in reference_groups(fingerprint for _, fingerprint in doc_fingerprints):
        members = [row for row in doc_fingerprints if row[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(*member, component_id) for member in members]
    return result


def rows_with_duplicates() -> list[tuple]:
    text = generate_text(7, 900)
    near_duplicates = [(110 + i, f"{text} word{i}") for i in range(10)]
    return [
        *edge_case_rows(),
        (102, text),
        (101, text.upper()),
        (None, text.replace(" ", "\t ")),
        *near_duplicates,
    ]


def test_groups_edge_case_rows_and_duplicates(spark):
    rows = rows_with_duplicates()
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(reference_components(rows))
    assert sum(row.component_id == 101 for row in actual) > 8


def test_deduplication_keeps_one_row_per_group(spark):
    rows = rows_with_duplicates()
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    deduplicated_rows = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert set(deduplicated_rows) <= set(rows)
    assert len(deduplicated_rows) == len(
        reference_groups(reference_simhash(text) for _, text in rows)
    )
    assert {
        (doc_id, reference_simhash(text), doc_id) for doc_id, text in deduplicated_rows
    } <= set(reference_components(rows))


@pytest.mark.parametrize("radius, tile_size", [(0, 2048), (2, 2048), (2, 3), (3, 8)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    unsigned_values = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(300):
        unsigned_values.append(
            rng.choice(unsigned_values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_values = {(value + 2**63) % 2**64 - 2**63 for value in unsigned_values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    expected = [
        (node, min(group))
        for group in reference_groups(signed_values, radius)
        for node in group
        if node != min(group)
    ]
    assert collect_row_counts(
        connected_components(link_fingerprints(fingerprints_df, radius, tile_size))
    ) == Counter(expected)


def test_connects_long_chain_and_large_star_across_partitions(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, node) for node in range(500, 999)
    ]
    with default_settings(spark, NO_PARTITION_COALESCING):
        actual = collect_row_counts(
            connected_components(spark.createDataFrame(edges, EDGES_SCHEMA))
        )
    assert actual == Counter(
        [(node, 0) for node in range(1, 200)]
        + [(node, 500) for node in range(501, 1000)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_returns_hexadecimal_fingerprints(spark, small_dir):
    expected = reference_components(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(queries.simhash_groups(spark, small_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
