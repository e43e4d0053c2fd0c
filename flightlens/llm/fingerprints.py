"""Document fingerprints as Merkle trees over sections and paragraphs.

Two texts are equal if their root hashes match. Otherwise, only the differing branches are traversed, down to the
sentences of the changed paragraphs, which locates the edits without needing either text.

A paragraph is a line plus its trailing whitespace. A section ends at a blank line or at a paragraph selected by
its digest (content-defined chunking, one in eight on average), so inserting a paragraph changes one section
without shifting the others.
"""

import re
from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from flightlens.llm.batches import decoded, map_texts

# `levels` holds the truncated digests and end offsets of the section, paragraph and sentence nodes, in that order.
TREE_SCHEMA = (
    "struct<root: string, levels: array<struct<digests: binary, ends: binary>>>"
)
DIFF_SCHEMA = "struct<likeness: double, removed: array<struct<start: int, end: int>>, added: array<struct<start: int, end: int>>>"

_TREE_ARROW_TYPE = pa.struct(
    {
        "root": pa.string(),
        "levels": pa.list_(pa.struct({"digests": pa.binary(), "ends": pa.binary()})),
    }
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIFF_ARROW_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_ARROW_TYPE, "added": _SPANS_ARROW_TYPE}
)

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\s*|\s+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*")
_SECTION_PARAGRAPHS = 8
_TRUNCATED_DIGEST_BYTES = 8
_END_OFFSET_DTYPE = np.dtype("<i4")

Span = tuple[int, int]


def build_tree(text: str) -> dict:
    """Build the Merkle tree (`TREE_SCHEMA`) of a text. Its leaves cover the text without gaps or overlaps."""
    sections, paragraphs, sentences = levels = [([], []) for _ in range(3)]

    def add_node(
        level: tuple[list, list], prefix: bytes, children: list[bytes]
    ) -> bytes:
        level[0].append(sha256(prefix + b"".join(children)).digest())
        level[1].append(offset)
        return level[0][-1]

    offset, section = 0, []
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        leaves = []
        for sentence in _SENTENCE_PATTERN.findall(paragraph):
            offset += len(sentence)
            leaves.append(add_node(sentences, b"\3", [sentence.encode()]))
        section.append(add_node(paragraphs, b"\2", leaves))
        if (
            paragraph.count("\n") > 1
            or section[-1][0] % _SECTION_PARAGRAPHS == 0
            or offset == len(text)
        ):
            add_node(sections, b"\1", section)
            section = []
    packed_levels = [
        {
            "digests": b"".join(
                [digest[:_TRUNCATED_DIGEST_BYTES] for digest in digests]
            ),
            "ends": np.array(ends, _END_OFFSET_DTYPE).tobytes(),
        }
        for digests, ends in levels
    ]
    return {
        "root": sha256(b"\0" + b"".join(sections[0])).hexdigest(),
        "levels": packed_levels,
    }


def _nodes_within(level: dict, spans: list[Span]) -> list[tuple[int, int, int]]:
    """Return (digest, start, end) for each node of `level` within the given parent spans."""
    digests = np.frombuffer(level["digests"], f"<u{_TRUNCATED_DIGEST_BYTES}").tolist()
    offsets = [0, *np.frombuffer(level["ends"], _END_OFFSET_DTYPE).tolist()]
    indices = (
        i
        for start, end in spans
        for i in range(bisect_right(offsets, start), bisect_right(offsets, end))
    )
    return [(digests[i - 1], offsets[i - 1], offsets[i]) for i in indices]


def _find_unmatched_spans(
    nodes: list[tuple[int, int, int]], other_nodes: list[tuple[int, int, int]]
) -> list[Span]:
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            spans.append((start, end))
    return spans


def _merge_adjacent_spans(spans: list[Span]) -> list[Span]:
    starts = {start for start, _ in spans}
    ends = {end for _, end in spans}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))


def diff_trees(old: dict, new: dict) -> dict:
    """Compute the diff (`DIFF_SCHEMA`) between two Merkle trees."""
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    lengths = [
        int(np.frombuffer(tree["levels"][0]["ends"], _END_OFFSET_DTYPE).max(initial=0))
        for tree in (old, new)
    ]
    removed, added = ([(0, length)] for length in lengths)
    for old_level, new_level in zip(old["levels"], new["levels"]):
        old_nodes = _nodes_within(old_level, removed)
        new_nodes = _nodes_within(new_level, added)
        removed, added = _find_unmatched_spans(
            old_nodes, new_nodes
        ), _find_unmatched_spans(new_nodes, old_nodes)
    changed_chars = sum(end - start for start, end in removed + added)
    return {
        "likeness": 1 - changed_chars / sum(lengths),
        "removed": _merge_adjacent_spans(removed),
        "added": _merge_adjacent_spans(added),
    }


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree (`TREE_SCHEMA`) of each full text. Null is treated as empty text, which has only a root."""
    return map_texts(
        text,
        lambda texts: pa.array(map(build_tree, decoded(texts)), _TREE_ARROW_TYPE),
        TREE_SCHEMA,
    )


def tree_difference(old: Column | str, new: Column | str) -> Column:
    """Diff two columns of Merkle trees, returning null if either tree is null.

    `removed` holds the spans found only in the old text and `added` those found only in the new text, as zero-based,
    end-exclusive code point offsets. `likeness` is the unchanged fraction of both texts: 1 for equal texts, including
    empty ones, and 0 if they share no sentence. Content that has only moved changes the root but is in neither list.
    """

    @arrow_udf(DIFF_SCHEMA)
    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = (
            (old_tree.as_py(), new_tree.as_py())
            for old_tree, new_tree in zip(old_trees, new_trees)
        )
        return pa.array(
            (diff_trees(*pair) if all(pair) else None for pair in pairs),
            _DIFF_ARROW_TYPE,
        )

    return diff_batch(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add `tree` and its root hash, `fingerprint` (64 hex digits), replacing any existing columns of those names.

    Only `text` is read, with null treated as empty. Rows are fingerprinted independently, without a shuffle.
    """
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", col("tree")["root"]
    )
