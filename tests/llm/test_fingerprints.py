"""Tests for Merkle trees: root hashes reflect text equality, and diffs locate the edits."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from flightlens.llm.fingerprints import (
    build_tree,
    diff_trees,
    fingerprint_documents,
    merkle_tree,
    tree_difference,
)
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns

TEXTS = st.text("aé🙂 .!\n\r", max_size=40)
PARAGRAPHS = [
    f"Paragraph {number} begins. Sentence {number} ends it.\n" for number in range(200)
]


def count_chars_outside_spans(text: str, spans) -> Counter:
    return Counter(text) - Counter("".join(text[start:end] for start, end in spans))


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_root_hashes_reflect_text_equality_and_unchanged_content_matches(
    prefix, old_suffix, new_suffix
):
    old_text = prefix + old_suffix
    new_text = prefix + new_suffix
    assert (build_tree(old_text)["root"] == build_tree(new_text)["root"]) == (
        old_text == new_text
    )
    diff = diff_trees(build_tree(old_text), build_tree(new_text))
    assert count_chars_outside_spans(
        old_text, diff["removed"]
    ) == count_chars_outside_spans(new_text, diff["added"])
    assert (
        0
        <= diff["likeness"]
        == diff_trees(build_tree(new_text), build_tree(old_text))["likeness"]
        <= 1
    )


def test_diff_locates_edits_at_sentence_level():
    old_text = "".join(PARAGRAPHS)
    new_text = (
        old_text.replace("Sentence 17 ends", "Séntence 17 stops").replace(
            PARAGRAPHS[150], ""
        )
        + "The end"
    )
    diff = diff_trees(build_tree(old_text), build_tree(new_text))
    assert [old_text[start:end] for start, end in diff["removed"]] == [
        "Sentence 17 ends it.\n",
        PARAGRAPHS[150],
    ]
    assert [new_text[start:end] for start, end in diff["added"]] == [
        "Séntence 17 stops it.\n",
        "The end",
    ]


def test_inserting_paragraph_changes_at_most_one_section():
    def get_section_digests(paragraphs) -> set[bytes]:
        digests = build_tree("".join(paragraphs))["levels"][0]["digests"]
        return {digests[start : start + 8] for start in range(0, len(digests), 8)}

    before = get_section_digests(PARAGRAPHS)
    after = get_section_digests([*PARAGRAPHS[:3], "Inserted.\n", *PARAGRAPHS[3:]])
    assert len(before) > 10 and len(before - after) <= 1


def test_moving_paragraph_changes_only_root_hash():
    old_tree = build_tree("One.\nTwo.\n")
    new_tree = build_tree("Two.\nOne.\n")
    assert old_tree["root"] != new_tree["root"]
    assert diff_trees(old_tree, new_tree) == {
        "likeness": 1.0,
        "removed": [],
        "added": [],
    }


def test_edge_case_rows(spark):
    rows = fingerprint_documents(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    expected = [
        (doc_id, build_tree(text or "")["root"]) for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.fingerprint) for row in rows) == Counter(expected)


def test_diffs_stored_trees_without_source_text(spark, tmp_path):
    versions = [
        (1, "Same. Old.", "Same. New."),
        (2, None, ""),
        (3, "", "Text."),
        (4, "Text.", "no tree"),
    ]
    texts_df = spark.createDataFrame(versions, "id int, old string, new string")
    trees_df = texts_df.withColumns(
        {"old": merkle_tree("old"), "new": when(col("id") < 4, merkle_tree("new"))}
    )
    trees_df.write.parquet(f"{tmp_path}/trees")
    actual = (
        spark.read.parquet(f"{tmp_path}/trees")
        .select("id", tree_difference("old", "new"))
        .collect()
    )
    assert dict(actual) == {
        1: (0.6, [(6, 10)], [(6, 10)]),
        2: (1.0, [], []),
        3: (0.0, [], [(0, 5)]),
        4: None,
    }


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
