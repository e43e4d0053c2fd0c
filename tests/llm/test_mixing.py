"""Tests for source mixing: hand-computed targets and sampling invariants."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from flightlens.llm import queries
from flightlens.llm.mixing import (
    MixRules,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    prose_weight,
    source_targets,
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


def create_weights_df(spark, weights: dict):
    return spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    ).coalesce(1)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_mixing_plan(plan, sources_and_texts) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for source, text in sources_and_texts:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(sources_and_texts)
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(
            row.taken / row["size"] in (epochs, min(epochs + 1, 2))
            for row in rows
            if row["size"]
        )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = [("a", 100), ("b", 400), ("c", 1000), (None, 0), ("unweighted", 100)]
    weights_df = create_weights_df(
        spark, {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0, "absent": 9.0}
    )
    targets_df = source_targets(
        spark.createDataFrame(sizes, "source string, source_size bigint"), weights_df
    )
    assert dict(collect_row_counts(targets_df, "source", "target").keys()) == {
        "a": 200,
        "b": 800,
        "c": 1400,
        None: 0,
        "unweighted": 0,
    }


def test_weights_cycle_by_code_point_with_null_last(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "é", "￮", "🙂", None]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights_df = assign_cyclic_weights(
            documents(spark, [(0, "", source) for source in sorted_sources[::-1] * 2]),
            (5, 2, 1),
        )
    assert collect_row_counts(weights_df) == Counter(zip(sorted_sources, (5, 2, 1) * 3))


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = documents(spark, [(doc_id, "one two", "web") for doc_id in range(6000)])
    quality = array(lit(4.0), lit(1.0), lit(None))[col("doc_id") % 3]
    first_run, second_run = (
        collect_row_counts(
            plan_mix(
                df,
                create_weights_df(spark, {"web": 1.0}),
                quality,
                MixRules(budget=0.1),
            ),
            "doc_id",
            "copies",
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    sampled_counts = Counter(doc_id % 3 for doc_id, copies in first_run if copies)
    assert first_run == second_run and sampled_counts.total() == 600
    assert sampled_counts[2] == 0 and 3 < sampled_counts[0] / sampled_counts[1] < 4.5


def test_mixed_output_matches_plan_for_edge_case_rows(spark):
    rows = [
        (*row, [None, "odd"][len(row[1] or "") % 2]) for row in edge_case_rows()
    ] + [(70, " ", "blank")]
    rows += [
        (100 + seed, generate_text(seed, 5 + seed), "abcd"[seed % 4])
        for seed in range(80)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = plan_mix(docs_df, weights_df, prose_weight()).collect()
    assert_valid_mixing_plan(plan, [(source, text) for _, text, source in rows])
    mixed_df = mix_documents(docs_df, weights_df, prose_weight())
    assert mixed_df.columns == docs_df.columns
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        plan_mix(
            docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), prose_weight()
        ).collect()
        == []
    )


def test_query_meets_source_targets(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir).collect()
    assert_valid_mixing_plan(
        plan, read_parquet_rows(medium_dir, "documents", "source", "text")
    )
