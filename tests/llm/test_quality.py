"""Tests for the quality classifier: components against reference computations, and accuracy on held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flightlens.llm import queries
from flightlens.llm.calibration import fit_calibration
from flightlens.llm.examples import bounded_sample, sample_labelled_texts
from flightlens.llm.quality import (
    RIDGE_PENALTY,
    FourierFeatures,
    fit_quality,
    filter_high_quality_documents,
    score_quality,
)
from flightlens.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.support import (
    SCHEMAS,
    collect_row_counts,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def example(seed: int) -> tuple[int, str, int]:
    """Generate a synthetic (doc_id, text, label) row. Every fourth seed yields low-quality text instead of prose."""
    text = generate_text(seed, 30 + seed * 7 % 300)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " ~~ "),
        "buy now " * (20 + seed % 50),
    ]
    return (seed, text, 1) if seed % 4 else (seed, low_quality_texts[seed % 3], 0)


def compute_text_statistics(*texts: str) -> np.ndarray:
    return text_statistics(pa.array([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [example(seed) for seed in range(300)]
    labels_df = spark.createDataFrame(
        [(doc_id, label, None) for doc_id, _, label in rows], SCHEMAS["labels"]
    )
    docs_df = documents(spark, [row[:2] for row in rows])
    return fit_quality(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_text_statistics_match_known_values():
    empty_stats, sample_stats = (
        dict(zip(STATISTIC_NAMES, row))
        for row in compute_text_statistics("", "Éa 12 $$$$.\nÉa 12 $$$$.\n")
    )
    assert {name: value for name, value in empty_stats.items() if value} == {
        "brevity": 1,
        "line_brevity": 1,
    }
    assert [sample_stats[name] for name in STATISTIC_NAMES[:3]] == pytest.approx(
        [7**-0.25, 4**-0.25, np.log(4)]
    )
    ratios = {
        name: sample_stats[f"{name}_share"] ** 2
        for name in ("upper", "symbol", "repeated_pair", "repeated_line")
    }
    assert ratios == pytest.approx(
        {
            "upper": 1 / 12,
            "symbol": 1 / 3,
            "repeated_pair": 1 / 3,
            "repeated_line": 6 / 13,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_aggregated_normal_equations_match_ridge_solution(model):
    _, texts, labels = zip(*map(example, range(300)))
    features = model.features(compute_text_statistics(*texts))
    dual_coefs = np.linalg.solve(
        features @ features.T + RIDGE_PENALTY * np.eye(300), labels
    )
    assert model.weights == pytest.approx(features.T @ dual_coefs, abs=1e-8)


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    scored_df = spark.createDataFrame(
        [(0.0, 0), (1.0, 1), (2.0, 0), (2.0, 0), (4.0, 1)], "raw double, label int"
    )
    probability = fit_calibration(scored_df, default=0.0).probability
    actual = (
        spark.range(1)
        .select(
            *(
                probability(lit(raw_score))
                for raw_score in (-9.0, 0.5, 1.0, 2.0, 3.0, 9.0)
            )
        )
        .first()
    )
    assert list(actual) == pytest.approx([0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1], abs=0.002)
    assert sorted(set(actual)) == list(actual)


def test_skips_invalid_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (None, 1, 0),
        (4, 7, 0),
        (5, 0, 0),
        (6, 0, 0),
    ]
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in (1, 2, 3, 4, 5, None)]
    )
    examples_df = sample_labelled_texts(
        docs_df, spark.createDataFrame(labels, SCHEMAS["labels"]), "quality"
    )
    assert collect_row_counts(examples_df) == Counter([(1, "text 1"), (0, "text 5")])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_row_counts(bounded_sample(spark.range(0, 5000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    )
    assert first == second and 70 < len(first) <= 100


def test_filter_drops_only_low_quality_unseen_documents(spark, model):
    rows = [example(seed) for seed in range(1000, 1100)]
    docs_df = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    assert collect_row_counts(
        filter_high_quality_documents(docs_df, model)
    ) == collect_row_counts(docs_df.filter(col("doc_id") % 4 != 0))


def test_handles_edge_case_rows(spark, model):
    rows = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({(row.score, row.predicted) for row in rows if not row.text}) == 1
    assert [row.predicted for row in rows if len(row.text or "") > 100_000] == [1]


def test_empty_tables(spark):
    untrained_model = fit_quality(
        documents(spark, []), spark.createDataFrame([], SCHEMAS["labels"])
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
    assert (
        filter_high_quality_documents(
            documents(spark, [(1, None), (2, "text")]), untrained_model
        ).count()
        == 2
    )


def test_query_predicts_held_out_labels(spark, large_dir):
    labels_by_id = dict(read_parquet_rows(large_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_parquet_rows(large_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        labels_by_id[row.doc_id] == row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
