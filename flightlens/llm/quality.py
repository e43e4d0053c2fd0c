"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the model linear.
Each partition computes partial sums of the normal equations, and the aggregated system, whose size is independent of
the data, is solved once. Isotonic regression then calibrates the leave-one-out scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode, stddev_pop

from flightlens.llm.batches import matrix_to_lists, lists_to_matrix, map_texts
from flightlens.llm.calibration import Calibration, fit_calibration, with_prediction
from flightlens.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from flightlens.llm.text_statistics import STATISTIC_NAMES, text_statistics
from flightlens.workspace import as_table

NUM_FEATURES = 384
RIDGE_PENALTY = 0.03

# Lower bound on the scale, so that a statistic with near-zero variance in training does not blow up kernel distances.
_MIN_FEATURE_SCALE = 0.05
# Each partition emits a full matrix, so it should have many more rows than that matrix.
_EXAMPLES_PER_PARTITION = 10_000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.einsum("ns,sf->nf", statistics, self.frequencies) + self.phases
        return math.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """The fitted quality classifier returned by `fit_quality`."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def _ridge_scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("nf,f->n", self.features(text_statistics(texts)), self.weights)
        )

    def probability(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text is high quality."""
        return self.calibration.probability(
            map_texts(text, self._ridge_scores, "double")
        )


def _sum_normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums for each normal equation: the coefficients, then the right-hand side."""
    num_features = len(features.phases)
    system = np.zeros((num_features, num_features + 1))
    for batch in batches:
        feature_matrix = features(lists_to_matrix(batch["statistics"]))
        system += feature_matrix.T @ np.column_stack(
            [feature_matrix, batch["label"].to_numpy()]
        )
    yield pa.record_batch(
        {"equation": np.arange(num_features), "terms": matrix_to_lists(system)}
    )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    num_features = len(features.phases)
    entries = (
        examples.mapInArrow(
            partial(_sum_normal_equations, features=features),
            "equation bigint, terms array<double>",
        )
        .select("equation", posexplode("terms").alias("term", "value"))
        .groupBy("equation", "term")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((num_features, num_features + 1))
    system[entries["equation"].to_numpy(), entries["term"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return system


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_features: int = NUM_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on the full text of at most `max_examples` documents whose `quality` in `labels` is 0 or 1.

    Null and conflicting labels are ignored. With no negative examples, every text is classified as high quality.
    """
    statistics = map_texts(
        "text", lambda texts: matrix_to_lists(text_statistics(texts)), "array<double>"
    )
    labelled = sample_labelled_texts(docs, labels, "quality", max_examples)
    examples = as_table(labelled.select("label", statistics.alias("statistics")))
    scale_exprs = [
        greatest(stddev_pop(col("statistics")[i]), lit(_MIN_FEATURE_SCALE))
        for i in range(len(STATISTIC_NAMES))
    ]
    count, *scales = examples.agg(F.count("*"), *scale_exprs).first()
    features = FourierFeatures.draw(
        np.array(scales) * math.sqrt(len(STATISTIC_NAMES)), num_features, seed
    )

    system = _build_normal_equations(
        examples.coalesce(count // _EXAMPLES_PER_PARTITION + 2), features
    )
    inverse = np.linalg.inv(system[:, :-1] + ridge_penalty * np.eye(num_features))
    weights = inverse @ system[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix = features(lists_to_matrix(batch["statistics"]))
            leverage = np.einsum("nf,nf->n", feature_matrix @ inverse, feature_matrix)
            raw_scores = (
                feature_matrix @ weights - leverage * batch["label"].to_numpy()
            ) / (1 - leverage)
            yield pa.record_batch({"label": batch["label"], "raw": raw_scores})

    calibration = fit_calibration(
        examples.mapInArrow(score_leave_one_out, "label int, raw double"), default=1.0
    )
    return QualityModel(features, weights, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted`, replacing any existing columns with those names.

    Only `text` is read, and each row is scored independently. Null text is treated as an empty string.
    Out-of-distribution text, which usually includes the empty string, gets a low score.
    """
    return with_prediction(docs, model.probability("text"))


def filter_high_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with their columns unchanged."""
    return docs.filter(model.probability("text") >= 0.5)
