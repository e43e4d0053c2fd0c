"""Isotonic calibration: convert a classifier's raw scores to probabilities."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    atan,
    col,
    count,
    greatest,
    least,
    lit,
    transform,
)

# Weight given to the raw score in the final probability, to preserve document order within an isotonic block.
_TIE_BREAK = 0.002


class _IsotonicBlock(NamedTuple):
    low: float
    high: float
    positives: int
    examples: int

    @property
    def rate(self) -> float:
        return self.positives / self.examples


@dataclass(frozen=True)
class Calibration:
    """A monotonic piecewise linear calibration curve starting at `floor`.

    Each segment in `ramps` is [start raw score, end raw score, probability increase].
    """

    floor: float
    ramps: list[list[float]]

    def probability(self, raw_score: Column) -> Column:
        """Return the calibrated probability of label 1 for a raw score."""
        segments = lit(self.ramps).cast("array<array<double>>")

        def calibrate(score: Column) -> Column:
            def add_segment(acc: Column, segment: Column) -> Column:
                return acc + segment[2] * (
                    greatest(segment[0], least(score, segment[1])) - segment[0]
                ) / (segment[1] - segment[0])

            calibrated = aggregate(segments, lit(self.floor), add_segment)
            return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * (
                0.5 + atan(score) / math.pi
            )

        # Bind `raw_score` to a lambda argument so it is evaluated once rather than for every segment.
        return transform(array(raw_score), calibrate)[0]


def fit_calibration(scored: DataFrame, default: float) -> Calibration:
    """Fit an isotonic regression of `label` on `raw` with the pool adjacent violators algorithm (PAVA).

    Rows are pre-aggregated into fine log-scale bins, so only thousands of rows are collected to the driver.
    For empty input, every probability is approximately `default`.
    """
    bins = scored.groupBy(F.round(asinh("raw"), 3)).agg(
        F.min("raw"), F.max("raw"), F.sum("label"), count("*")
    )
    blocks: list[_IsotonicBlock] = []
    for block in sorted(_IsotonicBlock(*row[1:]) for row in bins.collect()):
        while blocks and blocks[-1].rate >= block.rate:
            lower = blocks.pop()
            block = _IsotonicBlock(
                lower.low,
                block.high,
                lower.positives + block.positives,
                lower.examples + block.examples,
            )
        blocks.append(block)
    segments = [
        [lower.high, upper.low, upper.rate - lower.rate]
        for lower, upper in zip(blocks, blocks[1:])
    ]
    return Calibration(blocks[0].rate if blocks else default, segments)


def with_prediction(docs: DataFrame, probability: Column) -> DataFrame:
    """Add `score` (the probability) and `predicted` (1 if the score is at least 0.5, otherwise 0)."""
    return docs.withColumn("score", probability).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
