"""Detect toxic passages as maximal scoring segments, a technique from biological sequence analysis.

1. Score each token by its log-odds of appearing in toxic versus clean text, under a mixture of Dirichlet priors.
2. Find all maximal scoring segments of a text of any length in one linear scan (Ruzzo and Tompa, 1999).
3. Fit an extreme-value distribution (Karlin and Altschul, 1990) to the top segments of the clean examples. This gives
   each segment an E-value: the expected number of segments scoring at least as high in a clean text of that length.
4. Calibrate the sum statistic of a text's segments to the probability that the text is toxic.

Scoring requires no shuffle. Tokens are hashed into a fixed number of slots, which bounds the lexicon size.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    size,
    transform,
    when,
)

from flightlens.llm.batches import (
    decoded,
    map_texts,
    mark_run_starts,
    slice_by_text_bytes,
    to_utf8_bytes,
)
from flightlens.llm.calibration import Calibration, fit_calibration, with_prediction
from flightlens.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from flightlens.llm.words import WordBatch
from flightlens.workspace import as_table

NUM_HASH_SLOTS = 1 << 24
SIGNIFICANCE = 0.01

# Three priors on the fraction of a token's occurrences that are in toxic texts. Nearly all tokens are neutral and
# shrink towards the corpus-wide fraction with this many pseudo-counts. A few are toxic, and a few are topical and can
# have any fraction. Those two priors are given as (toxic, clean) pseudo-counts and odds relative to neutral tokens.
_NEUTRAL_PRIOR_STRENGTH = 200.0
_TOXIC_PRIOR, _TOXIC_ODDS = (10.0, 0.2), 0.005
_TOPICAL_PRIOR, _TOPICAL_ODDS = (1.0, 2.0), 0.01

# Toxic tokens make up a few percent of a toxic passage, so neutral tokens are correspondingly rarer there.
_NEUTRAL_LOG_ODDS = math.log(1 - 0.03)

# The extreme-value distribution is fitted to segments scoring above this threshold.
_TAIL_THRESHOLD = 1.0

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ALPHANUMERIC_PATTERN = re.compile(r"\W+")
_CONTEXT_BITS = 64

_TOKEN_USAGE_SCHEMA = "slot int, label int, texts bigint, contexts bigint"
_SCAN_SCHEMA = "struct<tokens: bigint, segments: array<struct<start: bigint, end: bigint, log_odds: double>>>"
_SEGMENT_ARROW_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) for all maximal scoring segments, left to right, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry: start, end, prefix sums before and after, and the index of the last entry with a lower starting sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for index, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, predecessor = index, len(segments) - 1
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, next_predecessor = segments[predecessor]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((start, index + 1, low, high, predecessor))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def _tokenise(texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
    """Return the tokens of the texts and their hash slots, ignoring case and punctuation."""
    tokens = WordBatch(texts, _SEPARATORS)
    vocabulary, token_ids = tokens.vocabulary()
    normalised = (
        token if token.isalnum() else _NON_ALPHANUMERIC_PATTERN.sub("", token)
        for token in decoded(vocabulary)
    )
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(token.casefold().encode()) for token in normalised),
        np.int64,
    )
    return tokens, (hashes % NUM_HASH_SLOTS)[token_ids]


def _count_token_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and a bitmap of hashed neighbouring tokens per slot and label."""
    for examples in (
        batch[rows] for batch in batches for rows in slice_by_text_bytes(batch["text"])
    ):
        tokens, slots = _tokenise(examples["text"])
        text_indices = tokens.owners()
        prev_slots = np.roll(slots, 1) * (tokens.positions() > 0)
        next_slots = np.roll(slots, -1) * (tokens.remaining() > 1)
        contexts = 1 << (prev_slots + 3 * next_slots) % _CONTEXT_BITS
        keys = slots << 1 | examples["label"].to_numpy()[text_indices]
        order = np.argsort(keys << 32 | text_indices)
        keys = keys[order]
        text_indices = text_indices[order]
        starts = np.flatnonzero(mark_run_starts(keys))
        yield pa.record_batch(
            {
                "slot": (keys[starts] >> 1).astype(np.int32),
                "label": (keys[starts] & 1).astype(np.int32),
                "texts": np.add.reduceat(
                    mark_run_starts(keys, text_indices), starts, dtype=np.int64
                ),
                "contexts": np.bitwise_or.reduceat(contexts[order], starts),
            }
        )


def _count_independent_usage(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts containing each slot, capped at its number of distinct contexts.

    The cap stops duplicates of one toxic text from making all its words toxic. Distinct contexts are estimated by
    linear counting.
    """
    unset_fraction = 1 - bit_count(bit_or("contexts")) / _CONTEXT_BITS
    capped_count = least(
        F.sum("texts"), F.round(-_CONTEXT_BITS * log(unset_fraction)).cast("bigint")
    )
    label = col("label")
    return (
        examples.mapInArrow(_count_token_usage, _TOKEN_USAGE_SCHEMA)
        .groupBy("slot", "label")
        .agg(capped_count.alias("uses"))
        .groupBy("slot")
        .agg(
            F.sum(label * col("uses")).alias("toxic"),
            F.sum((1 - label) * col("uses")).alias("clean"),
        )
    )


def _log_evidence(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    """Return the log marginal likelihood of the counts under a Dirichlet prior, up to a prior-independent term."""

    def log_rising_factorial(start: float, steps: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[0.0], np.cumsum(np.log(start + np.arange(steps.max(initial=0))))]
        )[steps]

    return (
        log_rising_factorial(prior[0], toxic_counts)
        + log_rising_factorial(prior[1], clean_counts)
        - log_rising_factorial(sum(prior), toxic_counts + clean_counts)
    )


def _token_log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each token's log-odds, averaged over the posterior probability that the token is toxic."""
    neutral_prior = (
        _NEUTRAL_PRIOR_STRENGTH * toxic_share,
        _NEUTRAL_PRIOR_STRENGTH * (1 - toxic_share),
    )
    mixture = [
        (_TOXIC_PRIOR, _TOXIC_ODDS),
        (_TOPICAL_PRIOR, _TOPICAL_ODDS),
        (neutral_prior, 1.0),
    ]
    log_joint = [
        _log_evidence(toxic_counts, clean_counts, prior) + math.log(odds)
        for prior, odds in mixture
    ]
    toxic_posterior = np.exp(log_joint[0] - np.logaddexp.reduce(log_joint))
    toxic_log_odds = np.log(
        (toxic_counts + _TOXIC_PRIOR[0])
        / (clean_counts + 1)
        * (1 - toxic_share)
        / toxic_share
    )
    return toxic_posterior * toxic_log_odds + (1 - toxic_posterior) * _NEUTRAL_LOG_ODDS


@dataclass(frozen=True)
class Lexicon:
    """Token log-odds by hash slot. Tokens not in `slots` are neutral.

    `slots` is sorted and ends with the sentinel `NUM_HASH_SLOTS`. Rows 0 and 1 of `log_odds` are leave-one-out
    estimates for that label, used to score training examples as if they were unseen. Row 2 is for all other texts.
    """

    slots: np.ndarray
    log_odds: np.ndarray

    def scan(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> pa.StructArray:
        """Return each text's token count, its best segment and all tail segments, with ranges in code points."""
        tokens, slots = _tokenise(texts)
        encoded = pa.array(slots).dictionary_encode()
        entries = np.searchsorted(self.slots, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        row = 2 if training_labels is None else training_labels[tokens.owners()]
        scores = np.where(
            self.slots[entries] == slots,
            self.log_odds[row, entries].astype(float),
            _NEUTRAL_LOG_ODDS,
        )

        segments_per_text = []
        for text_index, (text_start, text_end) in enumerate(
            zip(tokens.bounds, tokens.bounds[1:])
        ):
            segments = find_maximal_segments(scores[text_start:text_end])
            min_score = min(
                _TAIL_THRESHOLD, max((score for _, _, score in segments), default=0)
            )
            selected = [
                (text_start + start, text_start + end, score)
                for start, end, score in segments
                if score >= min_score
            ]
            segments_per_text.append(
                [
                    (*tokens.code_point_range(text_index, start, end), score)
                    for start, end, score in selected
                ]
            )
        return pa.StructArray.from_arrays(
            [tokens.counts, pa.array(segments_per_text, pa.list_(_SEGMENT_ARROW_TYPE))],
            ["tokens", "segments"],
        )


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    usage_counts = as_table(_count_independent_usage(examples))
    toxic_total, clean_total = (
        (total or 0) + 1
        for total in usage_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = toxic_total / (toxic_total + clean_total)
    candidates = (
        usage_counts.filter(
            col("toxic") * (1 - toxic_share) > col("clean") * toxic_share
        )
        .toArrow()
        .sort_by("slot")
    )
    slots, toxic_counts, clean_counts = (
        candidates[name].to_numpy() for name in ("slot", "toxic", "clean")
    )
    variants = [
        (toxic_counts, np.maximum(clean_counts - 1, 0)),
        (toxic_counts - 1, clean_counts),
        (toxic_counts, clean_counts),
    ]
    log_odds = np.array(
        [np.append(_token_log_odds(*counts, toxic_share), 0) for counts in variants],
        np.float32,
    )
    return Lexicon(np.append(slots, NUM_HASH_SLOTS), log_odds)


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in clean text.

    `rate` is the number of tail segments per token, and `decay` is its exponential decay per unit of score.
    """

    rate: float
    decay: float

    def surprise(self, log_odds: Column, token_count: Column) -> Column:
        """Return a segment's negative log E-value.

        Below the tail threshold, interpolate towards one segment per token at a score of zero.
        """
        tail_surprise = self.decay * (log_odds - _TAIL_THRESHOLD) - math.log(self.rate)
        per_token = when(log_odds > _TAIL_THRESHOLD, tail_surprise).otherwise(
            -math.log(self.rate) * log_odds / _TAIL_THRESHOLD
        )
        return per_token - log(token_count + 1)

    def evidence(self, scan: Column) -> Column:
        """Sum the negative log E-values of the best segment and all others with an E-value below 1."""
        surprises = transform(
            scan["segments"],
            lambda segment: self.surprise(segment["log_odds"], scan["tokens"]),
        )
        max_surprise = coalesce(
            array_max(surprises), self.surprise(lit(0.0), scan["tokens"])
        )
        return aggregate(
            surprises,
            least(max_surprise, lit(0.0)),
            lambda acc, x: acc + greatest(x, lit(0)),
        )


def _fit_extreme_value_law(clean_scans: DataFrame) -> ExtremeValueLaw:
    """Estimate rate and decay from the tail segments. The prior decay is 1, the value for true log-odds."""
    excess = transform(
        "segments", lambda segment: segment["log_odds"] - _TAIL_THRESHOLD
    )
    tail = F.filter(excess, lambda x: x > 0)
    tail_sum = aggregate(tail, lit(0.0), lambda acc, x: acc + x)
    sums = clean_scans.agg(F.sum("tokens"), F.sum(size(tail)), F.sum(tail_sum))
    token_count, segment_count, total_excess = (total or 0 for total in sums.first())
    return ExtremeValueLaw(
        rate=(segment_count + 1) / (token_count + 2),
        decay=(segment_count + 1) / (total_excess + 1),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by `fit_toxicity`."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_examples` documents with a `toxic` value of 0 or 1 in `labels`.

    Null and conflicting labels are ignored. Without any toxic examples, no text is predicted to be toxic.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples).withColumn(
        "text", to_utf8_bytes("text")
    )
    lexicon = _fit_lexicon(examples)

    def scan_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_text_bytes(batch["text"])
        ):
            yield chunk.select(["label"]).append_column(
                "scan", lexicon.scan(chunk["text"], chunk["label"].to_numpy())
            )

    scans = as_table(
        examples.mapInArrow(scan_leave_one_out, f"label int, scan {_SCAN_SCHEMA}")
    )
    law = _fit_extreme_value_law(scans.filter(col("label") == 0).select("scan.*"))
    calibration = fit_calibration(
        scans.select("label", law.evidence(col("scan")).alias("raw")), default=0.0
    )
    return ToxicityModel(lexicon, law, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` and `passages`, replacing any existing columns with those names.

    `passages` lists every segment with an E-value below `significance`: `start` and `end` (zero-based code points,
    end exclusive), `log_odds` and `e_value`. Only `text` is read, and each row is scored independently. A null or
    empty text has no passages and is scored as a text with no toxic tokens.
    """
    scanned = docs.withColumn(
        "passages", map_texts("text", model.lexicon.scan, _SCAN_SCHEMA)
    )
    scan = col("passages")

    def with_e_value(segment: Column) -> Column:
        return segment.withField(
            "e_value", exp(-model.law.surprise(segment["log_odds"], scan["tokens"]))
        )

    significant = F.filter(
        transform(scan["segments"], with_e_value),
        lambda segment: segment["e_value"] < significance,
    )
    scored = with_prediction(
        scanned, model.calibration.probability(model.law.evidence(scan))
    )
    return scored.withColumn("passages", significant)
