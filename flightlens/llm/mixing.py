"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a target word count and first contributes as many full epochs as fit into it. To fill the remainder,
every document gets a sampling key: an exponential variate divided by its quality weight. The source's documents are
sorted by key and selected as long as each one brings the cumulative size closer to the target.

The sort and cumulative sum run in two stages, first over narrow key bands and then within the band that reaches the
target, so no task processes a whole source. Keys are hash-based, so results are deterministic across reruns and task
retries. The document text is never included in a sort.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flightlens.llm.tables import document_digest, null_to_empty
from flightlens.llm.words import word_count
from flightlens.workspace import as_table

_BANDS_PER_E_FOLD = 512
_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


@dataclass(frozen=True)
class MixRules:
    """Mix settings: the mix has `budget` times the corpus word count, with at most `max_epochs` epochs per source."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def prose_weight(text: Column | str = "text") -> Column:
    """Return a heuristic quality weight: the squared fraction of characters that are neither uppercase nor symbols."""
    text = null_to_empty(text)
    upper_or_symbol_count = regexp_count(text, lit(r"[A-Z!#-&*+/<=>@\[-`{-~]"))
    return F.pow(1 - upper_or_symbol_count / (length(text) + 1), 2)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = as_table(
        sources.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        indexed.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    start_ranks = accumulate((count for _, _, count in partitions), initial=0)
    offsets = [
        lit(x)
        for (part_id, min_id, _), rank in zip(partitions, start_ranks)
        for x in (part_id, rank - min_id)
    ]
    rank = col("id") + create_map(*offsets).cast("map<bigint, bigint>")[col("part")]
    return indexed.select(
        "source",
        lit([float(weight) for weight in cycle])[rank % len(cycle)].alias("weight"),
    )


def _join_by_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `source` using null-safe equality."""
    right = per_source.withColumnRenamed("source", "own_source")
    return df.join(right, col("source").eqNullSafe(col("own_source")), how).drop(
        "own_source"
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Add a `target` word count to rows of `source` and `source_size`.

    The budget is allocated in proportion to `weights` (`source`, `weight`). Each target is capped at `max_epochs` times
    the source's size, and the excess is redistributed among the others. Sources without a positive weight get 0.
    """
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = as_table(_join_by_source(sizes, weights, "left"))
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * rules.max_epochs
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(weight * scale, cap).alias("target")
            )
        scale = max(
            scale, (rules.budget * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sampling_columns(quality: Column, seed: int) -> list[Column]:
    """Return the columns for a document's `source`, `size` and sampling `key`."""
    uniform = (
        shiftrightunsigned(xxhash64(document_digest(), lit(seed)), 12) + 0.5
    ) / math.pow(2, 52)
    quality = nanvl(quality.cast("double"), lit(0.0))
    weight = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
    return [
        col("source"),
        word_count("text").alias("size"),
        (-log(uniform) / weight).alias("key"),
    ]


def _cumulative_words_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - col(
        "size"
    )


def _sampling_key_band() -> Column:
    return floor(log("key") * _BANDS_PER_E_FOLD)


def _build_sampling_plan(
    keyed_docs: DataFrame, weights: DataFrame, rules: MixRules
) -> DataFrame:
    """Compute each source's target, full `epochs`, and the `last_band` and `last_key` cutoffs of its partial epoch."""
    bands = as_table(
        keyed_docs.groupBy("source", _sampling_key_band().alias("last_band")).agg(
            F.sum("size").alias("size")
        )
    )
    targets = source_targets(
        bands.groupBy("source").agg(F.sum("size").alias("source_size")), weights, rules
    )
    targets = targets.withColumn(
        "epochs", floor(col("target") / greatest("source_size", lit(1)))
    )

    remaining_words = col("target") - col("epochs") * col("source_size") - col("before")
    cutoff_bands = as_table(
        _join_by_source(
            bands.withColumn("before", _cumulative_words_before("last_band")), targets
        )
        .filter((remaining_words > 0) & (remaining_words <= col("size")))
        .select("source", "last_band", remaining_words.alias("rest"))
    )
    cutoff_keys = (
        _join_by_source(keyed_docs, cutoff_bands)
        .filter(_sampling_key_band() == col("last_band"))
        .groupBy("source", "last_band", "rest", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", _cumulative_words_before("key") + col("size") / 2 <= col("rest")
        )
        .groupBy("source", "last_band")
        .agg(F.max(when(col("fits"), col("key"))).alias("last_key"))
    )
    return as_table(_join_by_source(targets, cutoff_keys, "left"))


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    in_partial_epoch = (_sampling_key_band() < col("last_band")) | (
        col("key") <= col("last_key")
    )
    return _join_by_source(keyed_docs, plan).withColumn(
        "copies", col("epochs") + when(in_partial_epoch, 1).otherwise(0)
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, quality: Column, rules: MixRules = MixRules()
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and words `taken`.

    See `source_targets` for `weights`. Documents with higher `quality` are more likely to be sampled for the partial
    epoch; null, NaN or non-positive quality ranks last. Documents are never split, and a source misses its target by
    at most half a document. Null text has size 0, and a null source is treated as its own source. There is one output
    row per input row; rows with the same id, text and quality share a key and are selected or skipped together.
    """
    keyed_docs = as_table(
        docs.select("doc_id", *_sampling_columns(quality, rules.seed))
    )
    planned_docs = _with_copy_counts(
        keyed_docs, _build_sampling_plan(keyed_docs, weights, rules)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned_docs.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, quality: Column, rules: MixRules = MixRules()
) -> DataFrame:
    """Return the rows of `docs`, with all columns, each repeated by the number of `copies` that `plan_mix` assigns."""
    keyed_docs = docs.select(
        *_sampling_columns(quality, rules.seed), struct("*").alias("row")
    )
    planned_docs = _with_copy_counts(
        keyed_docs,
        _build_sampling_plan(as_table(keyed_docs.drop("row")), weights, rules),
    )
    return planned_docs.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")
