"""Deterministic, size-limited sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

MAX_EXAMPLES = 200_000


def bounded_sample(
    df: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most `limit` of the `row_count` rows, keeping all of them if they fit.

    Rows are selected by a hash of their values, so the result does not depend on partitioning or row order.
    """
    bucket = pmod(xxhash64(*df.columns), lit(row_count or df.count() or 1))
    return df.filter(bucket < limit).orderBy(bucket, *df.columns).limit(limit)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a decimal string, modulo `num_folds`, is `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `label` and `text` for at most `max_examples` document ids labelled 0 or 1 in `label_col` of `labels`.

    Null ids, null labels and ids with conflicting labels are skipped. The limit keeps the labels small enough to
    broadcast, which avoids shuffling the text.
    """
    consistent_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(col("label") == col("highest"))
    )
    sample = bounded_sample(consistent_labels.select("doc_id", "label"), max_examples)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("label", "text")
    )
