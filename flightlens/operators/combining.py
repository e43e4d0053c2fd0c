"""Join, upsert and union helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` table of any size with few rows per key.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits the skewed partitions of
    `df` across tasks. Skew handling requires both sides to come directly from a shuffle, which is not the case
    for a lookup just grouped by the join keys. The rebalance hint forces that shuffle.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def replace_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `existing`, replacing all rows with matching `keys`. Null keys never match."""
    return lookup_join(
        existing, updates.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(updates)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `tables` by column name, prepending a `label_col` column with each row's source table name."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)
