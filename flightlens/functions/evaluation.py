"""Optimizer barriers that prevent expensive recomputation.

Predicate pushdown and column pruning move filters and projections as far down a plan as possible, which can
duplicate work. Neither can move below a generator that produces its input, so a single-row generator is a barrier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, not again for each reference in a downstream filter."""
    return explode(array(expression))


def with_exchange_reuse(aggregated: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, for a query that references them more than once.

    Every reference keeps an identical subplan, so Spark scans and shuffles once and reuses the exchange.
    """
    return aggregated.select(inline(array(struct("*"))))
