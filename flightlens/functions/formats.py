"""Column expressions that format values for text output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)


def two_decimals(minutes: Column) -> Column:
    """Format a delay like `-4.00`, preserving nulls. Whole minutes bypass the slower `format_string`."""
    whole_minutes = minutes.try_cast("bigint")
    return when(
        whole_minutes == minutes, concat(whole_minutes.cast("string"), lit(".00"))
    ).when(minutes.isNotNull(), format_string("%.2f", minutes))


def concat_csv_fields(*columns: str) -> Column:
    """Concatenate columns as unquoted CSV fields. Nulls become empty fields to preserve positions."""
    return concat_ws(
        ",", *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )


def route_key(*columns: str) -> Column:
    """Build a display label such as `ORD-LAX`. Codes may contain hyphens, so never use it as a grouping key."""
    return concat_ws("-", *(col(name).cast("string") for name in columns))
