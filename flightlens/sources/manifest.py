"""Build and apply the manifest of reporting months to ingest."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    explode,
    expr,
    lit,
    month,
    regexp_extract,
    sequence,
)

from flightlens.schema import FILE_MONTH

# Date range of the on-time dataset, and the months whose files are known to be missing or corrupt.
FIRST_MONTH = "1988-01"
LAST_MONTH = "2008-12"
UNAVAILABLE_MONTHS = (
    "1993-09",
    "1994-03",
    "2002-05",
    "2002-06",
    "2002-07",
    "2002-08",
    "2002-09",
    "2002-10",
    "2002-11",
    "2002-12",
    "2008-11",
    "2008-12",
)

_FILE_MONTH_PATTERN = r"_([0-9]{4})_([0-9]{1,2})\.[^/]*\z"


def parse_file_month(file_name: Column) -> list[Column]:
    """Parse `file_year` and `file_month` from `<name>_<year>_<month>.<extension>`. Other file names yield nulls."""
    return [
        regexp_extract(file_name, _FILE_MONTH_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(FILE_MONTH, start=1)
    ]


def lacks_month() -> Column:
    """Return a predicate for a missing or invalid reporting month, such as from a malformed file name."""
    return ~(
        col("file_year").isNotNull() & col("file_month").between(1, 12)
    ).eqNullSafe(True)


def build_manifest(
    spark: SparkSession,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    exclude: Iterable[str] = UNAVAILABLE_MONTHS,
) -> DataFrame:
    """Build `file_year` and `file_month` rows for an inclusive month range, omitting `exclude`. Months are `yyyy-MM`."""
    months = sequence(
        lit(first_month).cast("date"),
        lit(last_month).cast("date"),
        expr("INTERVAL 1 MONTH"),
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(months).alias("month"))
        .filter(~date_format("month", "yyyy-MM").isin(*exclude))
        .select(F.year("month").alias("file_year"), month("month").alias("file_month"))
    )


def is_in_manifest(manifest: DataFrame) -> Column:
    """Return a predicate on `file_year` and `file_month` that matches the months in the manifest.

    A manifest has at most twelve months per year, so it is small enough to inline as a literal filter.
    Unlike a join, the filter is pushed down to the scan, so archives for other months are never opened.
    """
    months_by_year = (
        manifest.dropna().groupBy("file_year").agg(collect_set("file_month")).collect()
    )
    conditions = [
        expr(
            f"file_year = {year} AND file_month IN ({', '.join(map(str, sorted(months)))})"
        )
        for year, months in sorted(months_by_year)
    ]
    return reduce(operator.or_, conditions, lit(False))


def select_months(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter archives or raw lines to the reporting months in the manifest."""
    return df.filter(is_in_manifest(manifest))
