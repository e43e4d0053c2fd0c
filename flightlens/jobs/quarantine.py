"""Quarantine handling for input that fails validation in the loading jobs."""

from pyspark.sql import DataFrame

from flightlens.sources.sinks import write_table


class RejectedInput(ValueError):
    """Raised when input fails validation in strict mode."""


def quarantine(rejections: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write `rejections` to the `quarantine` table and return it. With `strict`, raise if it is not empty."""
    path = f"{output}/quarantine"
    quarantined = write_table(rejections, path)
    if strict and (sample_row := quarantined.drop("line_text").first()):
        details = ", ".join(
            f"{name}={value}"
            for name, value in sample_row.asDict().items()
            if value is not None
        )
        raise RejectedInput(
            f"{quarantined.count()} rejected, see {path}; one of them: {details}"
        )
    return quarantined
