"""Batch jobs that take DataFrames as input and write their results under an output path."""
