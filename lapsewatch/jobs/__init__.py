"""Batch jobs that take DataFrames as input and write their output under a given path."""
