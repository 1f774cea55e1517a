"""Read input tables from a folder of ``<table>.parquet`` files or directories."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.schemas import INPUT_TABLES, enforce_schema


class Sources(NamedTuple):
    """The three raw tables from which features and labels are built."""

    reviews: DataFrame
    hotels: DataFrame
    users: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_TABLES[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(*read_tables(spark, data_dir, *Sources._fields))


def read_panel_and_lexicon(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the labelled snapshots and sentiment lexicon used as inputs to studies and models."""
    return read_tables(spark, data_dir, "guest_panel", "sentiment_lexicon")
