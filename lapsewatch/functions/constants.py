"""Convert small Python values to Spark literals, built in the JVM without starting Python workers."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal. The optimiser parses the JSON once, not per row."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model parameters. ``schema`` is a DDL string."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(list(records), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_df(spark, [], schema).filter(F.lit(False))
