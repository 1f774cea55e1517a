"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.schemas import Schema, enforce_schema, to_ddl

N_REPLAYED_BATCHES = 3


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder`` or its subdirectories."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(
    df: DataFrame, schema: Schema, staging_dir: str, n_batches: int = N_REPLAYED_BATCHES
) -> DataFrame:
    """Replay a stored table as roughly ``n_batches`` micro-batches to backfill a streaming job's table.

    Rows are split by hash into files under ``staging_dir``, unchanged and without a shuffle or event-time ordering.
    """
    spark = df.sparkSession
    df = enforce_schema(df, schema, "replayed table")
    bucketed_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(*schema), F.lit(n_batches))
    )
    bucketed_df.write.parquet(staging_dir, partitionBy="delivery")
    n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_file_stream(spark, staging_dir, schema, math.ceil(n_files / n_batches))
