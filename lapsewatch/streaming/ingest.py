"""Ingest streaming reviews into a typed, deduplicated table."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import RATINGS
from lapsewatch.functions.constants import create_empty_df
from lapsewatch.functions.dates import parse_date
from lapsewatch.functions.hashing import DIGEST_COLUMNS, digest
from lapsewatch.functions.numbers import numbers
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.timeline import filter_by_date
from lapsewatch.runtime import run_concurrently, materialize
from lapsewatch.sources import files
from lapsewatch.sources.schemas import TYPED_REVIEWS, to_ddl
from lapsewatch.sources.versions import append_batch
from lapsewatch.streaming.runner import StreamJob

_STORED_COLUMNS = to_ddl(
    {**TYPED_REVIEWS, **dict.fromkeys(DIGEST_COLUMNS, "bigint"), "review_year": "int"}
)


def _read_stored_reviews(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        return create_empty_df(spark, _STORED_COLUMNS)
    return spark.read.schema(_STORED_COLUMNS).parquet(path)


def _filter_new_reviews(reviews: DataFrame, path: str) -> DataFrame:
    """Return the reviews not yet in the target table. The input must already be deduplicated.

    A review can be resent years later, so deduplication uses the table rather than a state store that
    would grow without bound. Only digests from the batch's year partitions are read, and they are semi-joined
    with the batch first, so a small batch is broadcast and the table is never shuffled.
    """
    observation = Observation()
    incoming_df = materialize(
        reviews.observe(observation, F.collect_set("review_year").alias("years"))
    )
    years = observation.get["years"]
    existing_df = (
        _read_stored_reviews(reviews.sparkSession, path)
        .filter(F.col("review_year").isin(years))
        .select(*DIGEST_COLUMNS)
    )
    duplicates_df = existing_df.join(
        incoming_df.select(*DIGEST_COLUMNS), list(DIGEST_COLUMNS), "left_semi"
    )
    return lookup_join(incoming_df, duplicates_df, DIGEST_COLUMNS, "left_anti").select(
        *incoming_df.columns
    )


def append_new_reviews(batch: DataFrame, path: str) -> None:
    """Append new reviews that have a valid date. Replaying all or part of a batch adds no duplicates."""
    deduped_df = (
        filter_by_date(batch)
        .withColumns(numbers(RATINGS))
        .select(*TYPED_REVIEWS)
        .distinct()
    )
    hashed_df = deduped_df.select(
        "*", *digest(*TYPED_REVIEWS), F.year("review_date").alias("review_year")
    )
    new_df = (
        _filter_new_reviews(hashed_df, path)
        if files.exists(batch.sparkSession, path)
        else hashed_df
    )
    new_df.write.parquet(path, mode="append", partitionBy="review_year")


def review_ingest(reviews: DataFrame, path: str) -> StreamJob:
    """Build a job that loads ``<path>/reviews``. Rows without a valid date go unchanged to ``<path>/quarantine``."""
    spark = reviews.sparkSession
    table_path = f"{path}/reviews"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(parse_date(F.col("review_date")).isNull())
        write_quarantine = partial(
            append_batch, invalid_df, f"{path}/quarantine", str(batch_id)
        )
        run_concurrently(
            batch_df.sparkSession,
            [partial(append_new_reviews, batch_df, table_path), write_quarantine],
        )

    return StreamJob(
        reviews,
        path,
        write_batch,
        lambda: _read_stored_reviews(spark, table_path).select(*TYPED_REVIEWS),
    )
