"""Streaming queries that replay a stored table in micro-batches and return the output once all are processed."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import (
    CATEGORICAL_INPUTS,
    RATINGS,
    SNAPSHOT_KEY,
    STORED_NUMERIC_INPUTS,
)
from lapsewatch.plans import schedule
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.schemas import INPUT_TABLES, REVIEWS
from lapsewatch.sources.tables import Sources, read_table, read_tables
from lapsewatch.streaming import trackers
from lapsewatch.streaming.feeds import replay_as_stream
from lapsewatch.streaming.ingest import review_ingest


def _replay_table(
    spark: SparkSession, data_dir: str, *columns: str, table: str = "reviews"
) -> DataFrame:
    """Replay ``table`` as a stream, with only the columns that the job reads."""
    schema = {name: INPUT_TABLES[table][name] for name in columns}
    return replay_as_stream(
        read_table(spark, data_dir, table),
        schema,
        f"{create_scratch_dir(spark)}/{table}",
    )


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews into a typed table, dropping duplicate deliveries and rows with unparseable dates."""
    return review_ingest(
        _replay_table(spark, data_dir, *REVIEWS), create_scratch_dir(spark)
    ).catch_up()


def stream_feature_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the next feature book snapshot incrementally as reviews arrive."""
    reviews = _replay_table(
        spark, data_dir, "review_id", "review_date", "user_id", "hotel_id", *RATINGS
    )
    sources = Sources(reviews, *read_tables(spark, data_dir, "hotels", "users"))
    return trackers.build_snapshot_job(
        sources, schedule.LAST_OBSERVED_DAY, create_scratch_dir(spark)
    ).catch_up()


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly churn labels and correct them as late reviews arrive."""
    reviews = _replay_table(spark, data_dir, "review_date", "user_id")
    return trackers.build_labels_job(
        reviews, schedule.LABELLED_YEAR_ENDS, create_scratch_dir(spark)
    ).catch_up()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's reviews with a one-year inactivity gap."""
    reviews = _replay_table(spark, data_dir, "review_id", "review_date", "user_id")
    return trackers.build_activity_sessions_job(
        reviews, schedule.LAST_OBSERVED_DAY, create_scratch_dir(spark)
    ).catch_up()


def stream_hotel_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment, cleanliness and critical review counts by hotel and month as reviews arrive."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    reviews = _replay_table(
        spark,
        data_dir,
        "review_date",
        "hotel_id",
        "score_overall",
        "score_cleanliness",
        "review_text",
    )
    monthly_stats = trackers.build_hotel_sentiment_job(
        reviews, lexicon, create_scratch_dir(spark)
    ).catch_up()
    return monthly_stats.drop("sentiment_sum", "cleanliness_sum", "n_cleanliness")


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each guest's current churn score as snapshot rows arrive."""
    lexicon, registry = read_tables(
        spark, data_dir, "sentiment_lexicon", "model_registry"
    )
    columns = (
        *SNAPSHOT_KEY,
        "review_text",
        *STORED_NUMERIC_INPUTS,
        *CATEGORICAL_INPUTS,
    )
    snapshots = _replay_table(spark, data_dir, *columns, table="guest_panel")
    return trackers.build_scoring_job(
        snapshots, lexicon, registry, create_scratch_dir(spark)
    ).catch_up()
