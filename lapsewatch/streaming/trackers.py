"""Streaming jobs that incrementally update features, labels, activity sessions, hotel metrics and scores.

The jobs reuse the batch operators, so each table matches the batch result over all rows received,
regardless of arrival order or micro-batch boundaries.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE, SNAPSHOT_KEY
from lapsewatch.ml.registry import load_latest_model
from lapsewatch.operators import features, retention, text_signals
from lapsewatch.operators.labels import compute_return_dates
from lapsewatch.operators.sentiment import SentimentScorer
from lapsewatch.runtime import run_concurrently, materialize
from lapsewatch.sources.keyed import KeyedTable
from lapsewatch.sources.schemas import FEATURE_BOOK
from lapsewatch.sources.tables import Sources
from lapsewatch.streaming.runner import StreamJob, build_merge_job, build_upsert_job

CHURN_LABELS = {
    "ref_date": "date",
    "user_id": "string",
    "last_review_date": "date",
    "first_return_date": "date",
    LABEL: "int",
}
ACTIVITY_SESSIONS = {
    "user_id": "string",
    "spell_start": "date",
    "spell_end": "date",
    "n_reviews": "bigint",
    "churned": "boolean",
    "won_back_on": "date",
}
CURRENT_SCORES = {
    "user_id": "string",
    "ref_date": "date",
    "model_version": "bigint",
    SCORE: "double",
}


def build_snapshot_job(sources: Sources, ref_date: date, path: str) -> StreamJob:
    """Build a job that updates the ``ref_date`` feature snapshot from streaming reviews and static hotels and users."""
    spark = sources.reviews.sparkSession
    dimension_dfs = (
        features.aggregate_hotel_listings(sources.hotels),
        features.deduplicate_user_profiles(sources.users),
    )
    listings_df, profiles_df = run_concurrently(
        spark, [partial(materialize, df) for df in dimension_dfs]
    )
    activity_df = features.aggregate_user_activity(
        sources.reviews, listings_df, [ref_date]
    )
    table = KeyedTable(spark, path, FEATURE_BOOK, SNAPSHOT_KEY)
    return build_upsert_job(
        activity_df, table, partial(features.with_profiles, profiles=profiles_df)
    )


def build_labels_job(
    reviews: DataFrame, ref_dates: Iterable[date], path: str
) -> StreamJob:
    """Build a job that updates churn labels. A late-arriving review can add a user or reverse a churn label."""
    table = KeyedTable(reviews.sparkSession, path, CHURN_LABELS, SNAPSHOT_KEY)
    return build_upsert_job(compute_return_dates(reviews, ref_dates), table)


def build_activity_sessions_job(
    reviews: DataFrame, last_day: date, path: str
) -> StreamJob:
    """Build a sessionization job. A user's sessions are replaced together, as a late review can merge two of them."""
    table = KeyedTable(reviews.sparkSession, path, ACTIVITY_SESSIONS, ["user_id"])
    build_daily_sessions = partial(retention.one_day_spells, last_day=last_day)
    return build_merge_job(
        reviews,
        table,
        build_daily_sessions,
        partial(retention.join_spells, last_day=last_day),
    )


def build_hotel_sentiment_job(
    reviews: DataFrame, lexicon: DataFrame, path: str
) -> StreamJob:
    """Build a job that aggregates sentiment, cleanliness and critical reviews by hotel and month."""
    add_sentiment = SentimentScorer(lexicon)
    table = KeyedTable(
        reviews.sparkSession,
        path,
        text_signals.HOTEL_MONTHS_SCHEMA,
        text_signals.HOTEL_MONTH_KEY,
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return text_signals.aggregate_hotel_months(
            add_sentiment(text_signals.filter_hotel_reviews(batch_df))
        )

    return build_merge_job(
        reviews, table, aggregate_batch, text_signals.add_hotel_months
    )


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest_score = F.max(F.struct("ref_date", "model_version", SCORE)).alias("newest")
    return scores.groupBy("user_id").agg(latest_score).select("user_id", "newest.*")


def build_scoring_job(
    snapshots: DataFrame, lexicon: DataFrame, registry: DataFrame, path: str
) -> StreamJob:
    """Build a job that scores each guest's latest snapshot, using the latest model as of job creation."""
    model = load_latest_model(registry)
    feature_columns = model.tree.columns
    feature_columns.check(snapshots)
    add_sentiment = (
        SentimentScorer(lexicon)
        if "sentiment" in feature_columns.numeric
        else lambda df: df
    )
    score_columns = {
        "model_version": F.lit(model.version).cast("bigint"),
        SCORE: model.tree.score(),
    }
    table = KeyedTable(snapshots.sparkSession, path, CURRENT_SCORES, ["user_id"])

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return (
            add_sentiment(batch_df).withColumns(score_columns).select(*CURRENT_SCORES)
        )

    return build_merge_job(snapshots, table, score_batch, _get_latest_scores)
