"""Queries for per-user features and the stored feature book."""

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import SNAPSHOT_KEY
from lapsewatch.functions.dates import add_days, utc_midnight
from lapsewatch.jobs import book
from lapsewatch.jobs.dated_sql import run_query_file
from lapsewatch.operators import features
from lapsewatch.plans import schedule
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_sources, read_table, read_tables


def recency_features(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.LIFETIME_SNAPSHOT
) -> DataFrame:
    """Compute the days since each user's last review."""
    return features.compute_recency(read_table(spark, data_dir, "reviews"), ref_date)


def frequency_features(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.LIFETIME_SNAPSHOT
) -> DataFrame:
    """Return each user's profile with lifetime and trailing review counts."""
    return features.compute_frequency(
        *read_tables(spark, data_dir, "reviews", "users"), ref_date
    )


def satisfaction_features(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.LIFETIME_SNAPSHOT
) -> DataFrame:
    """Return each user's lifetime mean ratings, diversity, tenure and first hotel."""
    return features.compute_satisfaction(
        *read_tables(spark, data_dir, "reviews", "hotels"), ref_date
    )


def feature_book_snapshot(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.CURRENT_SNAPSHOT
) -> DataFrame:
    """Compute features over the year before `ref_date` and load them into the feature book."""
    return book.load_snapshot(
        read_sources(spark, data_dir), f"{create_scratch_dir(spark)}/book", ref_date
    )


def feature_book_inclusive(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.CURRENT_SNAPSHOT
) -> DataFrame:
    """Build an end-of-day snapshot that includes reviews dated `ref_date`."""
    return features.build_end_of_day_snapshot(read_sources(spark, data_dir), ref_date)


def feature_book_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature book for every quarter end in a single load."""
    return book.load_snapshots(
        read_sources(spark, data_dir),
        f"{create_scratch_dir(spark)}/book",
        schedule.QUARTER_ENDS,
    )


def late_review_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two snapshots from reviews ingested by year end, then reload the later one with late-arriving reviews."""
    sources = read_sources(spark, data_dir)
    path = f"{create_scratch_dir(spark)}/book"
    year_end = schedule.CURRENT_SNAPSHOT
    on_time_reviews = sources.reviews.filter(
        F.col("loaded_at") < utc_midnight(add_days(year_end, 1))
    )
    book.load_snapshots(
        sources._replace(reviews=on_time_reviews),
        path,
        [date(year_end.year, 6, 30), year_end],
    )
    reloaded = book.reload_snapshot(sources, path, year_end)
    return reloaded.select(
        *SNAPSHOT_KEY,
        "recency_days",
        "n_reviews",
        "n_hotels",
        "avg_overall",
        "n_reviews_before",
    )


def snapshot_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a yearly feature book after deleting snapshots for one loaded date and one never loaded."""
    path = f"{create_scratch_dir(spark)}/book"
    book.load_snapshots(
        read_sources(spark, data_dir), path, schedule.LABELLED_YEAR_ENDS
    )
    for ref_date in (date(2022, 12, 31), date(2019, 12, 31)):
        book.delete_snapshot(spark, path, ref_date)
    return book.summarise_snapshots(spark, path)


def dated_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly hotel activity SQL file for two reference dates and write the results to one table."""
    tables = {"reviews": read_table(spark, data_dir, "reviews")}
    ref_dates = [schedule.LIFETIME_SNAPSHOT, schedule.CURRENT_SNAPSHOT]
    with resources.as_file(
        resources.files(__package__) / "hotel_activity.sql"
    ) as query_file:
        return run_query_file(query_file, tables, ref_dates, create_scratch_dir(spark))
