"""Churn labels and labelled tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs.book import load_snapshots
from lapsewatch.jobs.labelling import rebuild_follow_up_table
from lapsewatch.operators import labels
from lapsewatch.operators.features import feature_book
from lapsewatch.operators.point_in_time import build_point_in_time_features
from lapsewatch.operators.timeline import HORIZON_DAYS
from lapsewatch.plans import schedule
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_sources, read_table
from lapsewatch.sources.versions import replace_table


def labelled_table_rebuild(
    spark: SparkSession, data_dir: str, cut_off: date = schedule.LAST_OBSERVED_DAY
) -> DataFrame:
    """Load the half-yearly feature book, then add churn labels and the text of each user's next review."""
    sources = read_sources(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    load_snapshots(sources, f"{scratch_dir}/book", schedule.HALF_YEAR_ENDS)
    return rebuild_follow_up_table(
        sources.reviews, f"{scratch_dir}/book", f"{scratch_dir}/labelled", cut_off
    )


def labelled_table_leak_free(
    spark: SparkSession,
    data_dir: str,
    ref_dates: Sequence[date] = schedule.YEAR_ENDS,
    last_day: date = schedule.LAST_OBSERVED_DAY,
) -> DataFrame:
    """Build a training table using only past review text and fully observed label windows."""
    sources = read_sources(spark, data_dir)
    ref_dates = labels.get_observed_dates(ref_dates, last_day)
    labelled = labels.build_leak_free_table(
        feature_book(sources, ref_dates), sources.reviews, ref_dates
    )
    return replace_table(labelled, create_scratch_dir(spark))


def cohort_labels(
    spark: SparkSession,
    data_dir: str,
    ref_date: date = schedule.COHORT_SNAPSHOT,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one end-of-day snapshot with churn labels."""
    return labels.build_labelled_cohort(
        read_sources(spark, data_dir), ref_date, horizon
    )


def label_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot date, next review text and label for each (review, user) in the feature book."""
    sources = read_sources(spark, data_dir)
    ref_dates = [
        day for day in schedule.HALF_YEAR_ENDS if day < schedule.LAST_OBSERVED_DAY
    ]
    return labels.get_latest_labels(
        feature_book(sources, ref_dates), sources.reviews, ref_dates
    )


def label_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users initially labelled as churned, with labels restated for late-arriving reviews."""
    return labels.restate_labels(
        read_table(spark, data_dir, "reviews"), schedule.LABELLED_YEAR_ENDS
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features and a churn label for each user and review date."""
    return build_point_in_time_features(
        read_table(spark, data_dir, "reviews"), schedule.LAST_OBSERVED_DAY
    )
