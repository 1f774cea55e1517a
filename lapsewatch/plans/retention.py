"""Churn and retention over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import retention
from lapsewatch.operators.sketches import estimate_active_users
from lapsewatch.plans import schedule
from lapsewatch.sources.tables import read_table, read_tables


def dormant_users(
    spark: SparkSession, data_dir: str, ref_date: date = schedule.CURRENT_SNAPSHOT
) -> DataFrame:
    """Return all registered users with no review in the year after `ref_date`."""
    return retention.find_dormant_users(
        *read_tables(spark, data_dir, "users", "reviews"), ref_date
    )


def churn_trend_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate at each month end for 90, 180 and 365-day horizons."""
    reviews = read_table(spark, data_dir, "reviews")
    return retention.compute_churn_trend(
        reviews,
        schedule.MONTH_ENDS,
        schedule.CHURN_HORIZONS,
        schedule.LAST_OBSERVED_DAY,
    )


def user_lifecycle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter user transitions between the recent, cooling and lapsed states."""
    opening_date = date(schedule.QUARTER_ENDS[0].year - 1, 12, 31)
    return retention.count_lifecycle_transitions(
        read_table(spark, data_dir, "reviews"), [opening_date, *schedule.QUARTER_ENDS]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each quarterly cohort of first-time reviewers."""
    return retention.compute_cohort_retention(
        read_table(spark, data_dir, "reviews"), schedule.LAST_OBSERVED_DAY
    )


def return_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of time to next review for each traveller type."""
    return retention.estimate_return_survival(
        *read_tables(spark, data_dir, "reviews", "users"), schedule.LAST_OBSERVED_DAY
    )


def hotel_defection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyal, switched and churned guests per hotel and year end, and find the rival gaining the most."""
    return retention.compute_defections(
        read_table(spark, data_dir, "reviews"), schedule.LABELLED_YEAR_ENDS
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hotel over the trailing year at each month end."""
    return estimate_active_users(
        read_table(spark, data_dir, "reviews"), schedule.MONTH_ENDS
    )
