"""Strict date filtering, snapshot window joins and per-user review dates."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.constants import create_small_df
from lapsewatch.functions.dates import as_date, as_dates, matches_iso_date, add_days

# Lengths in days of the feature window before a snapshot and the label window after it.
LOOKBACK_DAYS = 365
HORIZON_DAYS = 365
MAX_BROADCAST_CALENDAR_ROWS = 2_000_000


class DateWindow(NamedTuple):
    """An inclusive range of day offsets from a snapshot date."""

    first: int
    last: int


def lookback_window(days: int = LOOKBACK_DAYS, end_of_day: bool = False) -> DateWindow:
    """Return the feature window. With ``end_of_day``, it includes the snapshot date."""
    return DateWindow(-days, 0 if end_of_day else -1)


def future(days: int = HORIZON_DAYS, end_of_day: bool = False) -> DateWindow:
    """Return the label window, which starts the day after the matching feature window ends."""
    return DateWindow(1 if end_of_day else 0, days)


def filter_by_date(
    reviews: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return reviews with a valid date in ``[first, last]``, casting a string ``review_date`` to a date.

    yyyy-MM-dd strings sort chronologically, so the bounds are applied before the cast to allow
    predicate pushdown to the Parquet scan.
    """
    review_date = F.col("review_date")
    is_string = dict(reviews.dtypes)["review_date"] == "string"
    if first is not None:
        reviews = reviews.filter(review_date >= as_date(first).isoformat())
    if last is not None:
        reviews = reviews.filter(review_date <= as_date(last).isoformat())
    if is_string:
        reviews = reviews.filter(matches_iso_date(review_date)).withColumn(
            "review_date", review_date.try_cast("date")
        )
    return reviews.filter(review_date.isNotNull())


def filter_has_user_id(reviews: DataFrame) -> DataFrame:
    """Return rows with a non-null ``user_id``."""
    return reviews.filter("user_id IS NOT NULL")


def join_to_snapshots(
    reviews: DataFrame, ref_dates: Iterable[date], window: DateWindow
) -> DataFrame:
    """Join each review to every snapshot whose window contains it, adding ``ref_date``.

    The windows are exploded into a daily calendar table, which turns a range join into an equi-join
    and handles any number of snapshots in one scan.
    """
    ref_dates = as_dates(ref_dates)
    if not ref_dates or window.first > window.last:
        return (
            filter_by_date(reviews)
            .filter(F.lit(False))
            .withColumn("ref_date", F.lit(None).cast("date"))
        )
    reviews = filter_by_date(
        reviews,
        add_days(ref_dates[0], window.first),
        add_days(ref_dates[-1], window.last),
    )
    if len(ref_dates) == 1:
        return reviews.withColumn("ref_date", F.lit(ref_dates[0]))
    snapshots = create_small_df(
        reviews.sparkSession, [{"ref_date": day} for day in ref_dates], "ref_date date"
    )
    days = F.sequence(
        F.date_add("ref_date", window.first), F.date_add("ref_date", window.last)
    )
    calendar = snapshots.withColumn("review_date", F.explode(days))
    can_broadcast = (
        len(ref_dates) * (window.last - window.first + 1) <= MAX_BROADCAST_CALENDAR_ROWS
    )
    return reviews.join(
        calendar.hint("broadcast" if can_broadcast else "merge"), "review_date"
    )


def join_to_feature_and_label_windows(
    reviews: DataFrame,
    ref_dates: Iterable[date],
    lookback: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Join user reviews to each snapshot's feature and label windows; ``is_return`` flags label-window rows."""
    snapshot_reviews = join_to_snapshots(
        filter_has_user_id(reviews), ref_dates, DateWindow(-lookback, horizon)
    )
    return snapshot_reviews.withColumn("is_return", F.expr("review_date >= ref_date"))


def get_review_days(
    reviews: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return each user's distinct review dates, with the following review date (or null) as ``next_date``.

    Deduplicating first limits skew, as even a high-volume user has at most one row per day.
    """
    review_days = (
        filter_by_date(filter_has_user_id(reviews), first, last)
        .select("user_id", "review_date")
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("review_date")
    return review_days.withColumn("next_date", F.lead("review_date").over(user_window))
