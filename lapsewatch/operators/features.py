"""Per-user recency, frequency, satisfaction and diversity features.

Reviews are aggregated before the join to the users table, so a skewed user id is partially aggregated
map-side and never sends all its rows to one task. For multiple snapshots, the reviews of non-skewed users
are shuffled first instead, because they are much smaller than their partial aggregates for every snapshot.
"""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import (
    MEAN_RATINGS,
    HOTEL_COLUMNS,
    PROFILE_COLUMNS,
    RATINGS,
    SNAPSHOT_KEY,
)
from lapsewatch.functions.dates import as_date, as_dates, days_between, add_days
from lapsewatch.functions.numbers import number
from lapsewatch.operators.joins import detect_skewed_keys, dimension_join
from lapsewatch.operators.timeline import (
    LOOKBACK_DAYS,
    join_to_snapshots,
    filter_by_date,
    filter_has_user_id,
    lookback_window,
)
from lapsewatch.sources.schemas import FEATURE_BOOK
from lapsewatch.sources.tables import Sources

# Trailing window lengths for the recent review counts.
TRAILING_DAYS = (90, 180, 365)
# A task can sort this many review-snapshot pairs without spilling. A few thousand justify a separate task.
_PAIRS_PER_TASK = 500_000
_SMALL_PAIR_COUNT = 10_000


def deduplicate_user_profiles(users: DataFrame) -> DataFrame:
    """Return one row per user id, with the profile that sorts last and the source row count as ``listings``."""
    profile = F.max(F.struct(*PROFILE_COLUMNS)).alias("profile")
    grouped = (
        filter_has_user_id(users)
        .groupBy("user_id")
        .agg(profile, F.count("*").alias("listings"))
    )
    return grouped.select("user_id", "profile.*", "listings")


def aggregate_hotel_listings(hotels: DataFrame) -> DataFrame:
    """Aggregate hotel listings to one row per hotel id.

    A review counts once per listing of its hotel. Using the listing count as a weight gives the same
    features as joining every review to every listing, without the join fan-out.
    """
    stars = number("star_rating")
    value = number("value_for_money_base")
    return hotels.groupBy("hotel_id").agg(
        F.count("*").alias("listings"),
        F.min(F.struct(*HOTEL_COLUMNS)).alias("least_place"),
        F.max(F.struct(*HOTEL_COLUMNS)).alias("greatest_place"),
        F.collect_set("city").alias("cities"),
        F.sum(stars).alias("stars_sum"),
        F.count(stars).alias("stars_count"),
        F.sum(value).alias("value_sum"),
        F.count(value).alias("value_count"),
    )


def _recency(ref_date: Column) -> Column:
    return days_between(ref_date, F.max("review_date")).alias("recency_days")


def _tenure(ref_date: Column) -> Column:
    return days_between(ref_date, F.min("review_date")).alias("tenure_days")


def _review_counts(ref_date: Column, weight: Column) -> list[Column]:
    age_days = F.datediff(ref_date, "review_date")
    conditions = {"n_reviews": F.isnotnull("review_id")}
    conditions |= {f"n_reviews_{days}d": age_days <= days for days in TRAILING_DAYS}
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def _satisfaction_and_diversity() -> list[Column]:
    """Return aggregate expressions for reviews joined to ``aggregate_hotel_listings``.

    The hotel and city sets cover known hotels only, so their size is bounded by the hotel catalogue.
    Using sets keeps both exact distinct counts in the same shuffle as the other aggregates.
    """
    weight = F.col("listings")
    weighted_means = [
        (F.sum(rating * weight) / F.sum(F.when(rating.isNotNull(), weight))).alias(name)
        for rating, name in zip(map(number, RATINGS), MEAN_RATINGS)
    ]
    return [
        *weighted_means,
        F.size(F.collect_set("hotel_id")).cast("bigint").alias("n_hotels"),
        F.size(F.array_distinct(F.flatten(F.collect_set("cities"))))
        .cast("bigint")
        .alias("n_cities"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_count")).alias("avg_stars"),
        F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias(
            "avg_value_for_money"
        ),
    ]


def compute_recency(reviews: DataFrame, ref_date: date) -> DataFrame:
    """Compute the days from each user's last review to ``ref_date``, with no lookback limit."""
    history = filter_by_date(reviews, last=ref_date)
    return history.groupBy("user_id").agg(_recency(F.lit(as_date(ref_date))))


def compute_frequency(
    reviews: DataFrame, users: DataFrame, ref_date: date
) -> DataFrame:
    """Return each user's profile with lifetime and trailing review counts up to ``ref_date``.

    A review counts once per matching row in ``users``. Reviewers missing from ``users`` are kept,
    with a null id and profile.
    """
    history = filter_by_date(reviews, last=ref_date).withColumnRenamed(
        "user_id", "author_id"
    )
    counts = history.groupBy("author_id").agg(
        *_review_counts(F.lit(as_date(ref_date)), F.lit(1))
    )
    joined = counts.join(
        deduplicate_user_profiles(users), F.expr("author_id = user_id"), "left"
    )
    weight = F.coalesce("listings", F.lit(1))
    weighted_counts = [
        (F.col(name) * weight).alias(name) for name in counts.columns[1:]
    ]
    return joined.select("user_id", *PROFILE_COLUMNS, *weighted_counts)


def compute_satisfaction(
    reviews: DataFrame, hotels: DataFrame, ref_date: date
) -> DataFrame:
    """Compute each user's first hotel, lifetime mean ratings, diversity and tenure, over known hotels only."""
    hotel_reviews = dimension_join(
        filter_by_date(reviews, last=ref_date),
        aggregate_hotel_listings(hotels),
        ["hotel_id"],
    )
    grouped = hotel_reviews.groupBy("user_id").agg(
        F.min(F.struct("review_date", "review_id", "least_place")).alias("earliest"),
        *_satisfaction_and_diversity(),
        _tenure(F.lit(as_date(ref_date))),
    )
    return grouped.select("user_id", "earliest.least_place.*", *grouped.columns[2:])


def aggregate_user_activity(
    reviews: DataFrame,
    listings: DataFrame,
    ref_dates: Iterable[date],
    lookback: int = LOOKBACK_DAYS,
    end_of_day: bool = False,
) -> DataFrame:
    """Compute the feature book without the profile columns. ``reviews`` may be batch or streaming."""
    in_window = join_to_snapshots(
        filter_has_user_id(reviews), ref_dates, lookback_window(lookback, end_of_day)
    )
    hotel_reviews = dimension_join(in_window, listings, ["hotel_id"])
    ref_date = F.col("ref_date")
    grouped = hotel_reviews.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.struct("review_date", "review_id", "greatest_place")).alias("latest"),
        _recency(ref_date),
        *_review_counts(ref_date, F.col("listings")),
        *_satisfaction_and_diversity(),
        _tenure(ref_date),
    )
    latest_columns = (
        "latest.review_date",
        "latest.review_id",
        "latest.greatest_place.*",
    )
    return grouped.select("*", *latest_columns).drop("latest")


def with_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profiles to ``aggregate_user_activity`` rows to form the feature book, dropping unregistered users."""
    return activity.join(profiles, "user_id").select(*FEATURE_BOOK)


def feature_book(
    sources: Sources,
    ref_dates: Iterable[date],
    lookback: int = LOOKBACK_DAYS,
    end_of_day: bool = False,
) -> DataFrame:
    """Build one feature row per snapshot date and registered user who reviewed a known hotel in its window.

    The window covers the ``lookback`` days before the date, plus the date itself if ``end_of_day`` is set. Each
    row carries the user's latest review, with ties broken by the highest review id, then hotel.

    With multiple dates, user ids are counted eagerly to detect skew, and skewed users are processed in a separate scan.
    """
    ref_dates = as_dates(ref_dates)
    listings = aggregate_hotel_listings(sources.hotels)
    profiles = deduplicate_user_profiles(sources.users)

    def build_features(reviews: DataFrame, users: DataFrame) -> DataFrame:
        return with_profiles(
            aggregate_user_activity(reviews, listings, ref_dates, lookback, end_of_day),
            users,
        )

    if len(ref_dates) < 2 or sources.reviews.isStreaming:
        return build_features(sources.reviews, profiles)
    window = lookback_window(lookback, end_of_day)
    reviews = filter_by_date(
        filter_has_user_id(sources.reviews),
        add_days(ref_dates[0], window.first),
        add_days(ref_dates[-1], window.last),
    )
    is_skewed, n_unskewed = detect_skewed_keys(reviews, "user_id")
    max_overlap = max(
        sum(0 <= (other_day - day).days <= lookback for other_day in ref_dates)
        for day in ref_dates
    )
    n_pairs = n_unskewed * max_overlap
    n_cores = reviews.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_pairs / _PAIRS_PER_TASK),
        min(n_cores, n_pairs // _SMALL_PAIR_COUNT + 1),
    )
    unskewed_reviews = reviews if is_skewed is None else reviews.filter(~is_skewed)
    # Co-partition reviews and profiles so the aggregation and join need no further shuffle.
    features = build_features(
        *(
            df.repartition(n_partitions, "user_id")
            for df in (unskewed_reviews, profiles)
        )
    )
    return (
        features
        if is_skewed is None
        else features.union(build_features(reviews.filter(is_skewed), profiles))
    )


def build_end_of_day_snapshot(
    sources: Sources, ref_date: date, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the snapshot as of the end of ``ref_date``, without the review id."""
    return feature_book(sources, [ref_date], lookback, end_of_day=True).drop(
        "review_id"
    )
