"""Point-in-time features and labels for each user and review date."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.dates import add_days
from lapsewatch.functions.numbers import number
from lapsewatch.operators.features import TRAILING_DAYS
from lapsewatch.operators.timeline import (
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    filter_by_date,
    filter_has_user_id,
)


def _compute_daily_deltas(reviews: DataFrame) -> DataFrame:
    """Compute review totals and the change in the rolling distinct hotel count, per user and day.

    A hotel enters the window after a review unless it is already in it, and expires after
    ``LOOKBACK_DAYS`` unless reviewed again by then. A running sum of these deltas gives the distinct
    count without collecting a set. ``hotel_change`` takes effect on the day after ``day``.
    """
    rating = number("score_overall")
    daily_reviews = (
        filter_by_date(filter_has_user_id(reviews))
        .groupBy("user_id", "hotel_id", F.unix_date("review_date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("n_rated"),
        )
    )
    day = F.col("day")
    has_hotel = F.isnotnull("hotel_id")
    user_hotel_window = Window.partitionBy("user_id", "hotel_id").orderBy("day")
    enters_window, leaves_window = (
        has_hotel
        & F.coalesce(
            F.abs(adjacent_day.over(user_hotel_window) - day) > LOOKBACK_DAYS,
            F.lit(True),
        )
        for adjacent_day in (F.lag("day"), F.lead("day"))
    )
    deltas = daily_reviews.withColumns(
        {"enters": enters_window, "leaves": leaves_window}
    ).selectExpr(
        "user_id",
        f"""stack(2,
            day, n, rating_sum, n_rated, int(enters),
            day + {LOOKBACK_DAYS}, 0L, NULL, 0L, -int(leaves)
        ) AS (day, n, rating_sum, n_rated, hotel_change)""",
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("n", "rating_sum", "n_rated", "hotel_change")
    ]
    return (
        deltas.filter("n > 0 OR hotel_change <> 0")
        .groupBy("user_id", "day")
        .agg(*totals)
    )


def build_point_in_time_features(
    reviews: DataFrame, last_day: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build one row per user and review date (``as_of``), with features from the preceding 365 days.

    ``churn`` covers the following ``horizon`` days, and is null if they are not fully observed by
    ``last_day``. Windows run over daily aggregates, so a user's row count is bounded by the number of days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    preceding_frame = user_window.rowsBetween(Window.unboundedPreceding, -1)
    day = F.col("day")
    zero = F.lit(0)

    def trailing_frame(days: int) -> WindowSpec:
        return user_window.rangeBetween(-days, -1)

    n_hotels = F.coalesce(F.sum("hotel_change").over(preceding_frame), zero)
    review_days = (
        _compute_daily_deltas(reviews).withColumn("n_hotels", n_hotels).filter("n > 0")
    )

    as_of = F.date_from_unix_date("day")
    recency_days = day - F.lag("day").over(user_window)
    has_returned = F.lead("day").over(user_window) - day <= horizon
    lookback_frame = trailing_frame(LOOKBACK_DAYS)
    return review_days.select(
        "user_id",
        as_of.alias("as_of"),
        *[
            F.coalesce(F.sum("n").over(trailing_frame(n)), zero).alias(
                f"n_reviews_{n}d"
            )
            for n in TRAILING_DAYS
        ],
        "n_hotels",
        F.when(recency_days <= LOOKBACK_DAYS, recency_days)
        .cast("double")
        .alias("recency_days"),
        F.try_divide(
            F.sum("rating_sum").over(lookback_frame),
            F.sum("n_rated").over(lookback_frame),
        ).alias("avg_overall"),
        F.when(
            as_of <= add_days(last_day, -horizon), F.when(has_returned, 0).otherwise(1)
        ).alias(LABEL),
    )
