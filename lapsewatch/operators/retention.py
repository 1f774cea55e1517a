"""User retention, churn and reactivation metrics over time."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.constants import nested_literal
from lapsewatch.functions.dates import as_date, as_dates, add_days
from lapsewatch.functions.numbers import percent
from lapsewatch.operators.timeline import (
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    join_to_feature_and_label_windows,
    join_to_snapshots,
    filter_by_date,
    filter_has_user_id,
    lookback_window,
    get_review_days,
)

RECENT_DAYS = 90


def find_dormant_users(
    users: DataFrame, reviews: DataFrame, ref_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return registered users with no review in the ``horizon`` days after ``ref_date``.

    ``status`` distinguishes users active in the previous year from long-inactive and never-active users.
    """
    is_past = F.col("review_date") <= as_date(ref_date)
    activity = (
        filter_by_date(filter_has_user_id(reviews), last=add_days(ref_date, horizon))
        .groupBy("user_id")
        .agg(
            F.max(F.when(is_past, F.col("review_date"))).alias("last_review_date"),
            F.count_if(is_past).alias("n_past_reviews"),
            F.bool_or(~is_past).alias("returned"),
        )
    )
    status = (
        F.when(F.isnull("last_review_date"), "never_active")
        .when(
            F.col("last_review_date") >= add_days(ref_date, -LOOKBACK_DAYS), "churned"
        )
        .otherwise("long_gone")
    )
    registered_users = filter_has_user_id(users).select("user_id").distinct()
    return (
        registered_users.join(activity, "user_id", "left")
        .filter("returned IS NOT TRUE")
        .fillna({"n_past_reviews": 0})
        .select("user_id", "last_review_date", "n_past_reviews", status.alias("status"))
    )


def compute_churn_trend(
    reviews: DataFrame,
    ref_dates: Iterable[date],
    horizons: Sequence[int],
    last_day: date,
) -> DataFrame:
    """Count active and churned users per snapshot date and horizon, for windows that ended by ``last_day``.

    Only each user's last review date before a snapshot is kept, since the following review date
    determines churn for every horizon.
    """
    ref_dates = as_dates(ref_dates)
    review_days = get_review_days(
        reviews, add_days(min(ref_dates, default=last_day), -LOOKBACK_DAYS), last_day
    )
    active_users = join_to_snapshots(review_days, ref_dates, lookback_window()).filter(
        "next_date IS NULL OR next_date >= ref_date"
    )
    horizon_end = F.date_add("ref_date", F.col("horizon_days"))
    return (
        active_users.withColumn("horizon_days", F.explode(F.lit(sorted(set(horizons)))))
        .filter(horizon_end <= as_date(last_day))
        .groupBy("ref_date", "horizon_days")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(
                F.isnull("next_date") | (F.col("next_date") > horizon_end)
            ).alias("n_churned"),
        )
        .withColumn("churn_pct", percent("n_churned", "n_active"))
    )


def _lifecycle_state(ref_date: Column, last_review_date: Column) -> Column:
    days_inactive = F.datediff(ref_date, last_review_date)
    return (
        F.when(days_inactive <= RECENT_DAYS, "recent")
        .when(days_inactive <= HORIZON_DAYS, "cooling")
        .when(days_inactive > HORIZON_DAYS, "lapsed")
        .otherwise("unseen")
    )


def count_lifecycle_transitions(
    reviews: DataFrame, ref_dates: Iterable[date]
) -> DataFrame:
    """Count user state transitions (unseen, recent, cooling, lapsed) between consecutive snapshot dates.

    The first date only supplies the initial states.
    """
    ref_dates = as_dates(ref_dates)
    if len(ref_dates) < 2:
        raise ValueError("flows between states need at least two dates")
    last_review_exprs = [
        F.expr(f"max(IF(review_date < DATE '{day}', review_date, NULL))")
        for day in ref_dates
    ]
    user_histories = (
        filter_by_date(filter_has_user_id(reviews), last=add_days(ref_dates[-1], -1))
        .groupBy("user_id")
        .agg(F.array(*last_review_exprs).alias("last_reviews"))
    )
    transitions = user_histories.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(ref_dates) - 1)))
    )
    dates = nested_literal(ref_dates, "array<date>")
    last_reviews = F.col("last_reviews")
    step = F.col("step")
    return (
        transitions.filter(last_reviews[step].isNotNull())
        .groupBy(
            dates[step].alias("ref_date"),
            _lifecycle_state(dates[step - 1], last_reviews[step - 1]).alias(
                "from_state"
            ),
            _lifecycle_state(dates[step], last_reviews[step]).alias("to_state"),
        )
        .agg(F.count("*").alias("n_users"))
    )


def compute_cohort_retention(
    reviews: DataFrame, last_day: date, period_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute retention per period since each user's first review, with cohorts by quarter of first review."""
    first_review_date = F.min("review_date").over(Window.partitionBy("user_id"))
    user_periods = get_review_days(reviews, last=last_day).select(
        "user_id",
        F.trunc(first_review_date, "quarter").alias("cohort_start"),
        F.floor(F.datediff("review_date", first_review_date) / period_days)
        .cast("int")
        .alias("period_no"),
    )
    return (
        user_periods.distinct()
        .groupBy("cohort_start", "period_no")
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_start"))
        )
        .withColumn("retention_pct", percent("n_users", "cohort_size"))
    )


def estimate_return_survival(
    reviews: DataFrame,
    users: DataFrame,
    last_day: date,
    segment: str = "traveller_type",
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days until the next review, per segment.

    The interval after a user's last review is right-censored: it is at risk until ``last_day`` and
    never counts as a return.
    """
    user_segments = (
        users.filter(F.isnotnull(segment))
        .groupBy("user_id")
        .agg(F.max(segment).alias(segment))
    )
    wait_days = F.datediff(
        F.coalesce("next_date", F.lit(as_date(last_day))), "review_date"
    )
    duration_counts = (
        get_review_days(reviews, last=last_day)
        .join(user_segments, "user_id")
        .groupBy(segment, wait_days.alias("wait_days"))
        .agg(F.count("*").alias("n_waits"), F.count("next_date").alias("n_returned"))
    )
    segment_window = Window.partitionBy(segment)
    conditional_survival = F.expr("1 - n_returned / n_at_risk")
    return (
        duration_counts.withColumn(
            "n_at_risk",
            F.sum("n_waits").over(segment_window.orderBy(F.desc("wait_days"))),
        )
        .filter("n_returned > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(segment_window.orderBy("wait_days")),
        )
        .select(segment, "wait_days", "n_at_risk", "n_returned", "survival")
    )


def one_day_spells(reviews: DataFrame, last_day: date) -> DataFrame:
    """Build a one-day activity interval (spell) per user and review date, as input to ``join_spells``."""
    daily_counts = (
        filter_by_date(filter_has_user_id(reviews), last=last_day)
        .groupBy("user_id", "review_date")
        .count()
    )
    return daily_counts.selectExpr(
        "user_id", "review_date spell_start", "review_date spell_end", "count n_reviews"
    )


def join_spells(
    spells: DataFrame, last_day: date, gap_days: int = HORIZON_DAYS
) -> DataFrame:
    """Sessionize each user's activity by merging spells that overlap or are at most ``gap_days`` apart.

    A spell is marked ``churned`` if it ended at least ``gap_days`` before ``last_day``.
    ``won_back_on`` is the start date of the user's next spell.
    """
    user_window = Window.partitionBy("user_id").orderBy("spell_start", "spell_end")
    max_prior_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("opens", F.datediff("spell_start", max_prior_end) > gap_days)
        .withColumn("spell_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_reviews").alias("n_reviews"),
        )
        .withColumn("churned", F.col("spell_end") <= add_days(last_day, -gap_days))
        .withColumn("won_back_on", F.lead("spell_start").over(user_window))
        .drop("spell_no")
    )


def compute_defections(reviews: DataFrame, ref_dates: Iterable[date]) -> DataFrame:
    """Count the past year's guests who returned, switched hotels or churned, per snapshot and hotel.

    The rival is the hotel reviewed by the most switching guests, with ties broken by lowest ID. Each user is
    first aggregated to two sets of hotels, so even a high-volume account has only one row per snapshot.
    """
    hotel_id = F.col("hotel_id")
    is_return = F.col("is_return")
    user_hotels = (
        join_to_feature_and_label_windows(reviews, ref_dates)
        .groupBy("ref_date", "user_id")
        .agg(
            F.collect_set(F.when(~is_return, hotel_id)).alias("before"),
            F.collect_set(F.when(is_return, hotel_id)).alias("after"),
            F.bool_or(is_return).alias("returned"),
        )
    )
    guests = user_hotels.select(
        "ref_date", "after", "returned", F.explode("before").alias("hotel_id")
    )
    guests = guests.withColumn("loyal", F.array_contains("after", hotel_id))
    # Emit one null-rival row per guest for the totals, plus one row per destination hotel for guests who switched.
    rivals_expr = "explode(array_prepend(if(returned AND NOT loyal, after, array()), NULL)) AS rival"
    counts = (
        guests.selectExpr("*", rivals_expr)
        .groupBy("ref_date", "hotel_id", "rival", "loyal", "returned")
        .count()
    )

    def count_guests(condition: str) -> Column:
        return F.expr(f"sum(if(rival IS NULL AND {condition}, count, 0))")

    top_rival = F.expr(
        "min(struct(-count AS fewer, rival)) FILTER (WHERE rival IS NOT NULL)"
    )
    return counts.groupBy("ref_date", "hotel_id").agg(
        count_guests("true").alias("n_guests"),
        count_guests("loyal").alias("n_loyal"),
        count_guests("returned AND NOT loyal").alias("n_switched"),
        count_guests("NOT returned").alias("n_churned"),
        top_rival.rival.alias("rival_hotel_id"),
        F.nvl(-top_rival.fewer, F.lit(0)).alias("n_to_rival"),
    )
