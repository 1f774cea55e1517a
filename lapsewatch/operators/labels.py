"""Churn labels: a user churns if they write no review within the horizon after a snapshot.

Reviews are always reduced to one row per snapshot and user before being joined to the feature book,
which avoids join fan-out and skew on user id.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SNAPSHOT_KEY
from lapsewatch.functions.dates import as_date, as_dates, add_days
from lapsewatch.operators.features import build_end_of_day_snapshot
from lapsewatch.operators.timeline import (
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    DateWindow,
    join_to_feature_and_label_windows,
    join_to_snapshots,
    filter_by_date,
    future,
    filter_has_user_id,
)
from lapsewatch.runtime import materialize
from lapsewatch.sources.tables import Sources

SECONDS_PER_DAY = 86_400


def get_observed_dates(
    ref_dates: Iterable[date], last_day: date, horizon: int = HORIZON_DAYS
) -> list[date]:
    """Return the snapshot dates whose label window is fully observed by ``last_day``."""
    return [
        day
        for day in as_dates(ref_dates)
        if add_days(day, horizon) <= as_date(last_day)
    ]


def with_label(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    window: DateWindow,
) -> DataFrame:
    """Add the ``churn`` label to the snapshots at ``ref_dates``: 0 if the user reviewed in ``window``, else 1."""
    returning_users = (
        join_to_snapshots(filter_has_user_id(reviews), ref_dates, window)
        .select(*SNAPSHOT_KEY)
        .distinct()
    )
    joined = features.join(
        returning_users.withColumn("returned", F.lit(True)), list(SNAPSHOT_KEY), "left"
    )
    return joined.select(
        *features.columns, F.isnull("returned").cast("int").alias(LABEL)
    )


def with_follow_up(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Add ``churn`` and the ``review_text`` of the first review that follows each snapshot.

    Redelivered reviews are deduplicated to their earliest version. Follow-ups are selected using only the key
    columns, so the text is shuffled at most once, in the join that fetches it for the selected reviews.
    """
    ref_dates = as_dates(ref_dates)
    first_day, last_day = (
        (ref_dates[0], add_days(ref_dates[-1], horizon)) if ref_dates else (None, None)
    )
    versions = filter_by_date(filter_has_user_id(reviews), last=last_day).groupBy(
        "review_id", "user_id"
    )
    deduplicated = versions.agg(F.min("review_date").alias("review_date"))
    review_key = F.struct("review_date", "review_id", "user_id")
    in_window = join_to_snapshots(deduplicated, ref_dates, future(horizon)).groupBy(
        *SNAPSHOT_KEY
    )
    joined = materialize(
        features.join(
            in_window.agg(F.min(review_key).alias("follow_up")),
            list(SNAPSHOT_KEY),
            "left",
        )
    )
    returning_users = joined.filter("follow_up IS NOT NULL")

    texts = filter_by_date(filter_has_user_id(reviews), first_day, last_day).select(
        review_key.alias("follow_up"), "review_text"
    )
    follow_up_texts = texts.join(returning_users, "follow_up", "left_semi")
    # Wrap the text in a struct so that a null sorts first instead of being ignored by min.
    min_texts = follow_up_texts.groupBy("follow_up").agg(
        F.min(F.struct("review_text")).review_text.alias("review_text")
    )
    result = returning_users.join(min_texts, "follow_up").unionByName(
        joined.filter("follow_up IS NULL"), allowMissingColumns=True
    )
    return result.select(
        *features.columns, "review_text", F.isnull("follow_up").cast("int").alias(LABEL)
    )


def with_past_text(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add the ``review_text`` of the review each row references, taking the maximum if it has several texts."""
    ref_dates = as_dates(ref_dates)
    date_bounds = (
        (add_days(ref_dates[0], -lookback), ref_dates[-1]) if ref_dates else ()
    )
    review_key = F.struct("user_id", "review_date", "review_id")
    texts = (
        filter_by_date(filter_has_user_id(reviews), *date_bounds)
        .filter("review_text IS NOT NULL")
        .groupBy(review_key.alias("review_key"))
        .agg(F.max("review_text").alias("review_text"))
    )
    joined = features.withColumn("review_key", review_key).join(
        texts, "review_key", "left"
    )
    return joined.select(*features.columns, "review_text")


def deduplicate_by_review(features: DataFrame, newest: bool = False) -> DataFrame:
    """Keep one row per review and user: the earliest snapshot, or the latest if ``newest`` is set."""
    order = F.desc("ref_date") if newest else F.asc("ref_date")
    row_number = F.row_number().over(
        Window.partitionBy("review_id", "user_id").orderBy(order)
    )
    return features.withColumn("place", row_number).filter("place = 1").drop("place")


def build_follow_up_table(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one labelled row per review in ``features``, with the text of its follow-up review.

    That text is future data and is null for every churner, so it leaks the label. Use this table
    to analyse what returning users write, and ``build_leak_free_table`` for training.

    Follow-ups are computed from the snapshot keys alone. The wide feature rows are shuffled once, by user, for both
    deduplication and the label join. A user has one row per snapshot, regardless of their review count.
    """
    snapshot_keys = features.select(*SNAPSHOT_KEY).distinct()
    returning_users = with_follow_up(snapshot_keys, reviews, ref_dates, horizon).filter(
        F.col(LABEL) == 0
    )
    text_by_date = F.map_from_entries(
        F.collect_list(F.struct("ref_date", "review_text"))
    )
    texts = (
        returning_users.repartition("user_id")
        .groupBy("user_id")
        .agg(text_by_date.alias("follow_up"))
    )
    joined = deduplicate_by_review(features.repartition("user_id")).join(
        texts, "user_id", "left"
    )
    text = F.try_element_at("follow_up", F.col("ref_date")).alias("review_text")
    churn = F.when(F.map_contains_key("follow_up", F.col("ref_date")), 0).otherwise(1)
    return joined.select(*features.columns, text, churn.alias(LABEL))


def get_latest_labels(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the latest snapshot date, review date, follow-up text and label for each review in ``features``."""
    latest = deduplicate_by_review(
        features.select(*SNAPSHOT_KEY, "review_id", "review_date"), newest=True
    )
    labelled = with_follow_up(latest, reviews, ref_dates, horizon)
    return labelled.select("ref_date", "review_date", "review_text", LABEL)


def build_leak_free_table(
    features: DataFrame,
    reviews: DataFrame,
    ref_dates: Iterable[date],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one labelled row per snapshot and user, in which only the label depends on future data."""
    ref_dates = as_dates(ref_dates)
    labelled = with_label(features, reviews, ref_dates, future(horizon))
    return with_past_text(labelled, reviews, ref_dates).select(
        *features.columns, "review_text", LABEL
    )


def build_labelled_cohort(
    sources: Sources, ref_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build the end-of-day snapshot at ``ref_date``, labelled using the following ``horizon`` days."""
    features = build_end_of_day_snapshot(sources, ref_date)
    return with_label(
        features, sources.reviews, [ref_date], future(horizon, end_of_day=True)
    )


def compute_return_dates(
    reviews: DataFrame, ref_dates: Iterable[date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the last prior review date, first return date and label per snapshot and active user.

    ``reviews`` may be batch or streaming.
    """
    review_date = F.col("review_date")
    is_return = F.col("is_return")
    dates = (
        join_to_feature_and_label_windows(reviews, ref_dates, horizon=horizon)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(F.when(~is_return, review_date)).alias("last_review_date"),
            F.min(F.when(is_return, review_date)).alias("first_return_date"),
        )
    )
    active_users = dates.filter("last_review_date IS NOT NULL")
    return active_users.withColumn(LABEL, F.isnull("first_return_date").cast("int"))


def restate_labels(
    reviews: DataFrame, ref_dates: Iterable[date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the current label for users who appeared churned when their label window closed.

    ``corrected_at`` is the load time of the first late-arriving review in that window.
    """
    is_return = F.col("is_return")
    labels = (
        join_to_feature_and_label_windows(reviews, ref_dates, horizon=horizon)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.bool_or(~is_return).alias("active"),
            F.bool_and(~is_return).cast("int").alias(LABEL),
            F.min(F.when(is_return, F.col("loaded_at"))).alias("corrected_at"),
        )
    )
    closed_at = F.timestamp_seconds(
        (F.unix_date("ref_date").cast("bigint") + horizon + 1) * SECONDS_PER_DAY
    )
    churned_at_close = F.isnull("corrected_at") | (F.col("corrected_at") >= closed_at)
    return labels.filter(F.col("active") & churned_at_close).drop("active")
