"""Approximate aggregations with known error, for monitoring where exact results are too expensive."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.arrays import count_at_most
from lapsewatch.functions.constants import nested_literal
from lapsewatch.functions.dates import as_dates, add_days
from lapsewatch.operators.evaluation import RUN_SPLIT_KEYS, filter_valid_predictions
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.panel import class_counts, unpivot_numeric
from lapsewatch.operators.timeline import (
    LOOKBACK_DAYS,
    join_to_snapshots,
    filter_by_date,
    filter_has_user_id,
    lookback_window,
)

MONITORED_PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 4000
LOG2_SKETCH_ENTRIES = 13
N_SCORE_CUTS = 255


def estimate_active_users(
    reviews: DataFrame,
    ref_dates: Iterable[date],
    lookback: int = LOOKBACK_DAYS,
    log2_entries: int = LOG2_SKETCH_ENTRIES,
) -> DataFrame:
    """Count reviews and estimate distinct users in the lookback window, per hotel and snapshot date.

    The window boundaries define disjoint time buckets. Each bucket has its own theta sketch,
    and each window is the union of its buckets' sketches. The estimate is exact up to
    ``2 ** log2_entries`` users, has a standard error of about 1% above that, and depends only
    on the set of users.
    """
    ref_dates = as_dates(ref_dates)
    boundaries = sorted({*ref_dates, *(add_days(day, -lookback) for day in ref_dates)})
    start_by_day = [
        start for start, end in pairwise(boundaries) for _ in range((end - start).days)
    ]
    bucket_start = nested_literal(start_by_day, "array<date>")[
        F.datediff("review_date", F.lit(boundaries[0]))
    ]
    bucket_sketches = (
        filter_by_date(
            filter_has_user_id(reviews), boundaries[0], add_days(boundaries[-1], -1)
        )
        .filter("hotel_id IS NOT NULL")
        .groupBy("hotel_id", bucket_start.alias("stretch"))
        .agg(
            F.min("review_date").alias("review_date"),
            F.count("*").alias("n_reviews"),
            # Hash first because the sketch would skip the empty string, which is a valid user ID.
            F.theta_sketch_agg(F.xxhash64("user_id"), log2_entries).alias("users"),
        )
    )
    grouped = join_to_snapshots(
        bucket_sketches, ref_dates, lookback_window(lookback)
    ).groupBy("ref_date", "hotel_id")
    approx_users = F.theta_sketch_estimate(F.theta_union_agg("users", log2_entries))
    return grouped.agg(
        F.sum("n_reviews").alias("n_reviews"), approx_users.alias("approx_users")
    )


def estimate_quantiles(
    panel: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = MONITORED_PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles per feature and snapshot, with a rank error of at most ``n_values / accuracy``."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    pct = F.lit(list(percentiles))[F.col("index")]
    return (
        unpivot_numeric(panel, features, ["ref_date"])
        .groupBy("ref_date", "feature")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select("ref_date", "feature", pct.alias("pct"), "n_values", "estimate")
    )


def estimate_auc_bounds(
    predictions: DataFrame,
    keys: Sequence[str] = RUN_SPLIT_KEYS,
    n_cuts: int = N_SCORE_CUTS,
) -> DataFrame:
    """Estimate ROC AUC with guaranteed bounds, in two passes that shuffle only partial aggregates.

    Scores are binned at quantiles of the churners' scores, and each cut point gets its own bin. Only
    pairs between the same two cut points have unknown order. No such bin holds much more than ``1 / n_cuts``
    of the churners, which bounds the interval's width regardless of ties or skew in the scores.
    """
    predictions = filter_valid_predictions(predictions)
    score = F.col("score")
    probabilities_sql = ", ".join(f"{index / (n_cuts - 1)}D" for index in range(n_cuts))
    quantiles = F.expr(
        f"percentile_approx(score, array({probabilities_sql}), {QUANTILE_ACCURACY})"
    )
    cut_points = (
        predictions.filter(f"{LABEL} = 1")
        .groupBy(*keys)
        .agg(F.array_distinct(quantiles).alias("cuts"))
    )
    bin_counts = (
        dimension_join(predictions, cut_points, keys, "left")
        .withColumn("cut_no", count_at_most(F.col("cuts"), score))
        .groupBy(
            *keys,
            "cut_no",
            F.expr("NOT get(cuts, cut_no - 1) <=> score AS between_cuts"),
        )
        .agg(*class_counts())
    )
    bin_window = Window.partitionBy(*keys).orderBy("cut_no", "between_cuts")
    stayed_below = F.sum("n_stayed").over(bin_window) - F.col("n_stayed")

    def build_auc_expr(name: str, unresolved_weight: float) -> Column:
        concordant_sql = f"sum(n_churned * (stayed_below + n_stayed * IF(between_cuts, {unresolved_weight}D, 0.5D)))"
        return F.expr(
            f"try_divide({concordant_sql}, double(sum(n_churned)) * sum(n_stayed)) AS {name}"
        )

    return (
        bin_counts.withColumn("stayed_below", stayed_below)
        .groupBy(*keys)
        .agg(
            F.sum("n_churned").alias("n_churned"),
            F.sum("n_stayed").alias("n_stayed"),
            build_auc_expr("approx_auc", 0.5),
            build_auc_expr("auc_low", 0.0),
            build_auc_expr("auc_high", 1.0),
        )
    )
