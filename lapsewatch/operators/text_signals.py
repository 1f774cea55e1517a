"""Churn signals and hotel metrics derived from review text."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, RATINGS, SNAPSHOT_KEY
from lapsewatch.functions.dates import as_dates, add_days
from lapsewatch.functions.numbers import FLOAT_TOLERANCE, number, zero_if_tiny
from lapsewatch.functions.text import is_blank, tokens
from lapsewatch.operators.panel import (
    churn_counts,
    unpivot_numeric,
    with_churn_pct,
    with_lift,
)
from lapsewatch.operators.segments import LOW_RATING
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.operators.timeline import (
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    join_to_feature_and_label_windows,
    filter_by_date,
    filter_has_user_id,
)

LATE_WINDOW_DAYS = 180
HOTEL_MONTH_KEY = ("hotel_id", "month_start")
HOTEL_MONTHS_SCHEMA = {
    "hotel_id": "string",
    "month_start": "date",
    **dict.fromkeys(("n_reviews", "n_negative", "n_critical"), "bigint"),
    **dict.fromkeys(
        ("avg_sentiment", "avg_cleanliness", "sentiment_sum", "cleanliness_sum"),
        "double",
    ),
    "n_cleanliness": "bigint",
}


def leakage_by_text_source(
    reviews: DataFrame, lexicon: DataFrame, ref_dates: Iterable[date]
) -> DataFrame:
    """Compute churn rates by the sentiment sign of the latest past review and of the first future review.

    Churners have no future text, so under ``future`` they all fall in the neutral class. This is
    the target leakage that a model trained on future text would learn.
    """
    review = F.struct("review_date", "review_id", "review_text")
    is_return = F.col("is_return")
    user_snapshots = (
        join_to_feature_and_label_windows(reviews, ref_dates)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(F.when(~is_return, review)).alias("last"),
            F.min(F.when(is_return, review)).alias("next"),
        )
        .filter("last IS NOT NULL")
        .selectExpr(
            f"int(next IS NULL) AS {LABEL}",
            "last.review_text history",
            "next.review_text future",
        )
    )
    scored = with_sentiment(
        user_snapshots.unpivot(
            LABEL, ["history", "future"], "text_source", "review_text"
        ),
        lexicon,
    )
    sign = F.signum("sentiment").cast("int").alias("sentiment_sign")
    counts = scored.groupBy("text_source", sign).agg(*churn_counts())
    return with_churn_pct(counts).withColumnRenamed("n_rows", "n_cases")


def churn_by_sentiment_trend(
    reviews: DataFrame,
    lexicon: DataFrame,
    ref_dates: Iterable[date],
    late_days: int = LATE_WINDOW_DAYS,
) -> DataFrame:
    """Compute churn rates by whether a user's mean sentiment fell, rose or stayed flat in the last ``late_days``."""
    ref_dates = as_dates(ref_dates)
    reviews_in_range = filter_by_date(
        filter_has_user_id(reviews),
        add_days(ref_dates[0], -LOOKBACK_DAYS),
        add_days(ref_dates[-1], HORIZON_DAYS),
    )
    past_text = F.when(F.col("review_date") < ref_dates[-1], F.col("review_text"))
    scored = with_sentiment(
        reviews_in_range.withColumn("review_text", past_text), lexicon
    )
    age_days = F.datediff("ref_date", "review_date")
    sentiment = F.col("sentiment")
    early_avg = F.avg(F.when(age_days > late_days, sentiment))
    late_avg = F.avg(F.when(age_days.between(1, late_days), sentiment))
    user_snapshots = (
        join_to_feature_and_label_windows(scored, ref_dates)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            (late_avg - early_avg).alias("change"),
            F.expr(f"int(NOT bool_or(is_return)) AS {LABEL}"),
        )
        .filter("change IS NOT NULL")
    )
    change = F.col("change")
    trend = (
        F.when(F.abs(change) <= FLOAT_TOLERANCE, "flat")
        .when(change < 0, "fell")
        .otherwise("rose")
    )
    counts = user_snapshots.groupBy("ref_date", trend.alias("trend")).agg(
        *churn_counts()
    )
    return with_churn_pct(counts).withColumnRenamed("n_rows", "n_users")


def compute_rating_correlations(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each rating and text sentiment, per hotel."""
    reviews_with_text = reviews.filter(
        F.isnotnull("hotel_id") & ~is_blank(F.col("review_text"))
    )
    pairs = unpivot_numeric(
        with_sentiment(reviews_with_text, lexicon), RATINGS, ["hotel_id", "sentiment"]
    )
    has_variance = F.expr("min(value) < max(value) AND min(sentiment) < max(sentiment)")
    pearson = F.expr(
        "try_divide(covar_pop(value, sentiment), stddev_pop(value) * stddev_pop(sentiment))"
    )
    return pairs.groupBy("hotel_id", F.col("feature").alias("rating")).agg(
        F.count("*").alias("n_pairs"),
        F.when(has_variance, zero_if_tiny(pearson)).alias("correlation"),
    )


def compute_token_lift(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute churn lift for each token and add its lexicon valence, if any."""
    distinct_tokens = F.array_distinct(
        F.transform(tokens(F.col("review_text")), F.lower)
    )
    counts = (
        rows.select(LABEL, F.explode(distinct_tokens).alias("token"))
        .groupBy("token")
        .agg(*churn_counts())
    )
    valences = lexicon.filter("kind = 'word'").select("token", "valence")
    return with_lift(counts, rows).drop("churn_pct").join(valences, "token", "left")


def filter_hotel_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid date and a non-null ``hotel_id``."""
    return filter_by_date(reviews).filter("hotel_id IS NOT NULL")


def aggregate_hotel_months(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment, cleanliness and critical reviews per hotel and month, keeping sums alongside means."""
    is_negative = F.col("sentiment") < 0
    cleanliness = number("score_cleanliness")
    review_metrics = scored_reviews.select(
        "hotel_id",
        F.trunc("review_date", "month").alias("month_start"),
        F.lit(1).alias("n_reviews"),
        is_negative.cast("int").alias("n_negative"),
        F.when(is_negative & (number("score_overall") < LOW_RATING), 1)
        .otherwise(0)
        .alias("n_critical"),
        F.col("sentiment").alias("sentiment_sum"),
        cleanliness.alias("cleanliness_sum"),
        cleanliness.isNotNull().cast("int").alias("n_cleanliness"),
    )
    return add_hotel_months(review_metrics)


def add_hotel_months(parts: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_hotel_months`` results by hotel and month, recomputing the means."""
    additive_cols = [
        name
        for name in HOTEL_MONTHS_SCHEMA
        if name.startswith("n_") or name.endswith("_sum")
    ]
    return (
        parts.groupBy(*HOTEL_MONTH_KEY)
        .agg(*[F.sum(name).alias(name) for name in additive_cols])
        .withColumn("avg_sentiment", zero_if_tiny(F.expr("sentiment_sum / n_reviews")))
        .withColumn("avg_cleanliness", F.try_divide("cleanliness_sum", "n_cleanliness"))
        .select(*HOTEL_MONTHS_SCHEMA)
    )
