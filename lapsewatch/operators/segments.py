"""Churn rates by guest segment."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import PROFILE_COLUMNS
from lapsewatch.functions.hashing import SEED, random_bits, random_fraction
from lapsewatch.functions.numbers import number, percent
from lapsewatch.operators.panel import (
    base_pct,
    unpivot_categorical,
    churn_counts,
    with_churn_pct,
    with_lift,
)
from lapsewatch.operators.significance import crosstab

# An overall rating below this, on the scale of 1 to 10, counts as dissatisfied.
LOW_RATING = 3.0
N_RESAMPLES = 200


def segment_rates(
    rows: DataFrame, features: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute each category's churn rate and rank within its feature, alongside the base rate."""
    rank_window = Window.partitionBy("feature").orderBy(F.desc("churn_pct"), "category")
    return (
        crosstab(rows, features)
        .withColumn("churn_pct", percent("n_churned", F.expr("n_stayed + n_churned")))
        .withColumn("base_pct", base_pct(rows))
        .withColumn("ranking", F.row_number().over(rank_window))
    )


def churn_rates_by_location(rows: DataFrame) -> DataFrame:
    """Compute churn rate and lift per city, per country and overall, excluding rows with a null city or country."""
    located_rows = rows.dropna(subset=["country", "city"])
    scope = (
        F.when(F.isnotnull("city"), "city")
        .when(F.isnotnull("country"), "country")
        .otherwise("all")
    )
    counts = (
        located_rows.rollup("country", "city").agg(*churn_counts()).filter("n_rows > 0")
    )
    return with_lift(counts.select(scope.alias("scope"), "*"), located_rows)


def churn_rates_by_combination(
    rows: DataFrame, attributes: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute churn rate and lift for each combination of two or more attributes; rolled-up attributes are null."""
    grouping_sets = [
        subset
        for size in range(2, len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]
    n_rolled_up = F.bit_count(F.grouping_id()).alias("n_free")
    counts = rows.groupingSets(grouping_sets, *attributes).agg(
        *churn_counts(), n_rolled_up
    )
    n_null = sum(F.isnull(name).cast("int") for name in attributes)
    return with_lift(counts.filter(n_null == F.col("n_free")).drop("n_free"), rows)


def quadrant_rates(
    rows: DataFrame, low_rating: float = LOW_RATING, neutral: float = 0.0
) -> DataFrame:
    """Compute churn rates by low satisfaction and negative sentiment. The quadrant with both is ``critical``."""
    rating = number("avg_overall")
    quadrants = rows.filter(rating.isNotNull()).withColumns(
        {
            "low_satisfaction": rating < low_rating,
            "negative_sentiment": F.col("sentiment") < neutral,
        }
    )
    is_critical = F.expr("low_satisfaction AND negative_sentiment AS critical")
    return with_churn_pct(
        quadrants.groupBy("low_satisfaction", "negative_sentiment", is_critical).agg(
            *churn_counts()
        )
    )


def _poisson_count(uniform: Column) -> Column:
    """Sample Poisson(1) from a uniform draw by inverse CDF. Capped at 18, as the tail is below double precision."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(18)))
    sample = F.when(uniform < cdf[0], 0)
    for count, bound in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < bound, count)
    return sample.otherwise(len(cdf))


def bootstrap_churn_rates(
    rows: DataFrame,
    features: Sequence[str] = PROFILE_COLUMNS,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each category's churn rate, standard error and 95% confidence interval by guest-level resampling.

    Uses the Poisson bootstrap: each resample gives each guest an independent Poisson(1) weight,
    so all resamples can be aggregated map-side. Resample 0 is the original data.
    """
    guest_counts = rows.groupBy("user_id", *features).agg(*churn_counts())
    is_resample = F.col("resample") > 0
    resamples = (
        guest_counts.withColumn("guest", random_bits(seed, "guest", "user_id"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn("draw", random_fraction(seed, "bootstrap", "guest", "resample"))
        .withColumn(
            "copies", F.when(is_resample, _poisson_count(F.col("draw"))).otherwise(1)
        )
    )
    count_cols = ("n_rows", "n_churned")
    profile_counts = resamples.groupBy("resample", *features).agg(
        *[F.expr(f"sum(copies * {c}) {c}") for c in count_cols]
    )
    rates = with_churn_pct(
        unpivot_categorical(profile_counts, features, ["resample", *count_cols])
        .filter("category IS NOT NULL")
        .groupBy("feature", "category", "resample")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
    )
    resampled_pct = F.when(is_resample, F.col("churn_pct"))
    return rates.groupBy("feature", "category").agg(
        *[F.min_by(name, "resample").alias(name) for name in ("n_rows", "churn_pct")],
        F.stddev_samp(resampled_pct).alias("std_error"),
        F.percentile(resampled_pct, 0.025).alias("low_pct"),
        F.percentile(resampled_pct, 0.975).alias("high_pct"),
    )
