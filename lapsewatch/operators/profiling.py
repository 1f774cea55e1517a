"""Column profiles, exact summary statistics, and drift between snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.constants import nested_literal, create_small_df
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import (
    unpivot_categorical,
    is_latest_snapshot,
    unpivot_numeric,
)
from lapsewatch.runtime import materialize

DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def _non_missing_counts(rows: DataFrame) -> list[Column]:
    """Return aggregate expressions that count the non-null, non-NaN values in each column."""
    return [
        F.count(
            F.nanvl(name, F.lit(None)) if data_type in ("float", "double") else name
        )
        for name, data_type in rows.dtypes
    ]


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column's data type, kind (numeric or categorical) and missing count in a single pass."""
    metadata = [
        {
            "column_name": name,
            "data_type": data_type,
            "kind": "categorical" if data_type == "string" else "numeric",
        }
        for name, data_type in rows.dtypes
    ]
    metadata_array = nested_literal(
        metadata, "array<struct<column_name string, data_type string, kind string>>"
    )
    return (
        rows.agg(
            F.count("*").alias("n_rows"),
            F.array(*_non_missing_counts(rows)).alias("filled"),
        )
        .select("n_rows", F.posexplode("filled").alias("index", "n_filled"))
        .withColumn("column", metadata_array[F.col("index")])
        .selectExpr(
            "column.*",
            "n_rows",
            "n_filled",
            "n_rows - n_filled n_missing",
            "n_filled = 0 is_empty",
        )
    )


def count_non_missing(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of non-null, non-NaN values in each column."""
    n_rows, *counts = rows.agg(F.count("*"), *_non_missing_counts(rows)).first()
    return n_rows, dict(zip(rows.columns, counts))


def _quantile(probability: float) -> Column:
    """Return the exact quantile from cumulative value counts, interpolating linearly between adjacent values."""
    index = (F.col("n_total") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("n_through") > round_fn(index), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    weight = F.max(index - F.floor(index))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def summarize(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact quartiles in one scan.

    Spark's exact ``percentile`` collects all distinct values in one task; this uses a distributed sort instead.
    """
    counts = (
        unpivot_numeric(rows, features)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked = with_running_totals(
        counts.selectExpr("*", "n * value AS mass"),
        ["feature"],
        ["value"],
        ["n", "mass"],
    )
    n_values = F.max("n_total")
    min_value = F.min("value")
    max_value = F.max("value")
    sum_of_squares = F.expr("sum(n * pow(value - mass_total / n_total, 2))")
    std_dev = F.when(min_value == max_value, 0.0).otherwise(
        F.sqrt(F.try_divide(sum_of_squares, n_values - 1))
    )
    summary = ranked.groupBy("feature").agg(
        n_values.alias("n_values"),
        F.expr("max(mass_total / n_total) AS mean_value"),
        F.when(n_values > 1, std_dev).alias("std_dev"),
        min_value.alias("min_value"),
        *[_quantile(pct / 100).alias(f"p{pct}") for pct in (25, 50, 75)],
        max_value.alias("max_value"),
    )
    all_features = create_small_df(
        rows.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return all_features.join(summary, "feature", "left").fillna({"n_values": 0})


def compute_psi(
    panel: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for the latest snapshot against the earlier ones.

    Numeric features are binned at the exact deciles of the earlier (baseline) values. Each category gets its own
    bin, as do missing values. ``n_unseen`` counts latest-snapshot rows in bins with no baseline rows.
    """
    flagged = panel.withColumn("is_new", is_latest_snapshot(panel))
    period_counts = [
        F.expr("count_if(NOT is_new) AS n_old"),
        F.expr("count_if(is_new) AS n_new"),
    ]
    period_sums = [F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")]

    as_doubles = flagged.selectExpr(
        "is_new", *[f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in numeric]
    )
    value_counts = (
        as_doubles.unpivot("is_new", list(numeric), "feature", "value")
        .groupBy("feature", "value")
        .agg(*period_counts)
    )
    value_counts = value_counts.selectExpr("*", "value IS NULL AS missing")
    ranked = with_running_totals(
        value_counts, ["feature", "missing"], ["value"], ["n_old"]
    )
    bin_index = f"least({DRIFT_BINS - 1}, {DRIFT_BINS} * (n_old_through - n_old) DIV greatest(n_old_total, 1))"
    numeric_bins = ranked.groupBy("feature", "missing", F.expr(bin_index)).agg(
        *period_sums
    )
    categorical_bins = (
        unpivot_categorical(flagged, categorical, ["is_new"])
        .groupBy("feature", "category")
        .agg(*period_counts)
    )

    bin_columns = ("feature", "n_old", "n_new")
    bins = materialize(
        numeric_bins.select(*bin_columns).unionByName(
            categorical_bins.select(*bin_columns)
        )
    )
    totals = bins.groupBy("feature").agg(
        F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new")
    )
    old_share, new_share = (
        F.greatest(F.try_divide(f"n_{period}", f"all_{period}"), F.lit(MIN_BIN_SHARE))
        for period in ("old", "new")
    )
    return (
        dimension_join(bins, totals.filter("all_old > 0"), ["feature"])
        .groupBy("feature")
        .agg(
            F.count("*").cast("int").alias("n_bins"),
            F.sum((new_share - old_share) * F.log(new_share / old_share)).alias("psi"),
            F.expr("sum(IF(n_old = 0, n_new, 0)) AS n_unseen"),
        )
    )
