"""Statistical tests of association between features and churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.numbers import (
    chi_square_p_value,
    two_sided_normal_p_value,
    zero_if_tiny,
)
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import (
    unpivot_categorical,
    class_counts,
    unpivot_numeric,
)
from lapsewatch.runtime import materialize

# A feature is significant when its p-value is below this level.
ALPHA = 0.05
GAIN_TOLERANCE = 1e-12


def _count_classes_by_value(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows of each class per feature and distinct value, with running totals in ascending value order."""
    counts = (
        unpivot_numeric(rows, features, [LABEL])
        .groupBy("feature", "value")
        .agg(*class_counts())
    )
    return with_running_totals(
        counts, ["feature"], ["value"], ["n_stayed", "n_churned"]
    )


def mann_whitney(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on each numeric feature that has values in both classes.

    The p-value comes from the normal approximation, corrected for ties and continuity. It is null
    for a constant feature.
    """
    n_tied = F.expr("double(n_stayed + n_churned)")
    feature_stats = (
        _count_classes_by_value(rows, features)
        .groupBy("feature")
        .agg(
            F.sum("n_stayed").alias("n0"),
            F.sum("n_churned").alias("n1"),
            F.expr("sum(n_stayed * (n_churned_through - n_churned / 2)) AS u"),
            F.sum(n_tied * n_tied * n_tied - n_tied).alias("tie_term"),
            F.count("*").alias("n_distinct"),
        )
    )
    n = F.expr("double(n0 + n1)")
    n_pairs = F.expr("double(n0) * n1")
    variance = n_pairs / 12 * (n + 1 - F.col("tie_term") / (n * (n - 1)))
    z = F.try_divide(F.abs(F.col("u") - n_pairs / 2) - 0.5, F.sqrt(variance))
    return (
        feature_stats.filter("n0 > 0 AND n1 > 0")
        .select(
            "feature", "n0", "n1", "u", F.when(F.col("n_distinct") > 1, z).alias("z")
        )
        .withColumn("p_value", two_sided_normal_p_value(F.col("z")))
    )


def crosstab(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count retained and churned rows per feature and non-null category."""
    unpivoted = unpivot_categorical(rows, features, [LABEL]).filter(
        "category IS NOT NULL"
    )
    return unpivoted.groupBy("feature", "category").agg(*class_counts())


def chi_square(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test of each feature against churn, with Yates' correction at one degree of freedom."""
    contingency_table = materialize(crosstab(rows, features))
    marginal_totals = contingency_table.groupBy("feature").agg(
        F.sum("n_stayed").alias("all_stayed"),
        F.sum("n_churned").alias("all_churned"),
        F.expr("sum(n_stayed + n_churned) AS n_rows"),
        F.expr(
            "int(IF(sum(n_stayed) > 0 AND sum(n_churned) > 0, count(*) - 1, 0)) AS dof"
        ),
    )
    dof = F.col("dof")
    category_share = F.expr("(n_stayed + n_churned) / n_rows")
    terms = []
    for outcome in ("stayed", "churned"):
        expected = category_share * F.col(f"all_{outcome}")
        deviation = F.abs(F.col(f"n_{outcome}") - expected)
        deviation = F.when(dof == 1, F.greatest(deviation - 0.5, F.lit(0.0))).otherwise(
            deviation
        )
        terms.append(F.try_divide(deviation * deviation, expected))
    return (
        dimension_join(contingency_table, marginal_totals, ["feature"])
        .groupBy("feature", "n_rows", "dof")
        .agg(F.sum(F.when(dof == 0, 0.0).otherwise(terms[0] + terms[1])).alias("chi2"))
        .withColumn(
            "p_value",
            F.when(dof == 0, 1.0).otherwise(chi_square_p_value(F.col("chi2"), dof)),
        )
    )


def significance_report(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Return one row per testable feature, ranked by p-value. No multiple-testing correction is applied."""
    numeric_results = mann_whitney(rows, numeric).selectExpr(
        "feature", "'numeric' AS kind", "'mann_whitney' AS test_name", "p_value"
    )
    categorical_results = chi_square(rows, categorical).selectExpr(
        "feature", "'categorical' AS kind", "'chi_square' AS test_name", "p_value"
    )
    # One row per feature, so a single partition is enough.
    rank_window = Window.orderBy(F.asc_nulls_last("p_value"), "feature")
    return (
        numeric_results.unionByName(categorical_results)
        .withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
        .withColumn("ranking", F.row_number().over(rank_window))
    )


def find_best_cutoffs(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find the split threshold with the highest Gini gain for each feature.

    Every midpoint between consecutive distinct values is evaluated. Ties are broken by lowest threshold.
    """
    split_counts = _count_classes_by_value(rows, features).selectExpr(
        "feature",
        "value",
        "n_stayed_through + n_churned_through AS n_left",
        "n_stayed_total + n_churned_total - n_stayed_through - n_churned_through AS n_right",
        "n_churned_through AS churned_left",
        "n_churned_total - n_churned_through AS churned_right",
    )
    # Gini impurity decrease, in a numerically stable form that avoids catastrophic cancellation.
    gain = F.expr(
        "2 * (n_left / (n_left + n_right)) * (n_right / (n_left + n_right))"
        " * pow(churned_left / n_left - try_divide(churned_right, n_right), 2)"
    )
    candidates = materialize(split_counts.withColumn("gain", gain))
    max_gains = candidates.groupBy("feature").agg(F.max("gain").alias("peak"))
    count_cols = ("n_left", "n_right", "churned_left", "churned_right")
    best_splits = (
        dimension_join(candidates, max_gains, ["feature"])
        .filter(F.col("gain") >= F.col("peak") - GAIN_TOLERANCE)
        .groupBy("feature")
        .agg(F.min(F.struct("value", "gain", *count_cols)).alias("best"))
    )
    return (
        dimension_join(candidates.select("feature", "value"), best_splits, ["feature"])
        .filter("value > best.value")
        .groupBy("feature", "best")
        .agg(F.min("value").alias("next_value"))
        .select(
            "feature",
            F.expr("(best.value + next_value) / 2 AS threshold"),
            zero_if_tiny(F.col("best.gain"), GAIN_TOLERANCE).alias("gain"),
            *[f"best.{name}" for name in count_cols],
        )
    )
