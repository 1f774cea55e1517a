"""Profiling, significance tests, correlations and segment analysis of the labelled guest panel."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import (
    CATEGORICAL_FEATURES,
    CATEGORICAL_INPUTS,
    LABEL,
    NUMERIC_FEATURES,
    STORED_NUMERIC_INPUTS,
)
from lapsewatch.jobs import study
from lapsewatch.operators import profiling, segments, significance
from lapsewatch.operators.correlation import rank_correlations
from lapsewatch.operators.panel import get_development_rows, overall_churn
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.operators.sketches import estimate_quantiles
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_panel_and_lexicon, read_table


def _read_development_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_development_rows(read_table(spark, data_dir, "guest_panel"))


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory report and return the features ranked by significance."""
    return study.explore(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )["significance"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, kind (numeric or categorical) and missing value count."""
    return study.drop_empty_columns(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of the numeric features and the label."""
    return profiling.summarize(
        _read_development_rows(spark, data_dir), (LABEL, *NUMERIC_FEATURES)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each numeric feature per snapshot."""
    return estimate_quantiles(
        read_table(spark, data_dir, "guest_panel"), NUMERIC_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each stored model input in the snapshot to be scored."""
    return profiling.compute_psi(
        read_table(spark, data_dir, "guest_panel"),
        STORED_NUMERIC_INPUTS,
        CATEGORICAL_INPUTS,
    )


def mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on each numeric feature, comparing retained and churned guests."""
    return significance.mann_whitney(
        _read_development_rows(spark, data_dir), NUMERIC_FEATURES
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and churn."""
    return significance.chi_square(
        _read_development_rows(spark, data_dir), CATEGORICAL_FEATURES
    )


def best_churn_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold on each numeric feature that best separates churned from retained guests."""
    return significance.find_best_cutoffs(
        _read_development_rows(spark, data_dir), NUMERIC_FEATURES
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of all numeric features and the label."""
    return rank_correlations(
        _read_development_rows(spark, data_dir), (LABEL, *NUMERIC_FEATURES)
    )


def focused_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of the selected features, sentiment and the label."""
    return study.focused_correlations(*read_panel_and_lexicon(spark, data_dir))


def redundant_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify numeric features that are empty or highly correlated with an earlier retained feature."""
    return study.drop_redundant_features(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )


def overall_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base churn rate of the development snapshots."""
    return overall_churn(_read_development_rows(spark, data_dir))


def churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chi-square contingency tables: retained and churned counts per feature and category."""
    return significance.crosstab(
        _read_development_rows(spark, data_dir), CATEGORICAL_FEATURES
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by gender, age group and traveller type, alongside the base rate."""
    return segments.segment_rates(_read_development_rows(spark, data_dir))


def churn_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift by city, with subtotals per country."""
    return segments.churn_rates_by_location(_read_development_rows(spark, data_dir))


def risk_profile_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift for every combination of two or three profile attributes."""
    return segments.churn_rates_by_combination(_read_development_rows(spark, data_dir))


def critical_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates for the four quadrants of satisfaction and sentiment."""
    panel, lexicon = read_panel_and_lexicon(spark, data_dir)
    return segments.quadrant_rates(with_sentiment(get_development_rows(panel), lexicon))


def churn_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the segment churn rates, resampling at the guest level."""
    return segments.bootstrap_churn_rates(_read_development_rows(spark, data_dir))
