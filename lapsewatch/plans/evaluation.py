"""Evaluation metrics for logged predictions, per run and split."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import run_records
from lapsewatch.operators import evaluation
from lapsewatch.operators.sketches import estimate_auc_bounds
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the confusion matrix, accuracy, log loss, and weighted precision, recall and F1."""
    return run_records.record_metrics(
        _read_prediction_log(spark, data_dir), create_scratch_dir(spark)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and its drop relative to the training split."""
    return evaluation.compute_auc_gaps(_read_prediction_log(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC with guaranteed bounds, without sorting the scores."""
    return estimate_auc_bounds(_read_prediction_log(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC curve."""
    return evaluation.ScoreRanking.of(_read_prediction_log(spark, data_dir)).curve()


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured by score decile."""
    return evaluation.ScoreRanking.of(_read_prediction_log(spark, data_dir)).deciles()


def decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises each run's test F1 and evaluate it on every split."""
    return evaluation.evaluate_thresholds(_read_prediction_log(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from raw test scores to observed churn rates for each run."""
    return run_records.fit_calibration(
        _read_prediction_log(spark, data_dir), create_scratch_dir(spark)
    )
