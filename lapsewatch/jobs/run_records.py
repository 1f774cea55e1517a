"""Compute and store metrics and calibration from the prediction logs of past runs."""

from pyspark.sql import DataFrame

from lapsewatch.operators.calibration import calibrate, fit_isotonic_steps
from lapsewatch.operators.evaluation import (
    compute_classification_metrics,
    filter_valid_predictions,
)
from lapsewatch.operators.panel import churn_counts
from lapsewatch.runtime import materialize
from lapsewatch.sources.versions import VersionedStore, read_published, replace_table


def _overwrite_runs(df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the stored rows for each run in ``df``, leaving other runs unchanged."""
    versions = VersionedStore(df.sparkSession, table_path).versions()
    if versions:
        df = materialize(df)
        df = df.unionByName(
            versions[-1]
            .read()
            .join(df.select("run_name").distinct(), "run_name", "left_anti")
        )
    return replace_table(df, table_path)


def record_metrics(prediction_log: DataFrame, table_path: str) -> DataFrame:
    """Record classification metrics per run and split in ``prediction_log``, and return the table of all runs."""
    return _overwrite_runs(compute_classification_metrics(prediction_log), table_path)


def fit_calibration(
    prediction_log: DataFrame, table_path: str, split_name: str = "test"
) -> DataFrame:
    """Fit and save each run's isotonic calibration on one split, and return its distinct scores, calibrated."""
    holdout_df = filter_valid_predictions(
        prediction_log.filter(prediction_log["split_name"] == split_name)
    )
    counts = materialize(holdout_df.groupBy("run_name", "score").agg(*churn_counts()))
    isotonic_steps = _overwrite_runs(
        fit_isotonic_steps(counts, ["run_name"]), table_path
    )
    return calibrate(counts, isotonic_steps, ["run_name"])


def apply_calibration(scored_df: DataFrame, table_path: str) -> DataFrame:
    """Add a ``calibrated`` column by applying the saved calibration for each ``run_name`` to ``score``."""
    return calibrate(
        scored_df, read_published(scored_df.sparkSession, table_path), ["run_name"]
    )
