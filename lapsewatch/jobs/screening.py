"""Feature selection using significance tests and redundancy pruning."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from lapsewatch.jobs.study import NUMERIC_STUDY_COLUMNS
from lapsewatch.ml.inputs import ModelInputs
from lapsewatch.operators.correlation import redundancy_verdicts
from lapsewatch.operators.panel import get_development_rows
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.operators.significance import significance_report
from lapsewatch.runtime import run_concurrently, materialize, scratch_scope
from lapsewatch.sources.schemas import LABELLED_TABLE, check
from lapsewatch.sources.versions import replace_table


@scratch_scope()
def screen_inputs(
    labelled: DataFrame, lexicon: DataFrame, report_path: str
) -> ModelInputs:
    """Select features that differ significantly between classes and are not highly correlated with an earlier one.

    Uses only the development snapshots. The report at ``report_path`` records whether each feature was
    ``chosen``, and the ``reason``.
    """
    check(labelled, LABELLED_TABLE, "labelled table")
    development_df = with_sentiment(get_development_rows(labelled), lexicon)
    df = materialize(
        development_df.select(*NUMERIC_STUDY_COLUMNS, *CATEGORICAL_FEATURES, LABEL)
    )
    tasks = [
        partial(significance_report, df, NUMERIC_STUDY_COLUMNS, CATEGORICAL_FEATURES),
        partial(redundancy_verdicts, df, NUMERIC_FEATURES),
    ]
    significance_df, redundancy_df = run_concurrently(df.sparkSession, tasks)
    reason = (
        F.when(F.isnull("p_value"), "untestable")
        .when(~F.col("significant"), "not_significant")
        .when(F.col("status") == "redundant", "redundant")
        .otherwise("significant")
    )
    report_df = significance_df.join(redundancy_df, "feature", "full").select(
        "feature",
        (reason == "significant").alias("chosen"),
        reason.alias("reason"),
        "p_value",
        "covered_by",
        "rho",
    )
    selected_features = {
        row.feature
        for row in replace_table(report_df, report_path).filter("chosen").collect()
    }
    numeric_features = [
        name for name in NUMERIC_STUDY_COLUMNS if name in selected_features
    ]
    return ModelInputs(
        numeric_features,
        [name for name in CATEGORICAL_FEATURES if name in selected_features],
    )
