"""Exploratory data analysis of a labelled table. The latest snapshot is always held out."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from lapsewatch.operators import correlation, profiling, segments
from lapsewatch.operators.panel import get_development_rows, overall_churn
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.operators.significance import significance_report
from lapsewatch.runtime import run_concurrently, materialize, scratch_scope
from lapsewatch.sources.schemas import LABELLED_TABLE, check
from lapsewatch.sources.versions import VersionedStore

ID_COLUMNS = ("row_id", "ref_date", "review_id", "user_id")
NUMERIC_STUDY_COLUMNS = (*NUMERIC_FEATURES, "sentiment")


@scratch_scope()
def explore(
    labelled: DataFrame, lexicon: DataFrame, report_path: str
) -> dict[str, DataFrame]:
    """Publish the analysis tables as one version under ``report_path``, and return them by name."""
    check(labelled, LABELLED_TABLE, "labelled table")
    spark = labelled.sparkSession
    development_df = get_development_rows(labelled).drop(*ID_COLUMNS)
    df = materialize(with_sentiment(development_df, lexicon).drop("review_text"))
    numeric_cols = (*NUMERIC_STUDY_COLUMNS, LABEL)
    builders = {
        "correlations": partial(correlation.rank_correlations, df, numeric_cols),
        "significance": partial(
            significance_report, df, NUMERIC_STUDY_COLUMNS, CATEGORICAL_FEATURES
        ),
        "summary": partial(profiling.summarize, df, numeric_cols),
        "columns": partial(profiling.profile_columns, development_df),
        "overall_churn": partial(overall_churn, df),
        "segment_churn": partial(segments.segment_rates, df),
        "critical_zone": partial(segments.quadrant_rates, df),
    }
    with VersionedStore(spark, report_path).publishing() as version:

        def write_table(name: str) -> DataFrame:
            return version.write(builders[name](), name)

        report = dict(
            zip(
                builders,
                run_concurrently(
                    spark, [partial(write_table, name) for name in builders]
                ),
            )
        )
        shortlist = correlation.shortlist_features(numeric_cols)
        focused_df = report["correlations"].filter(
            F.col("feature_a").isin(shortlist) & F.col("feature_b").isin(shortlist)
        )
        return {
            **report,
            "focused_correlations": version.write(focused_df, "focused_correlations"),
        }


def focused_correlations(
    labelled: DataFrame,
    lexicon: DataFrame,
    exclude: Sequence[str] = correlation.REDUNDANT_FEATURES,
    always_keep: Sequence[str] = correlation.ESSENTIAL_FEATURES,
) -> DataFrame:
    """Compute rank correlations for the numeric features not in ``exclude``, plus those in ``always_keep``."""
    features = correlation.shortlist_features(NUMERIC_FEATURES, exclude, always_keep)
    df = materialize(
        with_sentiment(get_development_rows(labelled), lexicon).select(*features)
    )
    return correlation.rank_correlations(df, features)


def drop_empty_columns(labelled: DataFrame, path: str) -> DataFrame:
    """Write the development rows without ID columns or empty columns, and return the column profile."""
    df = get_development_rows(labelled).drop(*ID_COLUMNS)
    with VersionedStore(df.sparkSession, path).publishing() as version:
        profile = version.write(profiling.profile_columns(df), "columns")
        version.write(
            df.select(
                *_columns_except(df, profile.filter("is_empty").select("column_name"))
            )
        )
    return profile


def drop_redundant_features(labelled: DataFrame, path: str) -> DataFrame:
    """Write the development rows without empty or redundant features, and return each feature's status."""
    df = get_development_rows(labelled)
    redundancy_df = correlation.redundancy_verdicts(df, NUMERIC_FEATURES)
    pruned_df = df.select(
        *_columns_except(df, redundancy_df.filter("status <> 'kept'").select("feature"))
    )
    with VersionedStore(df.sparkSession, path).publishing() as version:
        return version.write_all({"rows": pruned_df, "verdicts": redundancy_df})[
            "verdicts"
        ]


def _columns_except(df: DataFrame, names: DataFrame) -> list[str]:
    """Return the columns of ``df`` not listed in ``names``. The label is always kept, so the result is never empty."""
    excluded_cols = {name for (name,) in names.collect()} - {LABEL}
    return [name for name in df.columns if name not in excluded_cols]
