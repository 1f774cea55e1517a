"""Batch scoring of the latest snapshot with published models."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import SCORE
from lapsewatch.jobs import scoring
from lapsewatch.jobs.refresh import TableNames, get_guest_status, refresh
from lapsewatch.ml import inspection
from lapsewatch.ml.registry import load_latest_model
from lapsewatch.plans import schedule
from lapsewatch.runtime import materialize, create_scratch_dir
from lapsewatch.sources.tables import Sources, read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "guest_panel", "sentiment_lexicon", "model_registry"
    )


def score_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every guest in the latest snapshot with the latest model and publish the scores."""
    return scoring.publish_scores(
        *_read_inputs(spark, data_dir), create_scratch_dir(spark)
    )


def periodic_churn_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive yearly refreshes, then query the feature book, labels and scores by table name."""
    lexicon, registry, *raw_tables = read_tables(
        spark, data_dir, "sentiment_lexicon", "model_registry", *Sources._fields
    )
    scratch_dir = create_scratch_dir(spark)
    table_names = TableNames(temporary=True)
    for ref_date in (schedule.CURRENT_SNAPSHOT, schedule.LAST_OBSERVED_DAY):
        refresh(
            Sources(*raw_tables), lexicon, registry, scratch_dir, ref_date, table_names
        )
    return get_guest_status(spark, table_names)


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 guests with the highest churn scores."""
    return scoring.preview_top_scores(
        scoring.newest_scores(*_read_inputs(spark, data_dir)).select("user_id", SCORE)
    )


def top_risk_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 guests with the highest churn scores for each hotel."""
    scores = scoring.newest_scores(*_read_inputs(spark, data_dir)).select(
        "hotel_name", "user_id", SCORE
    )
    return inspection.get_top_risk_guests(materialize(scores))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to each guest's score."""
    panel, lexicon, registry = _read_inputs(spark, data_dir)
    return inspection.compute_contributions(
        scoring.get_latest_inputs(panel, lexicon), load_latest_model(registry).tree
    )


def input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scores change when one feature at a time is treated as missing."""
    panel, lexicon, registry = _read_inputs(spark, data_dir)
    return inspection.compute_input_ablation(
        scoring.get_latest_inputs(panel, lexicon), load_latest_model(registry).tree
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every published model version on the latest snapshot."""
    panel, lexicon, registry = _read_inputs(spark, data_dir)
    return inspection.compare_versions(
        scoring.get_latest_inputs(panel, lexicon), registry
    )
