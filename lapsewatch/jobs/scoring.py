"""Score the latest snapshot with the latest published model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import SCORE
from lapsewatch.ml.inputs import DEFAULT_INPUTS, ModelInputs
from lapsewatch.ml.registry import load_latest_model
from lapsewatch.operators.panel import get_latest_snapshot
from lapsewatch.sources.versions import replace_table

PREVIEW_ROWS = 20


def get_latest_inputs(
    labelled: DataFrame, lexicon: DataFrame, inputs: ModelInputs = DEFAULT_INPUTS
) -> DataFrame:
    """Validate the model's input columns and return the latest snapshot, adding sentiment if the model uses it."""
    inputs.check(labelled)
    return inputs.computed(get_latest_snapshot(labelled), lexicon)


def newest_scores(
    labelled: DataFrame, lexicon: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add the latest model's ``churn_score`` to the latest snapshot, using one pruned scan and no shuffle."""
    tree = load_latest_model(registry).tree
    return get_latest_inputs(labelled, lexicon, tree.columns).withColumn(
        SCORE, tree.score()
    )


def publish_scores(
    labelled: DataFrame, lexicon: DataFrame, registry: DataFrame, table_path: str
) -> DataFrame:
    """Overwrite the table of churn scores per guest, and return the published table."""
    return replace_table(
        newest_scores(labelled, lexicon, registry).select("user_id", SCORE), table_path
    )


def preview_top_scores(scores: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``n_rows`` guests with the highest scores."""
    return scores.orderBy(F.desc(SCORE), "user_id").limit(n_rows)
