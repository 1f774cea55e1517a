"""Recurring production job: load a new snapshot, rebuild matured labels, and publish current scores."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import LABEL, SCORE, SNAPSHOT_KEY
from lapsewatch.jobs.book import load_snapshot
from lapsewatch.jobs.labelling import rebuild_training_table
from lapsewatch.jobs.scoring import publish_scores
from lapsewatch.operators.labels import with_past_text
from lapsewatch.runtime import materialize, scratch_scope
from lapsewatch.sources.names import create_parquet_view, create_published_view
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.tables import Sources


class TableNames(NamedTuple):
    """SQL view names for the three tables. If ``temporary`` is set, the views are session-scoped."""

    book: str = "feature_book"
    labelled: str = "labelled_guests"
    scores: str = "churn_scores"
    temporary: bool = False


@scratch_scope()
def refresh(
    sources: Sources,
    lexicon: DataFrame,
    registry: DataFrame,
    root: str,
    ref_date: date,
    names: TableNames,
) -> None:
    """Load and score the snapshot for ``ref_date``, and label all snapshots whose label window has closed.

    Scoring uses the registry's latest model and reviews before ``ref_date``; no model is trained. The tables
    are written under ``root``, and the views are updated only after all three are complete. The job is safe
    to rerun after either a failed or a successful run.
    """
    spark = sources.reviews.sparkSession
    feature_table = SnapshotTable(spark, f"{root}/book")
    snapshot = load_snapshot(sources, feature_table.path, ref_date)
    rebuild_training_table(
        sources.reviews,
        feature_table.path,
        f"{root}/labelled",
        feature_table.loaded_dates(),
        last_day=ref_date,
    )
    unlabelled_df = materialize(with_past_text(snapshot, sources.reviews, [ref_date]))
    publish_scores(unlabelled_df, lexicon, registry, f"{root}/scores")

    create_parquet_view(
        spark,
        names.book,
        feature_table.folders(),
        feature_table.schema,
        names.temporary,
    )
    create_published_view(
        spark, names.labelled, f"{root}/labelled", temporary=names.temporary
    )
    create_published_view(
        spark, names.scores, f"{root}/scores", temporary=names.temporary
    )


def get_guest_status(spark: SparkSession, names: TableNames) -> DataFrame:
    """Return every feature table row with its label, if available, and the guest's ``current_score``."""
    features_df = spark.table(names.book).select(*SNAPSHOT_KEY, "n_reviews")
    labels = spark.table(names.labelled).select(*SNAPSHOT_KEY, LABEL)
    joined_df = features_df.join(labels, list(SNAPSHOT_KEY), "left").join(
        spark.table(names.scores), "user_id", "left"
    )
    return joined_df.selectExpr(
        *features_df.columns, LABEL, f"{SCORE} AS current_score"
    )
