"""End-to-end pipeline from raw reviews to published churn scores."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.jobs.book import load_snapshots
from lapsewatch.jobs.labelling import rebuild_training_table
from lapsewatch.jobs.scoring import publish_scores
from lapsewatch.jobs.training import train_and_publish
from lapsewatch.ml.registry import load_registry
from lapsewatch.operators.labels import get_observed_dates
from lapsewatch.operators.panel import get_latest_snapshot
from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.tables import Sources
from lapsewatch.sources.versions import VersionedStore, read_published


def run_all_stages(
    sources: Sources,
    lexicon: DataFrame,
    root: str,
    ref_dates: Iterable[date],
    last_day: date,
    run_id: str,
) -> DataFrame:
    """Write the ``book``, ``labelled`` and ``scores`` tables and a new ``models`` version under ``root``.

    Returns the latest labelled snapshot with its scores. After a failure, rerun with the same
    ``run_id`` to resume from the first incomplete stage without publishing a duplicate model.
    """
    spark = sources.reviews.sparkSession
    ref_dates = get_observed_dates(ref_dates, last_day)
    book_path, labelled_path, models_path, scores_path = (
        f"{root}/{name}" for name in ("book", "labelled", "models", "scores")
    )

    load_snapshots(sources, book_path, ref_dates, run_id)
    build_labels = partial(
        rebuild_training_table,
        sources.reviews,
        book_path,
        labelled_path,
        ref_dates,
        last_day,
    )
    ProgressTracker(spark, labelled_path, run_id).run_once("labels", build_labels)
    labelled = read_published(spark, labelled_path)
    train_and_publish(labelled, lexicon, models_path, run_id)
    scores = publish_scores(
        labelled, lexicon, load_registry(spark, models_path), scores_path
    )

    model_version = F.lit(VersionedStore(spark, models_path).latest().number).alias(
        "model_version"
    )
    scored_df = get_latest_snapshot(labelled).join(scores, "user_id")
    return scored_df.select(
        "ref_date", "user_id", "n_reviews", LABEL, model_version, SCORE
    )
