"""Load, backfill, reload and delete snapshots in the stored feature book."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import SNAPSHOT_KEY
from lapsewatch.functions.dates import as_dates
from lapsewatch.operators.features import feature_book
from lapsewatch.runtime import materialize
from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.tables import Sources

DATES_PER_SCAN = 32


def load_snapshot(sources: Sources, book_path: str, ref_date: date) -> DataFrame:
    """Build the snapshot for ``ref_date``, overwrite any existing one, and return the stored rows."""
    return load_snapshots(sources, book_path, [ref_date])


def load_snapshots(
    sources: Sources,
    book_path: str,
    ref_dates: Iterable[date],
    run_id: str | None = None,
    dates_per_scan: int = DATES_PER_SCAN,
) -> DataFrame:
    """Build, write and read back the snapshots for ``ref_dates``, leaving other dates unchanged.

    Reviews are scanned once per batch of ``dates_per_scan`` dates. Rerunning an interrupted backfill
    with the same ``run_id`` skips the completed dates.
    """
    spark = sources.reviews.sparkSession
    ref_dates = as_dates(ref_dates)
    table = SnapshotTable(spark, book_path)
    progress = ProgressTracker(spark, book_path, run_id)
    completed_dates = progress.finished()
    pending_dates = [
        ref_date
        for ref_date in ref_dates
        if ref_date.isoformat() not in completed_dates
    ]
    for start in range(0, len(pending_dates), dates_per_scan):
        batch_dates = pending_dates[start : start + dates_per_scan]
        table.replace(feature_book(sources, batch_dates), batch_dates)
        for ref_date in batch_dates:
            progress.mark(ref_date.isoformat())
    return table.read(ref_dates)


def reload_snapshot(sources: Sources, book_path: str, ref_date: date) -> DataFrame:
    """Rebuild one snapshot to include late-arriving reviews and return the full feature book.

    ``n_reviews_before`` is each row's review count before the reload, or null for a new row.
    """
    table = SnapshotTable(sources.reviews.sparkSession, book_path)
    previous_counts_df = materialize(
        table.read([ref_date]).selectExpr(
            *SNAPSHOT_KEY, "n_reviews AS n_reviews_before"
        )
    )
    reloaded_df = load_snapshot(sources, book_path, ref_date).join(
        previous_counts_df, list(SNAPSHOT_KEY), "left"
    )
    unchanged_df = table.read(set(table.loaded_dates()) - set(as_dates([ref_date])))
    return unchanged_df.withColumn("n_reviews_before", F.col("n_reviews")).unionByName(
        reloaded_df
    )


def delete_snapshot(spark: SparkSession, book_path: str, ref_date: date) -> list[str]:
    """Delete the rows for ``ref_date`` from the feature book. A missing table or date is not an error.

    Returns that date's directories from previous runs, which are no longer read and can be expired.
    """
    return SnapshotTable(spark, book_path).clear(ref_date)


def summarise_snapshots(spark: SparkSession, book_path: str) -> DataFrame:
    """Return the user count, review count and latest review date for each stored snapshot."""
    return (
        SnapshotTable(spark, book_path)
        .read()
        .groupBy("ref_date")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_reviews").alias("total_reviews"),
            F.max("review_date").alias("last_review_date"),
        )
    )
