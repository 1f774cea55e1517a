"""Label the stored feature snapshots. Readers see the previous labelled table until the new one is complete."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.functions.dates import as_date
from lapsewatch.operators.labels import (
    build_follow_up_table,
    build_leak_free_table,
    get_observed_dates,
)
from lapsewatch.operators.timeline import HORIZON_DAYS
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.versions import replace_table


def rebuild_follow_up_table(
    reviews: DataFrame,
    book_path: str,
    table_path: str,
    cutoff_date: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Label every stored snapshot before ``cutoff_date`` and attach the text of the next review."""
    feature_table = SnapshotTable(reviews.sparkSession, book_path)
    ref_dates = [
        ref_date
        for ref_date in feature_table.loaded_dates()
        if ref_date < as_date(cutoff_date)
    ]
    return replace_table(
        build_follow_up_table(
            feature_table.read(ref_dates), reviews, ref_dates, horizon
        ),
        table_path,
    )


def rebuild_training_table(
    reviews: DataFrame,
    book_path: str,
    table_path: str,
    ref_dates: Iterable[date],
    last_day: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Label the given snapshots whose label window closed by ``last_day``, attaching only past review text."""
    ref_dates = get_observed_dates(ref_dates, last_day, horizon)
    features_df = SnapshotTable(reviews.sparkSession, book_path).read(ref_dates)
    return replace_table(
        build_leak_free_table(features_df, reviews, ref_dates, horizon), table_path
    )
