"""Tests that streaming jobs recover from failures and handle late-arriving data."""

from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.operators.timeline import filter_by_date
from lapsewatch.plans import schedule, streams_sql
from lapsewatch.sources.keyed import KeyedTable
from lapsewatch.sources.schemas import INPUT_TABLES, REVIEWS
from lapsewatch.sources.tables import Sources, read_table, read_tables
from lapsewatch.sources.versions import read_appended
from lapsewatch.streaming import ingest, trackers
from lapsewatch.streaming.feeds import read_file_stream, replay_as_stream
from tests.support import assert_same_rows, run_duckdb_query, make_df, fail_at_call

LAST_DAY = schedule.LAST_OBSERVED_DAY
JOBS = {
    "review_ingest": lambda stream, read_static, path: ingest.review_ingest(
        stream, path
    ),
    "feature_book": lambda stream, read_static, path: trackers.build_snapshot_job(
        Sources(stream, *read_static("hotels", "users")), LAST_DAY, path
    ),
    "churn_labels": lambda stream, read_static, path: trackers.build_labels_job(
        stream, schedule.LABELLED_YEAR_ENDS, path
    ),
    "activity_spells": lambda stream, read_static, path: trackers.build_activity_sessions_job(
        stream, LAST_DAY, path
    ),
    "hotel_sentiment": lambda stream, read_static, path: trackers.build_hotel_sentiment_job(
        stream, *read_static("sentiment_lexicon"), path
    ),
    "scoring": lambda stream, read_static, path: trackers.build_scoring_job(
        stream, *read_static("sentiment_lexicon", "model_registry"), path
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_retry_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    source_table = "guest_panel" if name == "scoring" else "reviews"
    stream = replay_as_stream(
        read_table(spark, awkward_dir, source_table),
        INPUT_TABLES[source_table],
        str(tmp_path / "in"),
        n_batches=4,
    )
    job = JOBS[name](
        stream,
        lambda *table_names: read_tables(spark, awkward_dir, *table_names),
        str(tmp_path / "out"),
    )
    write_step = (
        (ingest, "append_new_reviews")
        if name == "review_ingest"
        else (KeyedTable, "_publish")
    )
    with (
        fail_at_call(*write_step, 2, after=True),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        job.catch_up()
    expected = run_duckdb_query(
        awkward_dir, getattr(streams_sql, f"STREAM_{name.upper()}")
    )
    assert_same_rows(job.catch_up().select(expected.column_names), expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends one user's reviews for the given dates and returns the full input stream."""

    def append_reviews(*review_dates):
        reviews_df = make_df(
            spark,
            REVIEWS,
            [
                {"user_id": "u", "review_date": review_date}
                for review_date in review_dates
            ],
        )
        reviews_df.write.parquet(str(tmp_path / "in"), mode="append")
        return read_file_stream(spark, str(tmp_path / "in"), REVIEWS)

    return append_reviews


def test_late_review_merges_two_activity_sessions(deliver, tmp_path):
    job = trackers.build_activity_sessions_job(
        deliver("2021-01-01", "2022-06-01"), LAST_DAY, str(tmp_path / "out")
    )
    assert job.catch_up().count() == 2
    deliver("2021-09-01")
    assert job.catch_up().collect() == [
        ("u", date(2021, 1, 1), date(2022, 6, 1), 3, True, None)
    ]


def test_late_reviews_correct_churn_label_and_backfill_earlier_label(deliver, tmp_path):
    job = trackers.build_labels_job(
        deliver("2023-03-01"), ["2022-12-31", "2023-12-31"], str(tmp_path / "out")
    )
    assert {row.ref_date.year: row.churn for row in job.catch_up().collect()} == {
        2023: 1
    }
    deliver("2022-03-01", "2024-03-01")
    assert {row.ref_date.year: row.churn for row in job.catch_up().collect()} == {
        2022: 0,
        2023: 0,
    }


def test_ingest_does_not_materialize_first_batch_or_collect_review_years(
    at_scale, tmp_path
):
    path = str(tmp_path / "reviews")
    review = {"review_date": "2024-02-29"}
    first_batch = make_df(
        at_scale,
        REVIEWS,
        [review, review, {**review, "score_overall": float("nan")}, {}],
    )
    second_batch = make_df(
        at_scale,
        REVIEWS,
        [review, {**review, "review_text": ""}, {"review_date": "2021-01-01"}],
    )
    with (
        mock.patch.object(
            ingest, "materialize", wraps=ingest.materialize
        ) as materialize_spy,
        mock.patch.object(
            type(first_batch),
            "collect",
            autospec=True,
            side_effect=type(first_batch).collect,
        ) as collect_spy,
    ):
        for batch in (first_batch, second_batch):
            ingest.append_new_reviews(batch, path)
    assert materialize_spy.call_count == 1
    assert ["review_year"] not in [
        call.args[0].columns for call in collect_spy.call_args_list
    ]
    stored_df = (
        at_scale.read.parquet(path)
        .select("review_year", "review_text")
        .orderBy("review_year", "review_text")
    )
    assert stored_df.collect() == [(2021, None), (2024, None), (2024, "")]


def test_ingest_handles_batches_without_valid_dates_or_new_rows(deliver, tmp_path):
    job = ingest.review_ingest(deliver(None), str(tmp_path / "out"))
    assert job.catch_up().count() == 0
    for review_dates in (["2024-01-01"] * 2, ["2023-02-29"], [], ["2024-01-01"]):
        deliver(*review_dates)
        assert job.catch_up().select("review_date").collect() == [(date(2024, 1, 1),)]


def test_ingest_quarantines_all_invalid_date_rows_unchanged(
    spark, awkward_dir, tmp_path
):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    ingest.review_ingest(
        replay_as_stream(reviews_df, REVIEWS, str(tmp_path / "in")),
        str(tmp_path / "out"),
    ).catch_up()
    quarantine_df = read_appended(spark, str(tmp_path / "out" / "quarantine"), REVIEWS)
    assert (
        quarantine_df.count()
        == reviews_df.count() - filter_by_date(reviews_df).count()
        > 0
    )
    assert (
        quarantine_df.exceptAll(reviews_df).count()
        == filter_by_date(quarantine_df).count()
        == 0
    )
