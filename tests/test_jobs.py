"""Tests for batch job outputs, idempotency and recovery after interruption."""

import sqlite3
from contextlib import closing
from datetime import date
from functools import partial

import pytest

from lapsewatch import cli
from lapsewatch.columns import SNAPSHOT_KEY
from lapsewatch.jobs import (
    book,
    end_to_end,
    ingest,
    labelling,
    refresh,
    run_records,
    scoring,
    study,
)
from lapsewatch.jobs.dated_sql import run_query_for_date, run_query_file
from lapsewatch.ml.registry import load_registry
from lapsewatch.operators.features import feature_book
from lapsewatch.plans import labels_sql, quality_sql, schedule, scoring_sql, study_sql
from lapsewatch.plans.models import churn_end_to_end
from lapsewatch.sources.keyed import KeyedTable
from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.schemas import (
    FEATURE_BOOK,
    REVIEW_EXPORTS,
    REVIEWS,
    SchemaError,
)
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.tables import (
    read_panel_and_lexicon,
    read_sources,
    read_table,
    read_tables,
)
from lapsewatch.sources.versions import VersionedStore, read_appended, read_published
from tests.support import (
    Stopped,
    assert_same_rows,
    with_read_counter,
    run_duckdb_query,
    make_df,
    fail_at_call,
)

DATES = [date(2023, 12, 31), date(2024, 6, 30), date(2024, 12, 31)]


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return read_sources(spark, awkward_dir)


def test_interrupted_backfill_resumes_without_recomputing_completed_dates(
    spark, sources, tmp_path
):
    path = str(tmp_path / "book")
    with fail_at_call(SnapshotTable, "replace", 2), pytest.raises(Stopped):
        book.load_snapshots(sources, path, DATES, "backfill", dates_per_scan=2)
    completed_files = set(SnapshotTable(spark, path).read().inputFiles())
    resumed = book.load_snapshots(sources, path, DATES, "backfill", dates_per_scan=2)
    assert completed_files < set(resumed.inputFiles())
    assert_same_rows(resumed, feature_book(sources, DATES))


def test_label_rebuild_respects_cutoff_and_is_idempotent(sources, tmp_path):
    book_path = str(tmp_path / "book")
    output_path = str(tmp_path / "labelled")
    book.load_snapshots(sources, book_path, DATES)
    first, second = (
        labelling.rebuild_follow_up_table(
            sources.reviews, book_path, output_path, DATES[2]
        )
        for _ in range(2)
    )
    assert {row.ref_date for row in second.collect()} == set(DATES[:2])
    assert_same_rows(second, first)


def test_file_import_is_idempotent(spark, awkward_dir, tmp_path):
    exports = read_table(spark, awkward_dir, "review_exports")
    path = str(tmp_path)
    ingest.import_exports(exports.where("file_name = 'a.csv'"), path)
    ingest.import_exports(exports, path)
    ingest.import_exports(
        exports.withColumn("record_id", exports.record_id + 1000), path
    )
    records = ingest.import_exports(exports, path)
    assert_same_rows(
        ingest.read_imported_reviews(spark, path),
        records.where("status = 'ok'").drop("record_id", "status"),
    )
    quarantine = read_appended(
        spark, path, {**REVIEW_EXPORTS, "reason": "string"}, "quarantine"
    )
    reasons = records.where("status <> 'ok'").selectExpr(
        "record_id", "status AS reason"
    )
    assert_same_rows(quarantine, exports.join(reasons, "record_id"))
    assert {row.reason for row in reasons.collect()} == {
        "bad_shape",
        "header",
        "bad_date",
        "bad_score",
    }


def test_validation_accepts_or_quarantines_every_review_and_is_idempotent(
    spark, sources, tmp_path
):
    for _ in range(2):
        ingest.run_review_validation(sources, str(tmp_path))
    valid_df = ingest.read_valid_reviews(spark, str(tmp_path))
    quarantine = read_published(spark, str(tmp_path), "quarantine")
    assert dict(valid_df.dtypes)["review_date"] == "date"
    with_string_dates = valid_df.withColumn(
        "review_date", valid_df.review_date.cast("string")
    )
    assert_same_rows(
        with_string_dates.unionByName(quarantine.drop("status")), sources.reviews
    )


def test_merge_tolerates_out_of_order_batches_replays_and_interruptions(
    spark, sources, awkward_dir, tmp_path
):
    path = str(tmp_path)
    for name, batch in list(ingest.iter_yearly_batches(sources.reviews))[:-4:-1]:
        ingest.merge_batch(batch, path, name)
    with fail_at_call(ingest, "append_batch", 2), pytest.raises(Stopped):
        ingest.merge_by_year(sources.reviews, path)
    merged = ingest.merge_by_year(sources.reviews, path)
    assert_same_rows(
        merged, run_duckdb_query(awkward_dir, quality_sql.MERGE_REVIEW_BATCHES)
    )
    null_key_df = sources.reviews.where("review_id IS NULL OR user_id IS NULL")
    assert_same_rows(read_appended(spark, f"{path}/quarantine", REVIEWS), null_key_df)


def test_merging_year_with_new_rows_does_not_double_count_existing_rows(
    sources, awkward_dir, tmp_path
):
    ingest.merge_by_year(
        sources.reviews.distinct().where("pmod(hash(*), 3) = 0"), str(tmp_path)
    )
    merged = ingest.merge_by_year(sources.reviews, str(tmp_path))
    assert_same_rows(
        merged, run_duckdb_query(awkward_dir, quality_sql.MERGE_REVIEW_BATCHES)
    )


@pytest.mark.parametrize("n_copies", [0, 2])
def test_batch_is_scanned_once_per_delivery(spark, tmp_path, n_copies):
    records = [{"review_id": "r", "user_id": "u"}, {"review_id": "r"}, {}] * n_copies
    path = str(tmp_path)
    batch, read_counter = with_read_counter(make_df(spark, REVIEWS, records))
    for n_deliveries in (1, 2):
        ingest.merge_batch(batch, path, "first")
        assert read_counter.value == n_deliveries * len(records)
    merged = (
        ingest.get_current_reviews_table(spark, path)
        .read()
        .select("review_id", "user_id", "n_deliveries")
    )
    assert merged.collect() == ([("r", "u", n_copies)] if n_copies else [])
    assert read_appended(spark, f"{path}/quarantine", REVIEWS).count() == 2 * n_copies


def test_failure_before_saving_batch_fingerprint_does_not_double_count(spark, tmp_path):
    batch = make_df(spark, REVIEWS, [{"review_id": "r", "user_id": "u"}] * 2)
    with fail_at_call(ProgressTracker, "mark", 1), pytest.raises(Stopped):
        ingest.merge_batch(batch, str(tmp_path), "first")
    ingest.merge_batch(batch, str(tmp_path), "first")
    assert ingest.get_current_reviews_table(spark, str(tmp_path)).read().select(
        "n_deliveries"
    ).collect() == [(2,)]


@pytest.mark.parametrize(
    "ending", ["; -- it's done", ";\n/* a; b */ ;\n-- c\n", " -- no semicolon"]
)
def test_query_supports_trailing_comments(sources, ending):
    assert run_query_for_date(
        f"SELECT '; --' -- why;\n{ending}", sources._asdict(), DATES[0]
    ).collect() == [("; --",)]


def test_refresh_repoints_table_names_only_on_success_and_is_idempotent(
    spark, sources, awkward_dir, tmp_path
):
    names = refresh.TableNames("our_book", "our_labels", "our_scores")
    static_tables = read_tables(
        spark, awkward_dir, "sentiment_lexicon", "model_registry"
    )
    run = partial(refresh.refresh, sources, *static_tables, str(tmp_path), names=names)
    run(date(2001, 12, 31))
    assert [
        spark.sql(f"SELECT * FROM {name}").toArrow().shape for name in names[:3]
    ] == [(0, 24), (0, 26), (0, 2)]
    run(schedule.CURRENT_SNAPSHOT)
    before = refresh.get_guest_status(spark, names).toArrow()
    with fail_at_call(refresh, "publish_scores", 1), pytest.raises(Stopped):
        run(schedule.LAST_OBSERVED_DAY)
    assert_same_rows(refresh.get_guest_status(spark, names), before)
    expected = run_duckdb_query(awkward_dir, scoring_sql.PERIODIC_CHURN_REFRESH)
    for _ in range(2):
        run(schedule.LAST_OBSERVED_DAY)
        assert_same_rows(refresh.get_guest_status(spark, names), expected)


def test_query_supports_ctes_braces_and_trailing_semicolon(spark, sources):
    sql = "WITH named AS (SELECT * FROM users WHERE user_id RLIKE 'g[0-9]{2}') SELECT :ref_date, '{é}' FROM named;\n"
    assert set(run_query_for_date(sql, sources._asdict(), "2024-02-29").collect()) == {
        (date(2024, 2, 29), "{é}")
    }
    assert not spark.catalog.tableExists("users")


def test_invalid_date_parameter_is_rejected_before_any_write(sources, tmp_path):
    # The SQL injection payload is synthetic test data.
    with pytest.raises(ValueError, match="expected a date"):
        run_query_file(
            "unread.sql",
            sources._asdict(),
            ["2024-12-31", "' OR 1=1 --"],
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_study_writes_all_report_tables(spark, awkward_dir, tmp_path):
    study.explore(*read_panel_and_lexicon(spark, awkward_dir), str(tmp_path))
    report = VersionedStore(spark, str(tmp_path)).latest()
    outputs_by_sql = {
        study_sql.COLUMN_PROFILE: report.read("columns"),
        study_sql.NUMERIC_SUMMARY: report.read("summary").where(
            "feature <> 'sentiment'"
        ),
        study_sql.EXPLORATORY_ANALYSIS: report.read("significance"),
        study_sql.SPEARMAN_MATRIX: report.read("correlations").where(
            "'sentiment' NOT IN (feature_a, feature_b)"
        ),
        study_sql.FOCUSED_SPEARMAN: report.read("focused_correlations"),
        study_sql.OVERALL_CHURN_RATE: report.read("overall_churn"),
        study_sql.CHURN_BY_SEGMENT: report.read("segment_churn"),
        study_sql.CRITICAL_ZONE: report.read("critical_zone"),
    }
    for sql, actual in outputs_by_sql.items():
        assert_same_rows(actual, run_duckdb_query(awkward_dir, sql))


@pytest.mark.parametrize(
    ("job", "dropped"),
    [
        (study.drop_empty_columns, {*study.ID_COLUMNS, "review_date", "avg_stars"}),
        (study.drop_redundant_features, {"n_reviews_365d", "n_hotels", "avg_stars"}),
    ],
)
def test_pruned_tables_contain_development_rows(
    spark, awkward_dir, tmp_path, job, dropped
):
    panel = read_table(spark, awkward_dir, "guest_panel")
    job(panel, str(tmp_path))
    assert_same_rows(
        read_published(spark, str(tmp_path)),
        panel.where("year(ref_date) < 2025").drop(*dropped),
    )


def test_record_metrics_overwrites_only_matching_run(spark, awkward_dir, tmp_path):
    predictions = read_table(spark, awkward_dir, "prediction_log")
    before = run_records.record_metrics(predictions, str(tmp_path))
    after = run_records.record_metrics(
        predictions.where("run_name = 'smooth' AND split_name = 'oot'"), str(tmp_path)
    )
    assert_same_rows(after, before.where("run_name <> 'smooth' OR split_name = 'oot'"))


def test_scoring_raises_on_missing_model_or_input_column(spark, awkward_dir, tmp_path):
    panel, lexicon = read_panel_and_lexicon(spark, awkward_dir)
    path = str(tmp_path)
    registry = read_table(spark, awkward_dir, "model_registry")
    with pytest.raises(LookupError, match="registry is empty"):
        scoring.publish_scores(panel, lexicon, load_registry(spark, path), path)
    with pytest.raises(SchemaError, match="avg_comfort is missing"):
        scoring.publish_scores(panel.drop("avg_comfort"), lexicon, registry, path)
    assert (
        scoring.preview_top_scores(
            scoring.publish_scores(panel.drop("churn"), lexicon, registry, path)
        ).count()
        == 20
    )


def test_run_interrupted_before_and_after_training_matches_uninterrupted_run(
    spark, data_dir, tmp_path
):
    inputs = (
        read_sources(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
    args = (
        *inputs,
        str(tmp_path),
        schedule.YEAR_ENDS,
        schedule.LAST_OBSERVED_DAY,
        "january",
    )
    for stage in ("train_and_publish", "publish_scores"):
        with fail_at_call(end_to_end, stage, 1), pytest.raises(Stopped):
            end_to_end.run_all_stages(*args)
    resumed = end_to_end.run_all_stages(*args)

    assert_same_rows(resumed, churn_end_to_end(spark, data_dir))
    assert [
        len(VersionedStore(spark, str(tmp_path / name)).versions())
        for name in ("labelled", "models")
    ] == [1, 1]
    latest_snapshot_sql = f"""SELECT ref_date, user_id, n_reviews, churn, 1 AS model_version
        FROM ({labels_sql.LABELLED_TABLE_LEAK_FREE}) QUALIFY ref_date = max(ref_date) OVER ()"""
    assert_same_rows(
        resumed.drop("churn_score"), run_duckdb_query(data_dir, latest_snapshot_sql)
    )


def test_cli_runs_each_stage_separately_from_sqlite_source(
    spark, tiny_dir, tmp_path, capsys
):
    sqlite_path = tmp_path / "booking.sqlite"
    data_path = tmp_path / "data"
    with closing(sqlite3.connect(sqlite_path)) as connection:
        for name, df in read_sources(spark, tiny_dir)._asdict().items():
            df.drop("loaded_at").toPandas().to_sql(name, connection, index=False)
    read_table(spark, tiny_dir, "sentiment_lexicon").write.parquet(
        f"{data_path}/sentiment_lexicon.parquet"
    )
    date_args = "--dates 2021-01-01..2026-12-31/12"
    store_args = f"--labelled {tmp_path}/labelled --models {tmp_path}/models"
    for command in (
        f"import-sqlite --file {sqlite_path}",
        f"load-snapshots --book {tmp_path}/book {date_args}",
        f"label --book {tmp_path}/book --output {tmp_path}/labelled {date_args} --last-day 2026-12-31",
        f"train {store_args} --numeric sentiment recency_days --categorical city --max-bins 64",
        f"score {store_args} --output {tmp_path}/scores --view scores_by_command",
        f"stream snapshot --incoming {data_path}/reviews.parquet --output {tmp_path}/live --date 2025-12-31",
        f"query recency_features --output {tmp_path}/recency",
    ):
        cli.main([*command.split(), "--data", str(data_path)])

    labelled = read_published(spark, f"{tmp_path}/labelled")
    assert_same_rows(
        labelled, run_duckdb_query(tiny_dir, labels_sql.LABELLED_TABLE_LEAK_FREE)
    )
    assert_same_rows(
        spark.table("scores_by_command"), read_published(spark, f"{tmp_path}/scores")
    )
    assert (
        read_published(spark, f"{tmp_path}/scores").count()
        == labelled.where("year(ref_date) = 2025").count()
    )
    batch_snapshot = SnapshotTable(spark, f"{tmp_path}/book").read(["2025-12-31"])
    assert_same_rows(
        KeyedTable(spark, f"{tmp_path}/live", FEATURE_BOOK, SNAPSHOT_KEY).read(),
        batch_snapshot,
    )
    assert spark.read.parquet(f"{tmp_path}/recency").columns == [
        "user_id",
        "recency_days",
    ]
    assert "churn_score" in capsys.readouterr().out
