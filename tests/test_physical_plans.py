"""Tests for the physical plan properties required to run at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lapsewatch.jobs.book import load_snapshots
from lapsewatch.jobs.scoring import newest_scores
from lapsewatch.operators import joins
from lapsewatch.operators.correlation import rank_correlations
from lapsewatch.operators.features import feature_book
from lapsewatch.operators.labels import (
    build_follow_up_table,
    deduplicate_by_review,
    with_follow_up,
)
from lapsewatch.plans import (
    features,
    labels,
    labels_sql,
    retention,
    schedule,
    scoring,
    sentiment,
    study,
)
from lapsewatch.runtime import materialize
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.tables import read_sources, read_tables
from tests.support import assert_same_rows, run_duckdb_query, get_executed_plan


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_snapshots_share_one_scan_with_predicate_pushdown_and_column_pruning(
    session, tiny_dir
):
    plan = get_executed_plan(
        feature_book(read_sources(session, tiny_dir), schedule.QUARTER_ENDS)
    )
    (scan,) = find_table_scans(plan, "reviews")
    assert (
        "GreaterThanOrEqual(review_date,2020-03-31)" in scan
        and "LessThanOrEqual(review_date,2026-12-30)" in scan
    )
    assert "review_text" not in scan and "Expand" not in plan


def test_overlapping_snapshots_do_not_reshuffle_reviews_or_partial_aggregates(
    at_scale, tiny_dir
):
    plan = get_executed_plan(
        feature_book(read_sources(at_scale, tiny_dir), schedule.QUARTER_ENDS)
    )
    assert "hashpartitioning(ref_date" not in plan
    assert "Exchange" not in plan[: plan.rindex("Aggregate(keys=[ref_date")]


def test_labelled_table_is_complete_when_skewed_users_are_aggregated_separately(
    at_scale, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    with mock.patch.object(
        SnapshotTable, "replace", autospec=True, side_effect=SnapshotTable.replace
    ) as replace_spy:
        labelled = labels.labelled_table_rebuild(at_scale, awkward_dir)
    assert_same_rows(
        labelled, run_duckdb_query(awkward_dir, labels_sql.LABELLED_TABLE_REBUILD)
    )
    plan = get_executed_plan(replace_spy.call_args.args[1])
    assert "Union" in plan and plan.count("Exchange hashpartitioning(ref_date") == 1


def test_single_snapshot_read_scans_only_its_partition(session, tiny_dir, tmp_path):
    table = SnapshotTable(session, str(tmp_path / "book"))
    load_snapshots(read_sources(session, tiny_dir), table.path, schedule.YEAR_ENDS)
    assert {
        file.split("/")[-2] for file in table.read(["2025-12-31"]).inputFiles()
    } == {"day=2025-12-31"}


def test_scoring_runs_in_one_stage_over_latest_snapshot(session, tiny_dir):
    inputs = read_tables(
        session, tiny_dir, "guest_panel", "sentiment_lexicon", "model_registry"
    )
    plan = get_executed_plan(newest_scores(*inputs).select("user_id", "churn_score"))
    (scan,) = find_table_scans(plan, "guest_panel")
    assert "EqualTo(ref_date,2025-12-31)" in scan and "tenure_days" not in scan
    assert "Exchange" not in plan and "Python" not in plan


def test_sentiment_is_computed_once_per_row_not_per_tree_level(session, tiny_dir):
    inputs = read_tables(
        session, tiny_dir, "guest_panel", "sentiment_lexicon", "model_registry"
    )
    plan = get_executed_plan(newest_scores(*inputs).select("churn_score"))
    (traversal_line,) = (line for line in plan.splitlines() if "left_step" in line)
    assert plan.count("regexp_extract_all") == 1
    assert (
        "regexp_extract_all" not in traversal_line[traversal_line.index(".category") :]
    )


@pytest.mark.parametrize(
    "query",
    [
        features.satisfaction_features,
        labels.cohort_labels,
        labels.label_preview,
        labels.point_in_time_features,
        retention.churn_trend_by_horizon,
        sentiment.text_leakage_audit,
        sentiment.churn_words,
        study.spearman_matrix,
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(at_scale, tiny_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_executed_plan(query(at_scale, tiny_dir)),
    )


def test_review_text_is_pruned_from_follow_up_selection_and_shuffled_once(
    session, tiny_dir
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = read_sources(session, tiny_dir)
    with mock.patch(
        "lapsewatch.operators.labels.materialize", side_effect=materialize
    ) as materialize_spy:
        labelled = with_follow_up(
            feature_book(sources, schedule.YEAR_ENDS),
            sources.reviews,
            schedule.YEAR_ENDS,
        )
    assert "review_text" not in get_executed_plan(*materialize_spy.call_args.args)
    plan = get_executed_plan(labelled)
    assert len(find_table_scans(plan, "reviews")) == 1
    # One shuffle each for the review text, the selected follow-up keys and the labelled rows.
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(follow_up") == 3
    )


def test_labelling_shuffles_wide_feature_rows_once(at_scale, awkward_dir):
    sources = read_sources(at_scale, awkward_dir)
    ref_dates = schedule.HALF_YEAR_ENDS
    features_df = materialize(feature_book(sources, ref_dates))
    features_df = materialize(
        features_df.union(features_df).union(
            features_df.withColumn("user_id", F.lit(None)).limit(1)
        )
    )
    with mock.patch(
        "lapsewatch.operators.labels.materialize", side_effect=materialize
    ) as materialize_spy:
        labelled = build_follow_up_table(features_df, sources.reviews, ref_dates)
    assert "avg_overall" not in materialize_spy.call_args.args[0].columns
    plan = get_executed_plan(labelled)
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    assert_same_rows(
        labelled,
        with_follow_up(
            deduplicate_by_review(features_df), sources.reviews, ref_dates
        ).toArrow(),
    )


def test_rank_lookups_use_constant_shuffle_count_and_do_not_shuffle_hot_keys(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = [
        f"if(id % 3 = 0, 0, if(id % 7 = {i}, NULL, hash(id div {i + 1}))) AS x{i}"
        for i in range(6)
    ]
    df = session.range(60_000).selectExpr(*columns)
    expected = rank_correlations(df, df.columns).toArrow()
    with mock.patch.object(joins, "MAX_DIMENSION_BYTES", 0):
        subset_df, full_df = (
            rank_correlations(df, df.columns[:n_features]) for n_features in (2, 6)
        )
    assert_same_rows(full_df, expected)
    plan = get_executed_plan(full_df)
    assert (
        plan.count("Exchange hashpartitioning")
        == get_executed_plan(subset_df).count("Exchange hashpartitioning")
        == 3
    )
    assert plan.count("SortMergeJoin") == 1 and re.search(
        r"SortMergeJoin[\s\S]*BroadcastHashJoin.*LeftAnti", plan
    )


def test_top_risk_guests_applies_group_limit_before_shuffle(session, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(scoring.top_risk_guests(session, tiny_dir)),
    )


@pytest.mark.parametrize("join", [joins.lookup_join, joins.dimension_join])
def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(
    session, monkeypatch, join
):
    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    df = session.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = join(df, df.groupBy("key").count(), ["key"], "left")
    result = joined.select("*", F.spark_partition_id().alias("task")).toPandas()
    hot_rows_per_task = result.task[result.key == 0].value_counts()
    assert (
        len(result) == 300_000
        and hot_rows_per_task.sum() == 100_000
        and hot_rows_per_task.max() < 30_000
    )
