"""Tests for statistical operators: worked examples, approximation error bounds and brute-force calibration checks."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.columns import NUMERIC_FEATURES
from lapsewatch.jobs.run_records import apply_calibration, fit_calibration
from lapsewatch.operators import significance
from lapsewatch.operators.calibration import fit_isotonic_steps
from lapsewatch.operators.correlation import rank_correlations
from lapsewatch.operators.evaluation import ScoreRanking, filter_valid_predictions
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import churn_counts
from lapsewatch.operators.profiling import summarize
from lapsewatch.operators.sketches import estimate_active_users
from lapsewatch.plans import evaluation, evaluation_sql, retention, retention_sql, study
from lapsewatch.sources.schemas import PREDICTION_LOG
from lapsewatch.sources.tables import read_table
from tests.support import assert_same_rows, run_duckdb_query, make_df


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_two_class_df(spark, retained, churned, column="x", data_type="double"):
    records = [
        {column: x, "churn": label}
        for label, values in enumerate((retained, churned))
        for x in values
    ]
    return make_df(spark, {column: data_type, "churn": "int"}, records)


def test_quartiles_are_interpolated(spark):
    summary = summarize(
        make_two_class_df(spark, [1, 2, 3, 10], [None, math.nan]), ["x"]
    ).first()
    assert (summary.n_values, summary.p25, summary.p50, summary.p75) == (
        4,
        1.75,
        2.5,
        4.75,
    )


def test_mann_whitney_corrects_for_ties_and_continuity(spark):
    result = significance.mann_whitney(
        make_two_class_df(spark, [1, 2, 2, 3, 5], [2, 4, 5, 6]), ["x"]
    ).first()
    assert (result.u, result.z) == pytest.approx((4.5, 1.251086))
    assert result.p_value == pytest.approx(
        math.erfc(result.z / math.sqrt(2)), rel=1e-12
    )


def test_chi_square_applies_yates_correction(spark):
    df = make_two_class_df(
        spark, "a" * 10 + "b" * 30, "a" * 20 + "b" * 15, data_type="string"
    )
    result = significance.chi_square(df, ["x"]).first()
    assert (result.dof, result.chi2, result.p_value) == pytest.approx(
        (1, 6.752232, 0.009363), abs=1e-6
    )


def test_ranks_are_computed_after_dropping_incomplete_rows(spark):
    records = [
        {"x": x, "y": y, "flat": 1} for x, y in ((1, 1), (3, 2), (4, 9), (2, None))
    ]
    matrix = rank_correlations(
        make_df(spark, dict.fromkeys(records[0], "double"), records), list(records[0])
    )
    rho = {(row.feature_a, row.feature_b): row.rho for row in matrix.collect()}
    assert (rho["x", "y"], rho["y", "x"], rho["x", "flat"]) == (1.0, 1.0, None)


def test_auc_gives_half_credit_to_tied_scores(spark):
    assert (
        ScoreRanking.of(make_two_class_df(spark, [0.1, 0.5], [0.5, 0.9], "score"), [])
        .area()
        .first()
        .auc
        == 0.875
    )


def test_distributed_running_totals_match_window_functions(at_scale):
    df = at_scale.range(5000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key", "hash(id) AS at", "id % 5 AS n"
    )
    window = Window.partitionBy("key").orderBy(F.desc("at"))
    sums = {
        "n_through": F.sum("n").over(window),
        "n_total": F.sum("n").over(Window.partitionBy("key")),
    }
    expected = df.withColumns({"position": F.row_number().over(window), **sums})
    assert_same_rows(with_running_totals(df, ["key"], [F.desc("at")], ["n"]), expected)


def test_calibration_matches_isotonic_max_min_formula(spark, folder):
    fitted = evaluation.score_calibration(spark, folder).toPandas().sort_values("score")
    predictions = filter_valid_predictions(read_table(spark, folder, "prediction_log"))
    assert fitted.n_rows.sum() == predictions.where("split_name = 'test'").count()
    for _, run in fitted.groupby("run_name"):
        cum_rows, cum_churned = (
            np.concatenate([[0], run[name].cumsum()])
            for name in ("n_rows", "n_churned")
        )
        expected = [
            (
                (cum_churned[i:] - cum_churned[:i, None])
                / (cum_rows[i:] - cum_rows[:i, None])
            )
            .min(axis=1)
            .max()
            for i in range(1, len(run) + 1)
        ]
        np.testing.assert_allclose(run.calibrated, expected, atol=1e-12)


def test_multilevel_chunking_preserves_isotonic_fit(at_scale, data_dir):
    predictions = filter_valid_predictions(
        read_table(at_scale, data_dir, "prediction_log")
    )
    counts = predictions.groupBy("run_name", "score").agg(*churn_counts())
    chunked_fit = fit_isotonic_steps(counts, ["run_name"], chunk_size=40, fan_in=4)
    assert_same_rows(chunked_fit, fit_isotonic_steps(counts, ["run_name"]))


def test_saved_calibration_applies_step_function_to_new_scores(spark, tmp_path):
    outcomes = [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
    predictions = [
        {"run_name": "a", "split_name": "test", "score": score, "churn": label}
        for score, label in outcomes
    ]
    fit_calibration(make_df(spark, PREDICTION_LOG, predictions), str(tmp_path))
    expected = {("a", 0.0): 0.0, ("a", 0.39): 0.0, ("a", 0.4): 0.5, ("a", 1.0): 1.0}
    expected |= {("a", None): None, ("b", 0.5): None}
    new_predictions = make_df(
        spark,
        PREDICTION_LOG,
        [{"run_name": run, "score": score} for run, score in expected],
    )
    calibrated_rows = apply_calibration(new_predictions, str(tmp_path)).collect()
    assert {
        (row.run_name, row.score): row.calibrated for row in calibrated_rows
    } == expected


def test_approx_auc_bounds_are_tight_and_contain_exact_auc(spark, folder):
    exact = run_duckdb_query(folder, evaluation_sql.ROC_AUC).to_pandas()
    merged = evaluation.approx_roc_auc(spark, folder).toPandas().merge(exact)
    assert (
        len(merged) == len(exact)
        and (merged.auc.isna() == merged.approx_auc.isna()).all()
    )
    for row in merged.dropna(subset="auc").itertuples():
        assert all(
            row.auc_low - 1e-12 <= auc <= row.auc_high + 1e-12
            for auc in (row.auc, row.approx_auc)
        )
        assert row.auc_high - row.auc_low <= 0.01


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    panel = read_table(spark, folder, "guest_panel").toPandas()
    estimates = study.approx_feature_quantiles(spark, folder).collect()
    assert (
        len(estimates)
        == 5
        * (panel.groupby("ref_date")[list(NUMERIC_FEATURES)].count() > 0)
        .to_numpy()
        .sum()
    )
    for row in estimates:
        values = panel.loc[panel.ref_date == row.ref_date, row.feature].dropna()
        rank = len(values) * row.pct / 100
        tolerance = len(values) / 1000 + 1
        assert row.n_values == len(values) and row.estimate in set(values)
        assert (values < row.estimate).sum() <= rank + tolerance and (
            values <= row.estimate
        ).sum() >= rank - tolerance


def test_active_user_counts_are_exact_within_sketch_capacity(spark, folder):
    estimates = retention.approx_active_users(spark, folder).withColumnRenamed(
        "approx_users", "n_users"
    )
    assert_same_rows(
        estimates, run_duckdb_query(folder, retention_sql.EXACT_ACTIVE_USERS)
    )


def test_large_user_counts_are_within_tolerance_and_ignore_duplicates(spark):
    date_expr = "string(date_add(DATE '2024-01-01', int(id % 365))) AS review_date"
    reviews = spark.range(300_000).selectExpr(
        date_expr, "string(id DIV 2) AS user_id", "'h' AS hotel_id"
    )
    baseline, with_duplicates = (
        dict(
            estimate_active_users(df, ["2024-06-30", "2024-12-31"])
            .select("ref_date", "approx_users")
            .collect()
        )
        for df in (reviews, reviews.union(reviews.sample(0.5, seed=1)).repartition(5))
    )
    assert baseline == with_duplicates and max(baseline.values()) == pytest.approx(
        150_000, rel=0.04
    )


def test_bootstrap_matches_cluster_robust_standard_errors(spark, large_dir):
    panel = (
        read_table(spark, large_dir, "guest_panel")
        .where("year(ref_date) < 2025")
        .toPandas()
    )
    n_compared = 0
    for row in study.churn_rate_bootstrap(spark, large_dir).collect():
        group = panel[panel[row.feature] == row.category]
        assert (row.n_rows, row.churn_pct) == pytest.approx(
            (len(group), 100 * group.churn.mean())
        )
        assert 0 <= row.low_pct <= row.high_pct <= 100
        if 30 <= group.churn.sum() <= len(group) - 30:
            se = (
                100
                * np.linalg.norm(
                    (group.churn - group.churn.mean()).groupby(group.user_id).sum()
                )
                / len(group)
            )
            assert row.std_error == pytest.approx(se, rel=0.25)
            assert (
                se < row.churn_pct - row.low_pct < 3 * se
                and se < row.high_pct - row.churn_pct < 3 * se
            )
            n_compared += 1
    assert n_compared >= 10


def test_bootstrap_is_independent_of_physical_plan(spark, at_scale, awkward_dir):
    assert_same_rows(
        *(
            study.churn_rate_bootstrap(session, awkward_dir)
            for session in (spark, at_scale)
        )
    )
