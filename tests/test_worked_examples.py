"""Tests that check queries on small synthetic inputs against hand-calculated results."""

import math
from datetime import UTC, date, datetime

import pytest

from lapsewatch.columns import NUMERIC_INPUTS
from lapsewatch.plans import evaluation, labels, retention, scoring, study
from tests.support import write_inputs

OLD, NEW = date(2024, 12, 31), date(2025, 12, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its rows as sorted tuples."""

    def run_query(query, **tables):
        result = query(spark, write_inputs(tmp_path, **tables)).toArrow()
        return sorted(zip(*result.to_pydict().values()))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def reviews(**dates_by_user):
    return [
        {"user_id": user, "review_date": review_date}
        for user, dates in dates_by_user.items()
        for review_date in dates.split()
    ]


def make_panel_rows(ref_date, **columns):
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return [
        {"ref_date": ref_date, "user_id": f"g{i}", "churn": 0, **row}
        for i, row in enumerate(rows)
    ]


def make_prediction_log(split_name, *outcomes):
    return [
        {"run_name": "r", "split_name": split_name, "score": score, "churn": churn}
        for score, churn in outcomes
    ]


def test_dormant_users(run):
    review_rows = reviews(
        edge="2024-12-31 2024-12-31",
        gone="2024-12-30",
        today="2025-12-31",
        back="2026-12-31",
    )
    review_rows += reviews(late="2027-01-01", stranger="2020-01-01")
    users = [
        {"user_id": user}
        for user in ("edge", "edge", "gone", "today", "back", "late", None)
    ]
    assert run(retention.dormant_users, reviews=review_rows, users=users) == [
        ("edge", date(2024, 12, 31), 2, "churned"),
        ("gone", date(2024, 12, 30), 1, "long_gone"),
        ("late", None, 0, "never_active"),
        ("today", date(2025, 12, 31), 1, "churned"),
    ]


def test_churn_trend_by_horizon(run):
    """The review on 29 September is 91 days after the end of June, just outside the 90-day horizon."""
    rows = run(
        retention.churn_trend_by_horizon,
        reviews=reviews(a="2026-06-29 2026-09-29", b="2026-06-30"),
    )
    assert rows == [
        (date(2026, 6, 30), 90, 1, 1, 100.0),
        (date(2026, 6, 30), 180, 1, 0, 0.0),
        (date(2026, 7, 31), 90, 2, 1, 50.0),
        (date(2026, 8, 31), 90, 2, 1, 50.0),
        (date(2026, 9, 30), 90, 2, 2, 100.0),
    ]


def test_user_lifecycle_flows(run):
    """2 October is 90 days before year end, and 1 October is 91 days before."""
    assert run(
        retention.user_lifecycle_flows,
        reviews=reviews(a="2025-10-02", b="2025-10-01 2026-12-30"),
    ) == [
        (date(2025, 12, 31), "unseen", "cooling", 1),
        (date(2025, 12, 31), "unseen", "recent", 1),
        (date(2026, 3, 31), "cooling", "cooling", 1),
        (date(2026, 3, 31), "recent", "cooling", 1),
        (date(2026, 6, 30), "cooling", "cooling", 2),
        (date(2026, 9, 30), "cooling", "cooling", 2),
        (date(2026, 12, 31), "cooling", "lapsed", 1),
        (date(2026, 12, 31), "cooling", "recent", 1),
    ]


def test_cohort_retention(run):
    review_rows = reviews(
        a="2021-01-01 2022-01-01 2022-02-01",
        b="2021-03-31 2022-03-30 2027-01-01",
        c="2021-04-01",
    )
    assert run(retention.cohort_retention, reviews=review_rows) == [
        (date(2021, 1, 1), 0, 2, 2, 100.0),
        (date(2021, 1, 1), 1, 1, 2, 50.0),
        (date(2021, 4, 1), 0, 1, 1, 100.0),
    ]


def test_return_time_survival(run):
    """Returns occur after 10 and 15 days, and two intervals are right-censored at 5 and 12 days."""
    review_rows = reviews(
        a="2026-12-01 2026-12-11 2026-12-11 2026-12-26",
        b="2026-12-19",
        untyped="2026-01-01 2026-01-02",
    )
    users = [
        {"user_id": user, "traveller_type": traveller_type}
        for user, traveller_type in zip("aab", ["Couple", "Solo", "Solo"])
    ]
    rows = run(retention.return_time_survival, reviews=review_rows, users=users)
    assert rows == approx_rows(("Solo", 10, 3, 1, 2 / 3), ("Solo", 15, 1, 1, 0.0))


def test_hotel_defection(run):
    next_hotels = {
        "loyal": ["inn", "spa"],
        "both": ["spa", "spa", "lodge"],
        "nowhere": [None],
        "gone": [],
    }
    review_rows = [
        {"user_id": user, "review_date": "2025-06-01", "hotel_id": "inn"}
        for user in next_hotels
    ]
    review_rows += [
        {"user_id": user, "review_date": "2025-12-31", "hotel_id": hotel}
        for user in next_hotels
        for hotel in next_hotels[user]
    ]
    assert run(retention.hotel_defection, reviews=review_rows) == [
        (NEW, "inn", 4, 1, 2, 1, "lodge", 1)
    ]


def test_label_restatement(run):
    cutoff = datetime(2027, 1, 1, tzinfo=UTC)
    load_times = {
        "in_time": datetime(2026, 12, 31, 23, 59, 59, tzinfo=UTC),
        "late": cutoff,
        "unknown": None,
    }
    review_rows = reviews(**dict.fromkeys([*load_times, "silent"], "2025-06-01"))
    review_rows += [
        {"user_id": user, "review_date": "2026-12-31", "loaded_at": loaded_at}
        for user, loaded_at in load_times.items()
    ]
    rows = run(labels.label_restatement, reviews=review_rows)
    assert rows == [
        (NEW, "late", 0, cutoff),
        (NEW, "silent", 1, None),
        (NEW, "unknown", 0, None),
    ]


def test_feature_drift(run):
    """The baseline review counts give five bin edges at 1 and four at 2, so 1, 2 and 3 fall into three bins."""
    rows = make_panel_rows(OLD, n_reviews=[1, 2], age_group="ab") + make_panel_rows(
        NEW, n_reviews=[1, 2, 2, 3], age_group="aaab"
    )
    drift = {
        feature: metrics
        for feature, *metrics in run(study.feature_drift, guest_panel=rows)
    }
    assert drift["n_reviews"] == pytest.approx(
        [3, 0.25 * math.log(2) + 0.2499 * math.log(2500), 1]
    )
    assert drift["age_group"] == pytest.approx(
        [2, 0.25 * math.log(1.5) + 0.25 * math.log(2), 0]
    )
    assert drift["avg_overall"] == drift["hotel_name"] == [1, 0.0, 0]


def test_best_churn_cutoffs(run):
    """Splitting off either end gives a Gini gain of 1/2 - 3/4 * 4/9; the tie goes to the lower threshold."""
    rows = make_panel_rows(
        OLD,
        recency_days=[1, 2, 4, 8, math.nan],
        churn=[0, 1, 1, 0, 1],
        n_hotels=[1] * 5,
    )
    cutoffs = run(
        study.best_churn_cutoffs,
        guest_panel=rows + make_panel_rows(NEW, recency_days=[3]),
    )
    assert cutoffs == approx_rows(("recency_days", 1.5, 1 / 6, 1, 3, 0, 2))


def test_lift_by_decile(run):
    """The four valid rows are outscored by zero, one or three rows, which gives deciles 1, 3 and 8."""
    predictions = make_prediction_log(
        "test", (0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (None, 1), (0.7, None)
    )
    assert run(evaluation.lift_by_decile, prediction_log=predictions) == approx_rows(
        ("r", "test", 1, 1, 1, 0.9, 1.0, 2.0, 0.5),
        ("r", "test", 3, 2, 1, 0.5, 0.5, 1.0, 1.0),
        ("r", "test", 8, 1, 0, 0.1, 0.0, 0.0, 1.0),
    )


def test_decision_threshold(run):
    """Thresholds 0.9 and 0.2 both give an F1 of 2/3 on the test split; the tie goes to the higher threshold."""
    predictions = make_prediction_log(
        "test", (0.9, 1), (0.6, 0), (0.4, 0), (0.2, 1)
    ) + make_prediction_log("oot", (0.8, 1))
    assert run(
        evaluation.decision_threshold, prediction_log=predictions
    ) == approx_rows(
        ("r", "oot", 0.9, 0, 0, 1, None, 0.0, 0.0),
        ("r", "test", 0.9, 1, 1, 2, 1.0, 0.5, 2 / 3),
    )


@pytest.fixture
def scored_tables():
    """Provide scoring inputs with a tree that splits on n_reviews <= 5, hotel_name == "Inn", then n_reviews <= 2."""
    splits = {
        0: ("n_reviews", None, 0.5, 1, 2),
        1: ("hotel_name", "Inn", 0.5, 3, 4),
        4: ("n_reviews", None, 0.2, 5, 6),
    }
    fields = ("feature", "category", "threshold", "left_node", "right_node")
    scores = [0.5, 0.6, 0.1, 0.4, 0.7, 0.9, 0.3]
    nodes = [
        {
            "node_id": node_id,
            "score": score,
            **dict(zip(fields, splits.get(node_id, ()))),
        }
        for node_id, score in enumerate(scores)
    ]
    feature_stats = [
        {"feature": name, "median": 4.0, "low": 0.0, "high": 10.0}
        for name in NUMERIC_INPUTS
    ]
    return {
        "model_registry": [
            {"model_version": "1", "inputs": feature_stats, "nodes": nodes}
        ],
        "guest_panel": make_panel_rows(
            NEW, n_reviews=[1, 9], hotel_name=["Inn", "Spa"], churn=[1, 0]
        ),
        "sentiment_lexicon": [],
    }


def test_score_explanations(run, scored_tables):
    assert run(scoring.score_explanations, **scored_tables) == approx_rows(
        ("g0", "hotel_name", 1, 0.1, 0.9),
        ("g0", "n_reviews", 2, 0.3, 0.9),
        ("g1", "n_reviews", 1, -0.4, 0.1),
    )


def test_input_ablation(run, scored_tables):
    """Ablating n_reviews changes scores 0.9 and 0.1 to 0.3 and 0.4. Ablating hotel_name changes 0.9 to 0.4."""
    effects = {
        feature: metrics
        for feature, *metrics in run(scoring.input_ablation, **scored_tables)
    }
    assert effects.pop("n_reviews") == pytest.approx([2, 0.45, 0.0])
    assert effects.pop("hotel_name") == pytest.approx([1, 0.25, 1.0])
    assert list(effects.values()) == [[0, 0.0, 1.0]] * 8
