"""DuckDB SQL equivalents of the scoring queries."""

from lapsewatch.columns import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS
from lapsewatch.plans import schedule
from lapsewatch.plans.labels_sql import LABELLED_TABLE_LEAK_FREE
from lapsewatch.plans.shared_sql import (
    DATED_REVIEWS,
    LATEST_SNAPSHOT,
    feature_book,
    number,
    roc_auc_sql,
    with_sentiment,
)

LATEST_MODEL = (
    "(SELECT * FROM model_registry ORDER BY model_version::HUGEINT DESC LIMIT 1)"
)


def decision_paths(
    relation: str, models: str = LATEST_MODEL, lost_inputs: tuple[str, ...] = ()
) -> str:
    """Build a subquery listing the nodes on each row's decision path in each model.

    Paths are traced once with all features, and once per feature in `lost_inputs` with that feature set to null.
    """
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {number(name)}" for name in NUMERIC_INPUTS
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in CATEGORICAL_INPUTS
    )
    return f"""(
    WITH RECURSIVE guests AS MATERIALIZED {with_sentiment(relation)},
    tree AS (SELECT model_version::BIGINT AS model_version, unnest(nodes, recursive := true) FROM {models}),
    scales AS (SELECT model_version::BIGINT AS model_version, unnest(inputs, recursive := true) FROM {models}),
    visits(row_id, lost, model_version, node_id, tested, score_before) AS (
        SELECT row_id, lost, unnest((SELECT list(model_version::BIGINT) FROM {models})), 0, NULL::TEXT, NULL::DOUBLE
        FROM (SELECT row_id, unnest({["", *lost_inputs]}) AS lost FROM guests)
        UNION ALL
        SELECT row_id, lost, model_version,
            if(threshold >= CASE
                WHEN category IS NOT NULL
                THEN (category IS NOT DISTINCT FROM CASE nullif(feature, lost) {categorical_cases} END)::INT
                ELSE (coalesce(CASE nullif(feature, lost) {numeric_cases} END, median) - low) / if(high = low, 1, high - low)
                END, left_node, right_node),
            feature, score
        FROM visits JOIN tree USING (model_version, node_id) JOIN guests USING (row_id)
        LEFT JOIN scales USING (model_version, feature)
        WHERE feature IS NOT NULL)
    SELECT visits.*, feature IS NULL AS is_leaf, score, ref_date, user_id, hotel_name, churn
    FROM visits JOIN tree USING (model_version, node_id) JOIN guests USING (row_id))"""


SCORE_LATEST_SNAPSHOT = f"SELECT user_id, score AS churn_score FROM {decision_paths(LATEST_SNAPSHOT)} WHERE is_leaf"

_UNLABELLED = f"""(
    SELECT book.*, user_id AS row_id, NULL::INT AS churn,
        (SELECT max(review_text) FROM {DATED_REVIEWS} own
         WHERE own.user_id = book.user_id AND own.review_date = book.review_date
            AND own.review_id IS NOT DISTINCT FROM book.review_id) AS review_text
    FROM {feature_book([schedule.LAST_OBSERVED_DAY])} book)"""

PERIODIC_CHURN_REFRESH = f"""
WITH unlabelled AS MATERIALIZED {_UNLABELLED}
SELECT ref_date, user_id, n_reviews, churn, current_score
FROM {feature_book([schedule.CURRENT_SNAPSHOT, schedule.LAST_OBSERVED_DAY])}
LEFT JOIN (SELECT ref_date, user_id, churn FROM ({LABELLED_TABLE_LEAK_FREE})) USING (ref_date, user_id)
LEFT JOIN (SELECT user_id, score AS current_score FROM {decision_paths("unlabelled")} WHERE is_leaf) USING (user_id)"""

SCORE_PREVIEW = f"{SCORE_LATEST_SNAPSHOT} ORDER BY churn_score DESC, user_id LIMIT 20"

TOP_RISK_GUESTS = f"""
SELECT hotel_name, (row_number() OVER (PARTITION BY hotel_name ORDER BY score DESC, user_id))::INT AS ranking,
    user_id, score AS churn_score, count(*) OVER (PARTITION BY hotel_name) AS n_guests
FROM {decision_paths(LATEST_SNAPSHOT)} WHERE is_leaf AND hotel_name IS NOT NULL QUALIFY ranking <= 20"""

SCORE_EXPLANATIONS = f"""
SELECT user_id, tested AS feature, count(*)::INT AS n_tests, round(sum(score - score_before), 9) AS contribution,
    churn_score
FROM (SELECT *, max(score) FILTER (is_leaf) OVER (PARTITION BY row_id) AS churn_score FROM {decision_paths(LATEST_SNAPSHOT)})
WHERE tested IS NOT NULL GROUP BY user_id, tested, churn_score"""

INPUT_ABLATION = f"""
WITH scored AS MATERIALIZED (SELECT * FROM {decision_paths(LATEST_SNAPSHOT, lost_inputs=MODEL_INPUTS)} WHERE is_leaf),
baseline AS (SELECT row_id, score AS unchanged FROM scored WHERE lost = '')
SELECT lost AS feature, count(*) FILTER (score <> unchanged) AS n_changed,
    avg(abs(score - unchanged)) AS mean_abs_change, auc
FROM scored JOIN baseline USING (row_id) JOIN {roc_auc_sql("scored", "lost")} USING (lost)
WHERE lost <> '' GROUP BY lost, auc"""

MODEL_VERSION_COMPARISON = f"""
WITH scored AS MATERIALIZED (SELECT * FROM {decision_paths(LATEST_SNAPSHOT, "model_registry")} WHERE is_leaf),
latest AS (
    SELECT row_id, max(model_version) AS latest_version, arg_max(score, model_version) > 0.5 AS latest_flag
    FROM scored GROUP BY row_id)
SELECT model_version, model_version = latest_version AS is_latest, count(*) AS n_rows, avg(score) AS mean_score,
    avg(((score > 0.5) = (churn = 1))::INT) AS accuracy, auc, count(*) FILTER ((score > 0.5) <> latest_flag) n_disagree
FROM scored JOIN latest USING (row_id) JOIN {roc_auc_sql("scored", "model_version")} USING (model_version)
GROUP BY model_version, latest_version, auc"""
