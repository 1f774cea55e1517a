"""DuckDB SQL equivalents of the evaluation queries."""

from lapsewatch.plans.shared_sql import snap_to_zero, number, roc_auc_sql

_VALID_PREDICTIONS = f"(SELECT * FROM prediction_log WHERE churn IS NOT NULL AND {number('score')} IS NOT NULL)"
_THRESHOLD_COUNTS = f"""(
    SELECT DISTINCT run_name, split_name, score,
        count(*) FILTER (churn = 1) OVER flagged AS caught, count(*) FILTER (churn = 0) OVER flagged AS false_alarms,
        count(*) FILTER (churn = 1) OVER whole AS churners, count(*) FILTER (churn = 0) OVER whole AS stayers
    FROM {_VALID_PREDICTIONS}
    WINDOW whole AS (PARTITION BY run_name, split_name), flagged AS (whole ORDER BY score DESC))"""

RUN_METRICS = f"""
WITH predicted AS (SELECT *, (score > 0.5)::INT AS guess FROM {_VALID_PREDICTIONS}),
classes AS (
    SELECT run_name, split_name, count(*) FILTER (churn = label) AS size,
        coalesce(avg((churn = label)::INT) FILTER (guess = label), 0) AS p,
        coalesce(avg((guess = label)::INT) FILTER (churn = label), 0) AS r
    FROM (SELECT *, unnest([0, 1]) AS label FROM predicted) GROUP BY run_name, split_name, label),
weighted AS (
    SELECT run_name, split_name, sum(size * p) / sum(size) AS weighted_precision,
        sum(size * r) / sum(size) AS weighted_recall,
        sum(if(p + r = 0, 0, size * 2 * p * r / (p + r))) / sum(size) AS weighted_f1
    FROM classes GROUP BY ALL)
SELECT run_name, split_name, count(*) AS n_rows,
    count(*) FILTER (guess = 1 AND churn = 1) AS tp, count(*) FILTER (guess = 1 AND churn = 0) AS fp,
    count(*) FILTER (guess = 0 AND churn = 0) AS tn, count(*) FILTER (guess = 0 AND churn = 1) AS fn,
    avg((guess = churn)::INT) AS accuracy, weighted_precision, weighted_recall, weighted_f1,
    avg(-ln(greatest(if(churn = 1, score, 1 - score), 1e-15))) AS log_loss
FROM predicted JOIN weighted USING (run_name, split_name) GROUP BY ALL"""

ROC_AUC = f"""
WITH areas AS {roc_auc_sql(_VALID_PREDICTIONS, "run_name, split_name")}
SELECT areas.*, {snap_to_zero("train.auc - areas.auc")} AS drop_from_train
FROM areas LEFT JOIN areas train ON train.run_name = areas.run_name AND train.split_name = 'train'"""

ROC_CURVE = f"""
WITH cut_offs AS {_THRESHOLD_COUNTS}
SELECT run_name, split_name, row_number() OVER (PARTITION BY run_name, split_name ORDER BY score DESC) AS point_no,
    score AS threshold, false_alarms / nullif(stayers, 0) AS fpr, caught / nullif(churners, 0) AS tpr
FROM cut_offs
UNION ALL
SELECT DISTINCT run_name, split_name, 0, NULL, 0 / nullif(stayers, 0), 0 / nullif(churners, 0) FROM cut_offs"""

LIFT_BY_DECILE = f"""
WITH ranked AS (
    SELECT *, (1 + 10 * (rank() OVER (whole ORDER BY score DESC) - 1) // count(*) OVER whole)::INT AS decile
    FROM {_VALID_PREDICTIONS} WINDOW whole AS (PARTITION BY run_name, split_name)),
tenths AS (
    SELECT run_name, split_name, decile, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned,
        avg(score) AS mean_score, avg(churn) AS churn_rate
    FROM ranked GROUP BY ALL)
SELECT *, churn_rate * sum(n_rows) OVER run / nullif(sum(n_churned) OVER run, 0) AS lift,
    sum(n_churned) OVER (run ORDER BY decile) / nullif(sum(n_churned) OVER run, 0) AS captured_share
FROM tenths WINDOW run AS (PARTITION BY run_name, split_name)"""

DECISION_THRESHOLD = f"""
WITH chosen AS (
    SELECT run_name, score AS threshold FROM {_THRESHOLD_COUNTS} WHERE split_name = 'test' AND churners > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_name ORDER BY 2 * caught / (caught + false_alarms + churners) DESC, score DESC))
SELECT run_name, split_name, threshold, count(*) FILTER (score >= threshold) AS n_flagged,
    count(*) FILTER (score >= threshold AND churn = 1) AS n_caught, count(*) FILTER (churn = 1) AS n_churned,
    n_caught / nullif(n_flagged, 0) AS churn_precision, n_caught / nullif(n_churned, 0) AS churn_recall,
    2 * n_caught / nullif(n_flagged + n_churned, 0) AS f1
FROM {_VALID_PREDICTIONS} JOIN chosen USING (run_name) GROUP BY run_name, split_name, threshold"""
