"""DuckDB SQL for the study queries."""

from collections.abc import Sequence

from lapsewatch.columns import (
    CATEGORICAL_FEATURES,
    CATEGORICAL_INPUTS,
    LABEL,
    MEAN_RATINGS,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    STORED_NUMERIC_INPUTS,
)
from lapsewatch.plans.shared_sql import (
    CHURN_RATE,
    DEVELOPMENT_ROWS,
    unpivot_categorical_sql,
    snap_to_zero,
    number,
    unpivot_numeric_sql,
    with_sentiment,
)
from lapsewatch.sources.schemas import LABELLED_TABLE

_BASE_CHURN_PCT = f"(SELECT 100 * sum(churn) / count(*) FROM {DEVELOPMENT_ROWS})"
_FOCUSED_COLUMNS = (
    "recency_days",
    "n_reviews",
    *MEAN_RATINGS,
    "avg_value_for_money",
    "tenure_days",
    "sentiment",
    LABEL,
)


def _chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square survival function (upper-tail probability).

    Uses a recurrence that adds two degrees of freedom per step, starting from zero or one. The base case
    for one degree of freedom uses a power series for small values and a continued fraction for large ones.
    """
    x = f"({statistic} / 2)"

    def series_sum_sql(doubled_exponents: str) -> str:
        term = (
            f"exp(twice / 2 * ln(greatest({x}, 1e-300)) - {x} - lgamma(twice / 2 + 1))"
        )
        return f"coalesce(list_sum(list_transform({doubled_exponents}, lambda twice: {term})), 0)"

    fraction = f"list_reduce(range(400, 0, -1)::DOUBLE[], lambda rest, k: sqrt({x}) + k / 2 / rest)"
    one_dof_tail = f"if({x} < 2, 1 - {series_sum_sql('range(1, 200, 2)')}, exp(-{x}) / sqrt(pi()) / {fraction})"
    return f"least(1, if({dof} % 2 = 1, {one_dof_tail}, 0) + {series_sum_sql(f'range({dof} % 2, {dof}, 2)')})"


def _mann_whitney_sql(relation: str, features: Sequence[str]) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY feature, value) AS tied,
            rank() OVER (PARTITION BY feature ORDER BY value) AS first_rank
        FROM {unpivot_numeric_sql(relation, features)}),
    sums AS (
        SELECT feature, count(*) FILTER (churn = 0) AS n0, count(*) FILTER (churn = 1) AS n1, count(*) AS n,
            sum(first_rank + (tied - 1) / 2) FILTER (churn = 0) - n0 * (n0 + 1) / 2 AS u,
            sum(tied * tied - 1) AS ties, min(value) < max(value) AS varies
        FROM ranked GROUP BY feature),
    scores AS (
        SELECT feature, n0, n1, u, CASE WHEN varies
            THEN (abs(u - n0 * n1 / 2) - 0.5) / sqrt(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
        FROM sums WHERE n0 > 0 AND n1 > 0)
    SELECT * REPLACE ({snap_to_zero("p_value", "1e-300")} AS p_value) FROM (
        SELECT *, CASE WHEN z <= 0 THEN 1 WHEN z > 0 THEN {_chi_square_p_value_sql("z * z", "1")} END AS p_value
        FROM scores)"""


def _spearman_sql(relation: str, features: Sequence[str]) -> str:
    mid_ranks = ", ".join(
        f"""rank() OVER (PARTITION BY feature_a, feature_b ORDER BY {column})
            + (count(*) OVER (PARTITION BY feature_a, feature_b, {column}) - 1) / 2 AS rank_{column}"""
        for column in "xy"
    )
    return f"""
    WITH long_form AS MATERIALIZED {unpivot_numeric_sql(relation, features)},
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
        FROM long_form a JOIN long_form b USING (row_id)),
    measured AS (
        SELECT feature_a, feature_b, count(*) AS n_rows,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {snap_to_zero("corr(rank_x, rank_y)")} END AS rho
        FROM (SELECT *, {mid_ranks} FROM pairs) GROUP BY feature_a, feature_b),
    present AS (SELECT list(DISTINCT feature) AS features FROM long_form),
    cells AS (SELECT feature_a, unnest(features) AS feature_b FROM (SELECT *, unnest(features) feature_a FROM present))
    SELECT feature_a, feature_b, coalesce(n_rows, 0) AS n_rows, rho
    FROM cells LEFT JOIN measured USING (feature_a, feature_b)"""


def _column_profile_sql(name: str, data_type: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type,
        '{"categorical" if data_type == "string" else "numeric"}' AS kind, count(*) AS n_rows,
        count({number(name) if data_type == "double" else name}) AS n_filled,
        n_rows - n_filled AS n_missing, n_filled = 0 AS is_empty
    FROM {DEVELOPMENT_ROWS}"""


def _churn_by_profile_sql(*group_columns: str) -> str:
    attributes = ", ".join(
        name if name in group_columns else f"NULL AS {name}" for name in PROFILE_COLUMNS
    )
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in group_columns)
    return f"SELECT {attributes}, count(*) AS n_rows, {CHURN_RATE} FROM {DEVELOPMENT_ROWS} WHERE {not_null} GROUP BY 1, 2, 3"


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, data_type)
    for name, data_type in LABELLED_TABLE.items()
    if name not in ("ref_date", "review_id", "user_id")
)

NUMERIC_SUMMARY = f"""
SELECT feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest({[LABEL, *NUMERIC_FEATURES]}) AS feature)
LEFT JOIN {unpivot_numeric_sql(DEVELOPMENT_ROWS, (LABEL, *NUMERIC_FEATURES))} USING (feature) GROUP BY feature"""

FEATURE_DRIFT = f"""
WITH aged AS (SELECT *, ref_date = (SELECT max(ref_date) FROM guest_panel) AS is_new FROM guest_panel),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS ascending
    FROM {unpivot_numeric_sql(DEVELOPMENT_ROWS, STORED_NUMERIC_INPUTS)} GROUP BY feature),
deciles AS MATERIALIZED (
    SELECT feature, list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10]) AS cuts
    FROM sorted),
binned AS (
    SELECT is_new, feature,
        CASE WHEN value IS NOT NULL THEN coalesce(len(list_filter(cuts, lambda cut: cut < value)), 0)::TEXT END AS bin
    FROM (
        SELECT is_new, unnest({list(STORED_NUMERIC_INPUTS)}) AS feature,
            unnest([{", ".join(map(number, STORED_NUMERIC_INPUTS))}]) AS value
        FROM aged) LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT is_new, unnest({list(CATEGORICAL_INPUTS)}), unnest([{", ".join(CATEGORICAL_INPUTS)}]) FROM aged),
bins AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
        greatest(n_old / (SELECT count(*) FROM aged WHERE NOT is_new), 0.0001) AS a,
        greatest(n_new / (SELECT count(*) FROM aged WHERE is_new), 0.0001) AS b
    FROM binned GROUP BY feature, bin)
SELECT feature, count(*)::INT AS n_bins, sum((b - a) * ln(b / a)) AS psi, sum(if(n_old = 0, n_new, 0))::BIGINT n_unseen
FROM bins GROUP BY feature HAVING sum(n_old) > 0"""

MANN_WHITNEY_TESTS = _mann_whitney_sql(DEVELOPMENT_ROWS, NUMERIC_FEATURES)

CHI_SQUARE_TESTS = f"""
WITH used AS MATERIALIZED {unpivot_categorical_sql(DEVELOPMENT_ROWS, CATEGORICAL_FEATURES)},
shapes AS (
    SELECT feature, count(*) AS n_rows, ((count(DISTINCT category) - 1) * (count(DISTINCT churn) - 1))::INT AS dof
    FROM used GROUP BY feature),
cells AS (
    SELECT feature, n_rows, dof, category_total * class_total / n_rows AS expected,
        greatest(abs(coalesce(observed, 0) - expected) - if(dof = 1, 0.5, 0), 0) AS gap
    FROM shapes
    JOIN (SELECT feature, category, count(*) AS category_total FROM used GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, churn, count(*) AS class_total FROM used GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT feature, category, churn, count(*) AS observed FROM used GROUP BY ALL)
        USING (feature, category, churn)),
sums AS (SELECT feature, n_rows, dof, sum(if(dof = 0, 0, gap * gap / expected)) AS chi2 FROM cells GROUP BY ALL)
SELECT * REPLACE ({snap_to_zero("p_value", "1e-300")} AS p_value)
FROM (SELECT *, if(dof = 0, 1, {_chi_square_p_value_sql("chi2", "dof")}) AS p_value FROM sums)"""

EXPLORATORY_ANALYSIS = f"""
WITH tests AS (
    SELECT feature, 'numeric' AS kind, 'mann_whitney' AS test_name, p_value
    FROM ({_mann_whitney_sql(with_sentiment(DEVELOPMENT_ROWS), (*NUMERIC_FEATURES, "sentiment"))})
    UNION ALL SELECT feature, 'categorical', 'chi_square', p_value FROM ({CHI_SQUARE_TESTS}))
SELECT *, coalesce(p_value < 0.05, false) AS significant,
    (row_number() OVER (ORDER BY p_value NULLS LAST, feature))::INT AS ranking
FROM tests"""

BEST_CHURN_CUTOFFS = f"""
WITH counts AS (
    SELECT feature, value, count(*) AS n, sum(churn) AS churned FROM {unpivot_numeric_sql(DEVELOPMENT_ROWS)} GROUP BY ALL),
sides AS (
    SELECT feature, (value + lead(value) OVER upward) / 2 AS threshold,
        (sum(n) OVER upward)::BIGINT AS n_left, (sum(n) OVER downward - n)::BIGINT AS n_right,
        (sum(churned) OVER upward)::BIGINT AS churned_left, (sum(churned) OVER downward - churned)::BIGINT churned_right
    FROM counts
    WINDOW upward AS (PARTITION BY feature ORDER BY value), downward AS (PARTITION BY feature ORDER BY value DESC)),
gains AS (
    SELECT *, churned_left / n_left AS l, churned_right / n_right AS r,
        (churned_left + churned_right) / (n_left + n_right) AS p,
        2 * p * (1 - p) - (n_left * 2 * l * (1 - l) + n_right * 2 * r * (1 - r)) / (n_left + n_right) AS gain
    FROM sides WHERE threshold IS NOT NULL)
SELECT feature, threshold, {snap_to_zero("gain", "1e-12")} AS gain, n_left, n_right, churned_left, churned_right
FROM (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)
QUALIFY 1 = row_number() OVER (PARTITION BY feature ORDER BY threshold)"""

SPEARMAN_MATRIX = _spearman_sql(DEVELOPMENT_ROWS, (LABEL, *NUMERIC_FEATURES))

FOCUSED_SPEARMAN = _spearman_sql(with_sentiment(DEVELOPMENT_ROWS), _FOCUSED_COLUMNS)

REDUNDANT_FEATURE_PRUNING = f"""
WITH RECURSIVE matrix AS MATERIALIZED ({_spearman_sql(DEVELOPMENT_ROWS, NUMERIC_FEATURES)}),
partners AS MATERIALIZED (
    SELECT feature_a AS name, map(list(feature_b), list(rho)) AS rhos FROM matrix GROUP BY feature_a),
decided(place, feature, covered_by, status, rho, kept) AS (
    SELECT 0, NULL::TEXT, NULL::TEXT, NULL::TEXT, NULL::DOUBLE, []::TEXT[]
    UNION ALL
    SELECT place + 1, next, if(verdict = 'redundant', cover, NULL), verdict,
        if(verdict = 'redundant', rhos[cover], NULL), if(verdict = 'kept', list_append(kept, next), kept)
    FROM (
        SELECT *, CASE WHEN next = 'avg_overall' THEN 'kept' WHEN rhos IS NULL THEN 'empty'
            WHEN cover IS NOT NULL THEN 'redundant' ELSE 'kept' END AS verdict
        FROM (
            SELECT *, list_filter(kept, lambda other: abs(rhos[other]) >= 0.85)[1] AS cover
            FROM (SELECT place, kept, {list(NUMERIC_FEATURES)}[place + 1] AS next FROM decided)
            LEFT JOIN partners ON name = next WHERE next IS NOT NULL)))
SELECT feature, status, covered_by, rho FROM decided WHERE place > 0"""

OVERALL_CHURN_RATE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (churn = 1) AS n_churned, 100 * avg(churn) AS churn_pct FROM {DEVELOPMENT_ROWS}"""

CHURN_CROSSTAB = f"""
SELECT feature, category, count(*) FILTER (churn = 0) AS n_stayed, count(*) FILTER (churn = 1) AS n_churned
FROM {unpivot_categorical_sql(DEVELOPMENT_ROWS, CATEGORICAL_FEATURES)} GROUP BY feature, category"""

CHURN_BY_SEGMENT = f"""
SELECT *, {_BASE_CHURN_PCT} AS base_pct,
    (row_number() OVER (PARTITION BY feature ORDER BY churn_pct DESC, category))::INT AS ranking
FROM (
    SELECT feature, category, count(*) FILTER (churn = 0) AS n_stayed, {CHURN_RATE}
    FROM {unpivot_categorical_sql(DEVELOPMENT_ROWS, PROFILE_COLUMNS)} GROUP BY feature, category)"""

CHURN_BY_CITY = f"""
WITH placed AS (SELECT * FROM {DEVELOPMENT_ROWS} WHERE country IS NOT NULL AND city IS NOT NULL),
scopes AS (
    SELECT 'city' AS scope, country, city, count(*) AS n_rows, {CHURN_RATE} FROM placed GROUP BY country, city
    UNION ALL SELECT 'country', country, NULL, count(*), {CHURN_RATE} FROM placed GROUP BY country
    UNION ALL SELECT 'all', NULL, NULL, count(*), {CHURN_RATE} FROM placed HAVING count(*) > 0)
SELECT *, churn_pct / nullif((SELECT churn_pct FROM scopes WHERE scope = 'all'), 0) AS lift FROM scopes"""

RISK_PROFILE_COMBINATIONS = f"""
SELECT *, churn_pct / nullif({_BASE_CHURN_PCT}, 0) AS lift FROM (
    {_churn_by_profile_sql(*PROFILE_COLUMNS)}
    UNION ALL {_churn_by_profile_sql("user_gender", "age_group")}
    UNION ALL {_churn_by_profile_sql("user_gender", "traveller_type")}
    UNION ALL {_churn_by_profile_sql("age_group", "traveller_type")})"""

CRITICAL_ZONE = f"""
SELECT low_satisfaction, negative_sentiment, low_satisfaction AND negative_sentiment AS critical,
    count(*) AS n_rows, {CHURN_RATE}
FROM (
    SELECT churn, avg_overall < 3 AS low_satisfaction, sentiment < 0 AS negative_sentiment
    FROM {with_sentiment(DEVELOPMENT_ROWS)} WHERE {number("avg_overall")} IS NOT NULL)
GROUP BY low_satisfaction, negative_sentiment"""
