"""DuckDB SQL equivalents of the label queries."""

from lapsewatch.plans import schedule
from lapsewatch.plans.shared_sql import (
    DATED_REVIEWS,
    USER_REVIEWS,
    feature_book,
    number,
    snapshot_dates_sql,
)


def _with_follow_up(snapshot_order: str) -> str:
    return f"""
    WITH book AS (
        SELECT * FROM {feature_book(schedule.HALF_YEAR_ENDS)} WHERE ref_date < DATE '{schedule.LAST_OBSERVED_DAY}'
        QUALIFY 1 = row_number() OVER (PARTITION BY review_id, user_id ORDER BY ref_date {snapshot_order})),
    kept AS (
        SELECT * FROM {DATED_REVIEWS}
        QUALIFY 1 = row_number() OVER (PARTITION BY review_id, user_id ORDER BY review_date, review_text NULLS FIRST))
    SELECT book.*, kept.review_text, (kept.user_id IS NULL)::INT AS churn
    FROM book LEFT JOIN kept ON kept.user_id = book.user_id AND kept.review_date BETWEEN ref_date AND ref_date + 365
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ref_date, book.user_id ORDER BY kept.review_date, kept.review_id NULLS FIRST)"""


def _churn_label(window_start: str) -> str:
    return f"""(NOT EXISTS (
        SELECT 1 FROM {DATED_REVIEWS} later
        WHERE later.user_id = book.user_id
            AND later.review_date BETWEEN {window_start} AND ref_date + 365))::INT AS churn"""


LABELLED_TABLE_REBUILD = _with_follow_up("ASC")

LABEL_PREVIEW = (
    f"SELECT ref_date, review_date, review_text, churn FROM ({_with_follow_up('DESC')})"
)

LABELLED_TABLE_LEAK_FREE = f"""
SELECT book.*,
    (SELECT max(review_text) FROM {DATED_REVIEWS} own
     WHERE own.user_id = book.user_id AND own.review_date = book.review_date
        AND own.review_id IS NOT DISTINCT FROM book.review_id) AS review_text,
    {_churn_label("ref_date")}
FROM {feature_book(schedule.YEAR_ENDS)} book WHERE ref_date + 365 <= DATE '{schedule.LAST_OBSERVED_DAY}'"""

COHORT_LABELS = f"""
SELECT * EXCLUDE (review_id), {_churn_label("ref_date + 1")}
FROM {feature_book([schedule.COHORT_SNAPSHOT], end_of_day=True)} book"""

ACTIVE_AT_YEAR_ENDS = f"""(
    SELECT ref_date, user_id, max(review_date) AS last_review_date
    FROM {snapshot_dates_sql(schedule.LABELLED_YEAR_ENDS)}
    JOIN {USER_REVIEWS} ON review_date >= ref_date - 365 AND review_date < ref_date GROUP BY ref_date, user_id)"""

LABEL_RESTATEMENT = f"""
SELECT ref_date, active.user_id, (count(later.user_id) = 0)::INT AS churn, min(loaded_at) AS corrected_at
FROM {ACTIVE_AT_YEAR_ENDS} active
LEFT JOIN {USER_REVIEWS} later ON later.user_id = active.user_id AND review_date BETWEEN ref_date AND ref_date + 365
GROUP BY ref_date, active.user_id
HAVING count(*) FILTER (epoch_us(loaded_at) < epoch_us((ref_date + 366)::TIMESTAMP)) = 0"""

POINT_IN_TIME_FEATURES = f"""
WITH own AS {USER_REVIEWS},
days AS (SELECT DISTINCT user_id, review_date AS as_of FROM own),
features AS (
    SELECT days.user_id, as_of,
        count(*) FILTER (review_date >= as_of - 90) AS n_reviews_90d,
        count(*) FILTER (review_date >= as_of - 180) AS n_reviews_180d,
        count(review_date) AS n_reviews_365d,
        count(DISTINCT hotel_id) AS n_hotels,
        (as_of - max(review_date))::DOUBLE AS recency_days,
        avg({number("score_overall")}) AS avg_overall
    FROM days LEFT JOIN own ON own.user_id = days.user_id AND review_date >= as_of - 365 AND review_date < as_of
    GROUP BY days.user_id, as_of)
SELECT *, CASE WHEN as_of + 365 <= DATE '{schedule.LAST_OBSERVED_DAY}' THEN (NOT EXISTS (
    SELECT 1 FROM days later
    WHERE later.user_id = features.user_id AND later.as_of BETWEEN features.as_of + 1 AND features.as_of + 365
    ))::INT END AS churn
FROM features"""
