"""DuckDB SQL equivalents of the retention queries."""

from lapsewatch.plans import schedule
from lapsewatch.plans.shared_sql import CHURN_RATE, USER_REVIEWS, snapshot_dates_sql

_REF_DATE = f"DATE '{schedule.CURRENT_SNAPSHOT}'"
_LAST_DAY = f"DATE '{schedule.LAST_OBSERVED_DAY}'"
_REVIEW_DAYS = f"(SELECT DISTINCT user_id, review_date FROM {USER_REVIEWS} WHERE review_date <= {_LAST_DAY})"


def _lifecycle_state(date_col: str) -> str:
    recency_days = f"{date_col} - max(review_date) FILTER (review_date < {date_col})"
    return f"""CASE WHEN {recency_days} IS NULL THEN 'unseen' WHEN {recency_days} <= 90 THEN 'recent'
        WHEN {recency_days} <= 365 THEN 'cooling' ELSE 'lapsed' END"""


DORMANT_USERS = f"""
SELECT user_id, max(review_date) FILTER (review_date <= {_REF_DATE}) AS last_review_date,
    count(*) FILTER (review_date <= {_REF_DATE}) AS n_past_reviews,
    CASE WHEN n_past_reviews = 0 THEN 'never_active'
        WHEN {_REF_DATE} - last_review_date <= 365 THEN 'churned' ELSE 'long_gone' END AS status
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL) LEFT JOIN {USER_REVIEWS} USING (user_id)
GROUP BY user_id HAVING count(*) FILTER (review_date > {_REF_DATE} AND review_date <= {_REF_DATE} + 365) = 0"""

CHURN_TREND_BY_HORIZON = f"""
WITH days AS {_REVIEW_DAYS},
active AS (
    SELECT DISTINCT ref_date, user_id, unnest({list(schedule.CHURN_HORIZONS)}) AS horizon_days
    FROM {snapshot_dates_sql(schedule.MONTH_ENDS)} JOIN days ON review_date >= ref_date - 365 AND review_date < ref_date),
cases AS (
    SELECT *, (NOT EXISTS (
        SELECT 1 FROM days WHERE days.user_id = active.user_id
            AND review_date BETWEEN ref_date AND ref_date + horizon_days))::INT AS churn
    FROM active WHERE ref_date + horizon_days <= {_LAST_DAY})
SELECT ref_date, horizon_days, count(*) AS n_active, {CHURN_RATE} FROM cases GROUP BY ref_date, horizon_days"""

USER_LIFECYCLE_FLOWS = f"""
WITH quarters AS (
    SELECT ref_date, date_trunc('quarter', ref_date)::DATE - 1 AS previous FROM {snapshot_dates_sql(schedule.QUARTER_ENDS)}),
moves AS (
    SELECT ref_date, {_lifecycle_state("previous")} AS from_state, {_lifecycle_state("ref_date")} AS to_state
    FROM quarters JOIN {_REVIEW_DAYS} ON review_date < ref_date GROUP BY ref_date, previous, user_id)
SELECT ref_date, from_state, to_state, count(*) AS n_users FROM moves GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH days AS {_REVIEW_DAYS},
members AS (
    SELECT user_id, min(review_date) AS first_day, date_trunc('quarter', first_day)::DATE AS cohort_start
    FROM days GROUP BY user_id),
cohorts AS (SELECT cohort_start, count(*) AS cohort_size FROM members GROUP BY cohort_start)
SELECT cohort_start, ((review_date - first_day) // 365)::INT AS period_no, count(DISTINCT user_id) AS n_users,
    cohort_size, 100 * n_users / cohort_size AS retention_pct
FROM days JOIN members USING (user_id) JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, period_no, cohort_size"""

RETURN_TIME_SURVIVAL = f"""
WITH waits AS (
    SELECT traveller_type, lead(review_date) OVER (PARTITION BY user_id ORDER BY review_date) AS returned_on,
        (coalesce(returned_on, {_LAST_DAY}) - review_date)::INT AS wait_days
    FROM {_REVIEW_DAYS}
    JOIN (SELECT user_id, max(traveller_type) AS traveller_type FROM users GROUP BY user_id) USING (user_id)
    WHERE traveller_type IS NOT NULL),
lengths AS (SELECT traveller_type, wait_days, count(*) AS n, count(returned_on) AS n_returned FROM waits GROUP BY ALL),
steps AS (
    SELECT here.traveller_type, here.wait_days, sum(longer.n)::BIGINT AS n_at_risk, here.n_returned
    FROM lengths here
    JOIN lengths longer ON longer.traveller_type = here.traveller_type AND longer.wait_days >= here.wait_days
    WHERE here.n_returned > 0 GROUP BY ALL)
SELECT *, product(1 - n_returned / n_at_risk) OVER (PARTITION BY traveller_type ORDER BY wait_days) AS survival
FROM steps"""

EXACT_ACTIVE_USERS = f"""
SELECT ref_date, hotel_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users
FROM {snapshot_dates_sql(schedule.MONTH_ENDS)} JOIN {USER_REVIEWS} ON review_date >= ref_date - 365 AND review_date < ref_date
WHERE hotel_id IS NOT NULL GROUP BY ref_date, hotel_id"""

HOTEL_DEFECTION = f"""
WITH visits AS MATERIALIZED (
    SELECT DISTINCT ref_date, user_id, hotel_id, review_date >= ref_date AS is_return
    FROM {snapshot_dates_sql(schedule.LABELLED_YEAR_ENDS)}
    JOIN {USER_REVIEWS} ON review_date BETWEEN ref_date - 365 AND ref_date + 365),
follow_ups AS (SELECT ref_date, user_id, hotel_id AS visited, is_return AS returned FROM visits WHERE is_return),
guests AS (
    SELECT ref_date, hotel_id, user_id,
        CASE WHEN bool_or(visited = hotel_id) THEN 'loyal' WHEN bool_or(returned) THEN 'switched' END AS fate
    FROM visits LEFT JOIN follow_ups USING (ref_date, user_id)
    WHERE NOT is_return AND hotel_id IS NOT NULL GROUP BY ALL),
rivals AS (
    SELECT ref_date, hotel_id, visited AS rival_hotel_id, count(*) AS n_won
    FROM guests JOIN follow_ups USING (ref_date, user_id) WHERE fate = 'switched' AND visited IS NOT NULL
    GROUP BY ref_date, hotel_id, visited
    QUALIFY 1 = row_number() OVER (PARTITION BY ref_date, hotel_id ORDER BY n_won DESC, visited))
SELECT ref_date, hotel_id, count(*) AS n_guests, count(*) FILTER (fate = 'loyal') AS n_loyal,
    count(*) FILTER (fate = 'switched') AS n_switched, count(*) FILTER (fate IS NULL) AS n_churned,
    rival_hotel_id, coalesce(n_won, 0) AS n_to_rival
FROM guests LEFT JOIN rivals USING (ref_date, hotel_id) GROUP BY ALL"""
