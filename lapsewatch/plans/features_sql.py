"""DuckDB SQL equivalents of the feature queries."""

from datetime import date

from lapsewatch.plans import schedule
from lapsewatch.plans.shared_sql import (
    DATED_REVIEWS,
    SATISFACTION_AND_DIVERSITY,
    USER_PROFILES,
    feature_book,
    number,
    review_counts_sql,
    snapshot_dates_sql,
)

_REF_DATE = f"DATE '{schedule.LIFETIME_SNAPSHOT}'"
_HISTORY = f"(SELECT * FROM {DATED_REVIEWS} WHERE review_date <= {_REF_DATE})"
_ON_TIME_REVIEWS = f"(SELECT * FROM {DATED_REVIEWS} WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"

RECENCY_FEATURES = f"SELECT user_id, ({_REF_DATE} - max(review_date))::DOUBLE AS recency_days FROM {_HISTORY} GROUP BY 1"

FREQUENCY_FEATURES = f"""
SELECT profile.*, counts.* EXCLUDE (author)
FROM (
    SELECT history.user_id AS author, {review_counts_sql(_REF_DATE)}
    FROM {_HISTORY} history LEFT JOIN users ON users.user_id = history.user_id GROUP BY 1) counts
LEFT JOIN {USER_PROFILES} profile ON profile.user_id = author"""

SATISFACTION_FEATURES = f"""
WITH pairs AS (SELECT * FROM {_HISTORY} JOIN hotels USING (hotel_id)),
earliest AS (
    SELECT user_id, hotel_name, city, country FROM pairs
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY review_date,
        review_id NULLS FIRST, hotel_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST)),
totals AS (
    SELECT user_id, {SATISFACTION_AND_DIVERSITY}, ({_REF_DATE} - min(review_date))::DOUBLE AS tenure_days
    FROM pairs GROUP BY user_id)
SELECT earliest.*, totals.* EXCLUDE (user_id)
FROM earliest JOIN totals ON earliest.user_id IS NOT DISTINCT FROM totals.user_id"""

FEATURE_BOOK_SNAPSHOT = f"SELECT * FROM {feature_book([schedule.CURRENT_SNAPSHOT])}"

FEATURE_BOOK_INCLUSIVE = f"""
SELECT * EXCLUDE (review_id) FROM {feature_book([schedule.CURRENT_SNAPSHOT], end_of_day=True)}"""

FEATURE_BOOK_BACKFILL = f"SELECT * FROM {feature_book(schedule.QUARTER_ENDS)}"

LATE_REVIEW_RELOAD = f"""
WITH first_load AS {feature_book([date(2025, 6, 30), date(2025, 12, 31)], _ON_TIME_REVIEWS)},
book AS (
    SELECT * FROM first_load WHERE ref_date = DATE '2025-06-30'
    UNION ALL SELECT * FROM {feature_book([date(2025, 12, 31)])})
SELECT ref_date, user_id, book.recency_days, book.n_reviews, book.n_hotels, book.avg_overall,
    first_load.n_reviews AS n_reviews_before
FROM book LEFT JOIN first_load USING (ref_date, user_id)"""

SNAPSHOT_REMOVAL = f"""
SELECT ref_date, count(*) AS n_users, sum(n_reviews)::BIGINT AS total_reviews, max(review_date) AS last_review_date
FROM {feature_book(schedule.LABELLED_YEAR_ENDS)} WHERE ref_date <> DATE '2022-12-31' GROUP BY ref_date"""

DATED_SQL_QUERY = f"""
SELECT ref_date, hotel_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
    avg({number("score_overall")}) AS avg_overall
FROM {snapshot_dates_sql([schedule.LIFETIME_SNAPSHOT, schedule.CURRENT_SNAPSHOT])}
JOIN {DATED_REVIEWS} ON review_date >= ref_date - 365 AND review_date < ref_date
WHERE hotel_id IS NOT NULL GROUP BY ref_date, hotel_id"""
