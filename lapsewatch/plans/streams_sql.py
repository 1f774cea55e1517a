"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from lapsewatch.plans import schedule
from lapsewatch.plans.labels_sql import ACTIVE_AT_YEAR_ENDS
from lapsewatch.plans.quality_sql import RATINGS_WITHOUT_NAN
from lapsewatch.plans.scoring_sql import decision_paths
from lapsewatch.plans.shared_sql import (
    DATED_REVIEWS,
    USER_REVIEWS,
    snap_to_zero,
    feature_book,
    number,
    with_sentiment,
)

_LAST_DAY = f"DATE '{schedule.LAST_OBSERVED_DAY}'"

STREAM_REVIEW_INGEST = f"SELECT DISTINCT * EXCLUDE (loaded_at) REPLACE ({RATINGS_WITHOUT_NAN}) FROM {DATED_REVIEWS}"

STREAM_FEATURE_BOOK = f"SELECT * FROM {feature_book([schedule.LAST_OBSERVED_DAY])}"

STREAM_CHURN_LABELS = f"""
SELECT ref_date, active.user_id, last_review_date, min(review_date) AS first_return_date,
    (first_return_date IS NULL)::INT AS churn
FROM {ACTIVE_AT_YEAR_ENDS} active
LEFT JOIN {USER_REVIEWS} later ON later.user_id = active.user_id AND review_date BETWEEN ref_date AND ref_date + 365
GROUP BY ref_date, active.user_id, last_review_date"""

STREAM_ACTIVITY_SPELLS = f"""
WITH gaps AS (
    SELECT user_id, review_date, review_date - lag(review_date) OVER (PARTITION BY user_id ORDER BY review_date) AS gap
    FROM {USER_REVIEWS} WHERE review_date <= {_LAST_DAY}),
spells AS (
    SELECT user_id, min(review_date) AS spell_start, max(review_date) AS spell_end, count(*) AS n_reviews
    FROM (SELECT *, count(*) FILTER (gap > 365) OVER (PARTITION BY user_id ORDER BY review_date) AS spell FROM gaps)
    GROUP BY user_id, spell)
SELECT *, spell_end + 365 <= {_LAST_DAY} AS churned,
    lead(spell_start) OVER (PARTITION BY user_id ORDER BY spell_start) AS won_back_on
FROM spells"""

STREAM_HOTEL_SENTIMENT = f"""
SELECT hotel_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS n_reviews,
    count(*) FILTER (sentiment < 0) AS n_negative,
    count(*) FILTER (sentiment < 0 AND {number("score_overall")} < 3) AS n_critical,
    {snap_to_zero("avg(sentiment)")} AS avg_sentiment, avg({number("score_cleanliness")}) AS avg_cleanliness
FROM {with_sentiment(DATED_REVIEWS)} WHERE hotel_id IS NOT NULL GROUP BY hotel_id, month_start"""

STREAM_SCORING = f"""
SELECT user_id, ref_date, model_version, score AS churn_score FROM {decision_paths("guest_panel")} WHERE is_leaf
QUALIFY ref_date = max(ref_date) OVER (PARTITION BY user_id)"""
