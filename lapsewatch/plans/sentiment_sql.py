"""DuckDB SQL for the sentiment queries."""

from lapsewatch.columns import RATINGS
from lapsewatch.plans import schedule
from lapsewatch.plans.shared_sql import (
    CHURN_RATE,
    DEVELOPMENT_ROWS,
    USER_REVIEWS,
    snap_to_zero,
    is_blank,
    number,
    snapshot_dates_sql,
    token_list,
    with_sentiment,
)

_YEAR_ENDS = snapshot_dates_sql(schedule.LABELLED_YEAR_ENDS)

REVIEW_SENTIMENT = (
    f"SELECT review_id, user_id, hotel_id, sentiment FROM {with_sentiment('reviews')}"
)

TEXT_LEAKAGE_AUDIT = f"""
WITH history AS (
    SELECT * FROM {_YEAR_ENDS} JOIN {USER_REVIEWS} ON review_date >= ref_date - 365 AND review_date < ref_date
    QUALIFY 1 = row_number() OVER (PARTITION BY ref_date, user_id
        ORDER BY review_date DESC, review_id DESC NULLS LAST, review_text DESC NULLS LAST)),
future AS (
    SELECT * FROM {_YEAR_ENDS} JOIN {USER_REVIEWS} ON review_date BETWEEN ref_date AND ref_date + 365
    QUALIFY 1 = row_number() OVER (PARTITION BY ref_date, user_id
        ORDER BY review_date, review_id NULLS FIRST, review_text NULLS FIRST)),
cases AS (
    SELECT (future.review_date IS NULL)::INT AS churn, unnest(['history', 'future']) AS text_source,
        unnest([history.review_text, future.review_text]) AS review_text
    FROM history LEFT JOIN future USING (ref_date, user_id))
SELECT text_source, sign(sentiment)::INT AS sentiment_sign, count(*) AS n_cases, {CHURN_RATE}
FROM {with_sentiment("cases")} GROUP BY text_source, sentiment_sign"""

SENTIMENT_DROP_CHURN = f"""
WITH cases AS (
    SELECT ref_date, user_id,
        avg(sentiment) FILTER (review_date >= ref_date - 180 AND review_date < ref_date)
            - avg(sentiment) FILTER (review_date < ref_date - 180) AS change,
        (max(review_date) < ref_date)::INT AS churn
    FROM {_YEAR_ENDS} JOIN {with_sentiment(USER_REVIEWS)} ON review_date BETWEEN ref_date - 365 AND ref_date + 365
    GROUP BY ref_date, user_id)
SELECT ref_date, CASE WHEN change > 1e-9 THEN 'rose' WHEN change < -1e-9 THEN 'fell' ELSE 'flat' END AS trend,
    count(*) AS n_users, {CHURN_RATE}
FROM cases WHERE change IS NOT NULL GROUP BY ref_date, trend"""

RATING_SENTIMENT_CORRELATIONS = f"""
WITH pairs AS (
    SELECT hotel_id, sentiment, unnest({list(RATINGS)}) AS rating, unnest([{", ".join(map(number, RATINGS))}]) AS score
    FROM {with_sentiment("reviews")} WHERE hotel_id IS NOT NULL AND NOT {is_blank("review_text")})
SELECT hotel_id, rating, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT sentiment) > 1
        THEN {snap_to_zero("corr(score, sentiment)")} END AS correlation
FROM pairs WHERE score IS NOT NULL GROUP BY hotel_id, rating"""

CHURN_WORDS = f"""
WITH used AS (
    SELECT DISTINCT row_id, churn, lower(word) AS token
    FROM (SELECT row_id, churn, unnest({token_list("review_text")}) AS word FROM {DEVELOPMENT_ROWS}))
SELECT token, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned,
    avg(churn) / nullif((SELECT avg(churn) FROM {DEVELOPMENT_ROWS}), 0) AS lift,
    max(valence) FILTER (kind = 'word') AS valence
FROM used LEFT JOIN sentiment_lexicon USING (token) GROUP BY token"""
