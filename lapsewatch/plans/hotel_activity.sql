-- Reviews, distinct users and mean rating of each hotel in the 365 days before the date.
SELECT
    :ref_date AS ref_date,
    hotel_id,
    count(*) AS n_reviews,
    count(DISTINCT user_id) AS n_users,
    avg(nanvl(score_overall, NULL)) AS avg_overall
FROM reviews
WHERE hotel_id IS NOT NULL
    AND review_date >= string(date_sub(:ref_date, 365))
    AND review_date < string(:ref_date)
    AND review_date RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
    AND try_cast(review_date AS DATE) IS NOT NULL
GROUP BY hotel_id
