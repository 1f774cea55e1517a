"""Column name constants shared across the library."""

LABEL = "churn"
SCORE = "churn_score"
SNAPSHOT_KEY = ("ref_date", "user_id")

RATINGS = ("score_overall", "score_cleanliness", "score_comfort", "score_facilities")
MEAN_RATINGS = ("avg_overall", "avg_cleanliness", "avg_comfort", "avg_facilities")
HOTEL_COLUMNS = ("hotel_name", "city", "country")
PROFILE_COLUMNS = ("user_gender", "age_group", "traveller_type")

NUMERIC_FEATURES = (
    "recency_days",
    "n_reviews",
    "n_reviews_90d",
    "n_reviews_180d",
    "n_reviews_365d",
    *MEAN_RATINGS,
    "n_hotels",
    "n_cities",
    "avg_stars",
    "avg_value_for_money",
    "tenure_days",
)
CATEGORICAL_FEATURES = (*HOTEL_COLUMNS, *PROFILE_COLUMNS)

# The churn model's inputs. Sentiment is computed from the review text; the others are stored.
STORED_NUMERIC_INPUTS = (*MEAN_RATINGS, "n_reviews")
NUMERIC_INPUTS = ("sentiment", *STORED_NUMERIC_INPUTS)
CATEGORICAL_INPUTS = ("hotel_name", *PROFILE_COLUMNS)
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)
