"""Review sentiment scoring and its relationship to churn and hotel ratings."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.phrases import FULL_RULES, merge_lexicon_defaults
from lapsewatch.functions.valence import CORE_RULES, RuleSet
from lapsewatch.operators import text_signals
from lapsewatch.operators.panel import get_development_rows
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.plans import schedule
from lapsewatch.sources.tables import read_tables


def _read_reviews_and_lexicon(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "sentiment_lexicon")


def review_sentiment(
    spark: SparkSession, data_dir: str, rules: RuleSet = CORE_RULES
) -> DataFrame:
    """Score each review's sentiment from its words, boosters, negators, capitalisation and punctuation."""
    scored = with_sentiment(*_read_reviews_and_lexicon(spark, data_dir), rules)
    return scored.select("review_id", "user_id", "hotel_id", "sentiment")


def review_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment with additional rules for emoticons, idioms and phrases such as "kind of"."""
    return review_sentiment(spark, data_dir, FULL_RULES)


def app_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of informal app reviews using a lexicon extended with emoticons, emoji and phrases."""
    app_reviews, phrases, lexicon = read_tables(
        spark, data_dir, "app_reviews", "sentiment_phrases", "sentiment_lexicon"
    )
    scored = with_sentiment(
        app_reviews, merge_lexicon_defaults(phrases, lexicon), FULL_RULES
    )
    return scored.select("post_id", "review_id", "user_id", "hotel_id", "sentiment")


def text_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit target leakage: the next review's sentiment leaks the label, while the previous review's does not."""
    return text_signals.leakage_by_text_source(
        *_read_reviews_and_lexicon(spark, data_dir), schedule.LABELLED_YEAR_ENDS
    )


def sentiment_drop_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether users with declining sentiment have a higher churn rate."""
    return text_signals.churn_by_sentiment_trend(
        *_read_reviews_and_lexicon(spark, data_dir), schedule.LABELLED_YEAR_ENDS
    )


def rating_sentiment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each rating and review sentiment, per hotel."""
    return text_signals.compute_rating_correlations(
        *_read_reviews_and_lexicon(spark, data_dir)
    )


def churn_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn lift for the tokens in each guest's last review and flag those in the lexicon."""
    panel, lexicon = read_tables(spark, data_dir, "guest_panel", "sentiment_lexicon")
    return text_signals.compute_token_lift(get_development_rows(panel), lexicon)
