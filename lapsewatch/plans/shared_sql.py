"""DuckDB SQL fragments shared by the reference queries.

The queries follow the definitions as directly as possible, using range joins and whole-partition
windows, so that they provide an independent check of the distributed implementations.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from lapsewatch.columns import NUMERIC_FEATURES

# The characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def number(column: str) -> str:
    """Return SQL that casts ``column`` to DOUBLE and converts NaN to null.

    NaN is detected by string matching because DuckDB can optimise ``isnan`` away using Parquet statistics.
    """
    return f"if({column}::TEXT LIKE '%nan', NULL, {column}::DOUBLE)"


def snap_to_zero(expr: str, tolerance: str = "1e-9") -> str:
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def try_parse_date(column: str) -> str:
    is_iso_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({column} AS DATE) END"


def is_blank(column: str) -> str:
    return f"regexp_full_match(coalesce({column}, ''), '[{WHITE_SPACE}]*')"


def snapshot_dates_sql(ref_dates: Iterable[date]) -> str:
    date_literals = ", ".join(f"DATE '{ref_date}'" for ref_date in ref_dates)
    return f"(SELECT unnest([{date_literals}]) AS ref_date)"


def token_list(column: str) -> str:
    tokens = f"regexp_split_to_array({column}, '[{WHITE_SPACE}]+')"
    stripped = f"list_transform({tokens}, lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))"
    return f"list_filter({stripped}, lambda token: length(token) >= 2)"


def with_sentiment(relation: str) -> str:
    """Return a subquery that adds a ``sentiment`` column to ``relation``, computed from ``review_text``."""
    return rf"""(
    WITH texts AS (SELECT DISTINCT review_text FROM {relation}),
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS text_no, review_text FROM texts),
    listed AS (
        SELECT text_no, regexp_matches(review_text, '\p{{Ll}}') AS mixed, {token_list("review_text")} AS tokens
        FROM numbered),
    spelled AS (SELECT text_no, mixed, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM listed),
    tagged AS (
        SELECT text_no, place, kind, valence,
            mixed AND word = upper(word) AND word <> lower(word) AS shouted,
            if(kind = 'booster', valence, 0) AS boost,
            if(kind = 'negator', -0.74::DOUBLE, 1) AS flip,
            min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY text_no) AS but_place
        FROM spelled LEFT JOIN sentiment_lexicon ON token = lower(word)),
    scored AS (
        SELECT text_no, kind,
            sign(valence)
            * (abs(valence) + if(shouted, 0.733, 0)
                + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w)
            * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
            * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS score
        FROM tagged WINDOW w AS (PARTITION BY text_no ORDER BY place)),
    totals AS (SELECT text_no, sum(score) AS total FROM scored WHERE kind = 'word' GROUP BY text_no),
    stressed AS (
        SELECT review_text,
            length(review_text) - length(replace(review_text, '!', '')) AS exclamations,
            length(review_text) - length(replace(review_text, '?', '')) AS questions,
            sign(total) * (abs(total) + 0.292 * least(exclamations, 4)
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions = 3 THEN 0.54
                    WHEN questions = 2 THEN 0.36 ELSE 0 END) AS s
        FROM totals JOIN numbered USING (text_no) WHERE abs(total) > 1e-9)
    SELECT given.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment
    FROM {relation} given LEFT JOIN stressed USING (review_text))"""


def feature_book(
    ref_dates: Iterable[date], reviews: str | None = None, end_of_day: bool = False
) -> str:
    """Return a subquery that builds the feature book snapshots for ``ref_dates``."""
    return f"""(
    WITH pairs AS (
        SELECT * FROM {snapshot_dates_sql(ref_dates)}
        JOIN {reviews or DATED_REVIEWS}
            ON review_date >= ref_date - 365 AND review_date {"<=" if end_of_day else "<"} ref_date
        JOIN hotels USING (hotel_id)),
    latest AS (
        SELECT * FROM pairs
        QUALIFY 1 = row_number() OVER (PARTITION BY ref_date, user_id ORDER BY review_date DESC,
            review_id DESC NULLS LAST, hotel_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST)),
    totals AS (
        SELECT ref_date, user_id,
            (ref_date - max(review_date))::DOUBLE AS recency_days,
            {review_counts_sql("ref_date")},
            {SATISFACTION_AND_DIVERSITY},
            (ref_date - min(review_date))::DOUBLE AS tenure_days
        FROM pairs GROUP BY ref_date, user_id)
    SELECT ref_date, review_date, review_id, user_id, hotel_name, city, country,
        totals.* EXCLUDE (ref_date, user_id), user_gender, age_group, traveller_type
    FROM latest JOIN totals USING (ref_date, user_id) JOIN {USER_PROFILES} USING (user_id))"""


def review_counts_sql(ref_date: str) -> str:
    trailing_counts = (
        f"count(*) FILTER (review_date >= {ref_date} - {n}) AS n_reviews_{n}d"
        for n in (90, 180, 365)
    )
    return ", ".join(["count(review_id) AS n_reviews", *trailing_counts])


def unpivot_numeric_sql(
    relation: str, features: Sequence[str] = NUMERIC_FEATURES
) -> str:
    """Return a subquery that unpivots panel rows to ``feature`` and ``value``, dropping nulls and NaNs."""
    values = ", ".join(map(number, features))
    long_form = f"SELECT row_id, ref_date, churn, unnest({list(features)}) AS feature, unnest([{values}]) AS value"
    return f"(SELECT * FROM ({long_form} FROM {relation}) WHERE value IS NOT NULL)"


def unpivot_categorical_sql(relation: str, features: Sequence[str]) -> str:
    """Return a subquery that unpivots panel rows to ``feature`` and ``category``, dropping nulls."""
    values = ", ".join(features)
    long_form = f"SELECT row_id, churn, unnest({list(features)}) AS feature, unnest([{values}]) AS category"
    return f"(SELECT * FROM ({long_form} FROM {relation}) WHERE category IS NOT NULL)"


def roc_auc_sql(predictions: str, keys: str) -> str:
    """Return a subquery with the class counts and ROC AUC of each group, using the rank-sum formula."""
    return f"""(
    SELECT {keys}, count(*) FILTER (churn = 1) AS n_churned, count(*) FILTER (churn = 0) AS n_stayed,
        (sum(mid_rank) FILTER (churn = 1) - n_churned * (n_churned + 1) / 2) / nullif(n_churned * n_stayed, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM {predictions})
    GROUP BY {keys})"""


DATED_REVIEWS = f"""(
    SELECT * FROM (SELECT * REPLACE ({try_parse_date("review_date")} AS review_date) FROM reviews)
    WHERE review_date IS NOT NULL)"""
USER_REVIEWS = f"(SELECT * FROM {DATED_REVIEWS} WHERE user_id IS NOT NULL)"
USER_PROFILES = """(
    SELECT * FROM users QUALIFY 1 = row_number() OVER (PARTITION BY user_id
        ORDER BY user_gender DESC NULLS LAST, age_group DESC NULLS LAST, traveller_type DESC NULLS LAST))"""
SATISFACTION_AND_DIVERSITY = f"""
    avg({number("score_overall")}) AS avg_overall, avg({number("score_cleanliness")}) AS avg_cleanliness,
    avg({number("score_comfort")}) AS avg_comfort, avg({number("score_facilities")}) AS avg_facilities,
    count(DISTINCT hotel_id) AS n_hotels, count(DISTINCT city) AS n_cities,
    avg({number("star_rating")}) AS avg_stars, avg({number("value_for_money_base")}) AS avg_value_for_money"""

DEVELOPMENT_ROWS = "(SELECT * FROM guest_panel WHERE ref_date < (SELECT max(ref_date) FROM guest_panel))"
LATEST_SNAPSHOT = "(SELECT * FROM guest_panel WHERE ref_date = (SELECT max(ref_date) FROM guest_panel))"
CHURN_RATE = (
    "count(*) FILTER (churn = 1) AS n_churned, 100 * n_churned / count(*) AS churn_pct"
)
