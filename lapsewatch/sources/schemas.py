"""Table schema definitions and DataFrame schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lapsewatch.columns import (
    LABEL,
    MEAN_RATINGS,
    HOTEL_COLUMNS,
    PROFILE_COLUMNS,
    RATINGS,
)

Schema = Mapping[str, str]

REVIEW_FIELDS = {
    "review_id": "string",
    "review_date": "string",
    "user_id": "string",
    "hotel_id": "string",
    **dict.fromkeys(RATINGS, "double"),
    "review_text": "string",
}
REVIEWS = {**REVIEW_FIELDS, "loaded_at": "timestamp"}
TYPED_REVIEWS = {**REVIEW_FIELDS, "review_date": "date"}
USERS = dict.fromkeys(("user_id", *PROFILE_COLUMNS), "string")
HOTELS = {
    **dict.fromkeys(("hotel_id", *HOTEL_COLUMNS), "string"),
    "star_rating": "double",
    "value_for_money_base": "double",
}
REVIEW_EXPORTS = {"record_id": "bigint", "file_name": "string", "record_text": "string"}
APP_REVIEWS = {
    "post_id": "bigint",
    **dict.fromkeys(("review_id", "user_id", "hotel_id", "review_text"), "string"),
}
SENTIMENT_LEXICON = {"token": "string", "kind": "string", "valence": "double"}

FEATURE_BOOK = {
    "ref_date": "date",
    "review_date": "date",
    **dict.fromkeys(("review_id", "user_id", *HOTEL_COLUMNS), "string"),
    "recency_days": "double",
    **dict.fromkeys(
        ("n_reviews", "n_reviews_90d", "n_reviews_180d", "n_reviews_365d"), "bigint"
    ),
    **dict.fromkeys(MEAN_RATINGS, "double"),
    **dict.fromkeys(("n_hotels", "n_cities"), "bigint"),
    **dict.fromkeys(("avg_stars", "avg_value_for_money", "tenure_days"), "double"),
    **dict.fromkeys(PROFILE_COLUMNS, "string"),
}
LABELLED_TABLE = {**FEATURE_BOOK, "review_text": "string", LABEL: "int"}
GUEST_PANEL = {"row_id": "bigint", **LABELLED_TABLE}

MODEL_REGISTRY = {
    "model_version": "string",
    "registered_at": "timestamp",
    "inputs": "array<struct<feature:string,median:double,low:double,high:double>>",
    "nodes": (
        "array<struct<node_id:int,feature:string,category:string,threshold:double,"
        "left_node:int,right_node:int,score:double>>"
    ),
}
# Training also saves the categorical feature list. Models in a registry without it use the default list.
MODEL_STORE = {**MODEL_REGISTRY, "categorical": "array<string>"}
PREDICTION_LOG = {
    **dict.fromkeys(("run_name", "split_name", "user_id"), "string"),
    "score": "double",
    LABEL: "int",
}

INPUT_TABLES = {
    "reviews": REVIEWS,
    "users": USERS,
    "hotels": HOTELS,
    "review_exports": REVIEW_EXPORTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sentiment_phrases": SENTIMENT_LEXICON,
    "app_reviews": APP_REVIEWS,
    "guest_panel": GUEST_PANEL,
    "model_registry": MODEL_REGISTRY,
    "prediction_log": PREDICTION_LOG,
}

# Types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def check(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Validate ``df`` against ``schema``, raising a ``SchemaError`` that lists all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in schema.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] not in (
            expected_type,
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate ``df`` and return only the declared columns, ordered and cast to match ``schema``."""
    check(df, schema, table_name)
    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        *[
            df[column].cast(expected_type).alias(column)
            for column, expected_type in schema.items()
        ]
    )
