"""Parse review exports and deduplicate reviews, keeping the latest delivery of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import RATINGS
from lapsewatch.functions.dates import parse_date
from lapsewatch.functions.numbers import numbers
from lapsewatch.sources.schemas import REVIEWS, TYPED_REVIEWS

DELIVERY_KEY = ("review_id", "user_id")
CURRENT_REVIEWS_SCHEMA = {**REVIEWS, "n_deliveries": "bigint"}

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(TYPED_REVIEWS) - 1}}}\z"
)
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each CSV ``record_text``, adding a ``status`` and typed review columns (null unless it is ``ok``).

    Spark's CSV parser repairs malformed quotes and accepts many number formats. Ingestion must report
    those instead, so each record is validated against a strict grammar.
    """
    record = F.col("record_text")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(record.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote))
    # The explode acts as an optimizer barrier, so downstream filters do not re-parse the record for every field.
    parsed = exports.withColumn("fields", F.explode(F.array(fields)))
    text_cols = {
        name: F.col("fields")[index] for index, name in enumerate(TYPED_REVIEWS)
    }
    status = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(text_cols["review_id"] == "review_id", "header")
        .when(
            text_cols["review_date"].isNotNull()
            & parse_date(text_cols["review_date"]).isNull(),
            "bad_date",
        )
        .when(
            F.exists(
                F.array(*map(text_cols.get, RATINGS)),
                lambda score: ~score.rlike(_NUMBER_PATTERN),
            ),
            "bad_score",
        )
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    typed_cols = [
        F.when(is_ok, text_cols[name].try_cast(dtype)).alias(name)
        for name, dtype in TYPED_REVIEWS.items()
    ]
    return parsed.withColumn("status", status).select(
        *exports.columns, "status", *typed_cols
    )


def has_delivery_key() -> Column:
    return F.isnotnull("review_id") & F.isnotnull("user_id")


def to_deliveries(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null key column, replace NaN ratings with null and set ``n_deliveries`` to 1."""
    return reviews.filter(has_delivery_key()).withColumns(
        {**numbers(RATINGS), "n_deliveries": F.lit(1)}
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by review and user, keeping the entire latest record and the total delivery count.

    The remaining columns break ties, so the result does not depend on how rows were batched, and
    partial results can be merged by applying this function again.
    """
    latest = F.max(
        F.struct("loaded_at", "review_date", "hotel_id", *RATINGS, "review_text")
    )
    deduplicated = deliveries.groupBy(*DELIVERY_KEY).agg(
        latest.alias("latest"), F.sum("n_deliveries").alias("n_deliveries")
    )
    return deduplicated.select("*", "latest.*").select(*CURRENT_REVIEWS_SCHEMA)
