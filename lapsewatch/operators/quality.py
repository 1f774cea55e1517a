"""Data quality checks for the raw tables, which declare no keys or constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date
from lapsewatch.functions.numbers import numbers
from lapsewatch.operators.joins import lookup_join
from lapsewatch.sources.tables import Sources

SOURCE_KEYS = {"reviews": "review_id", "users": "user_id", "hotels": "hotel_id"}


def with_review_status(sources: Sources) -> DataFrame:
    """Add a ``status`` to every review: ``ok``, or the reason it would be excluded from the feature book."""
    joined = sources.reviews
    for table, key in ((sources.hotels, "hotel_id"), (sources.users, "user_id")):
        known_keys = (
            table.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        )
        joined = lookup_join(joined, known_keys, [key], "left")
    status = (
        F.when(F.isnull("review_date"), "missing_date")
        .when(parse_date(F.col("review_date")).isNull(), "bad_date")
        .when(F.isnull("known_hotel_id"), "unknown_hotel")
        .when(F.isnull("known_user_id"), "unknown_user")
        .otherwise("ok")
    )
    return joined.select(*sources.reviews.columns, status.alias("status"))


def audit_key(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of nulls, duplicates, conflicts and skew in ``key``. NaN is treated as null."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    distinct_rows = (
        df.withColumns(numbers(double_columns))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    key_counts = distinct_rows.groupBy(F.col(key).alias("key")).agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("variants")
    )
    return key_counts.selectExpr(
        "nvl(sum(copies), 0) AS n_rows",
        "nvl(sum(copies) FILTER (WHERE key IS NULL), 0) AS n_null_keys",
        "count(key) AS n_keys",
        "nvl(sum(copies - variants), 0) AS n_repeated_rows",
        "count(key) FILTER (WHERE copies > 1) AS n_repeated_keys",
        "count(key) FILTER (WHERE variants > 1) AS n_conflicting_keys",
        "nvl(max(copies) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
    )


def audit_sources(sources: Sources) -> DataFrame:
    """Run ``audit_key`` on each raw table, ignoring ``loaded_at`` when comparing rows."""
    audits = (
        audit_key(getattr(sources, name).drop("loaded_at"), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in SOURCE_KEYS.items()
    )
    return reduce(DataFrame.unionByName, audits)
