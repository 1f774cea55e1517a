"""DuckDB SQL equivalents of the data quality queries."""

from lapsewatch.columns import RATINGS
from lapsewatch.plans.shared_sql import is_blank, number, try_parse_date
from lapsewatch.sources.schemas import (
    HOTELS,
    REVIEW_FIELDS,
    TYPED_REVIEWS,
    USERS,
    Schema,
)

_RECORD_PATTERN = ",".join([r'([^,"\r\n]*|"(?:[^"]|"")*")'] * len(REVIEW_FIELDS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in REVIEW_FIELDS
)
_ANY_BAD_SCORE = " OR ".join(
    rf"NOT regexp_full_match({name}, '-?[0-9]+(\.[0-9]+)?')" for name in RATINGS
)
_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', {name}, NULL)::{dtype} AS {name}"
    for name, dtype in TYPED_REVIEWS.items()
)
RATINGS_WITHOUT_NAN = ", ".join(f"{number(name)} AS {name}" for name in RATINGS)
_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("loaded_at", "review_date", "hotel_id", *RATINGS, "review_text")
)


def _audit_key(table: str, schema: Schema, key: str) -> str:
    columns_sql = ", ".join(
        number(name) if dtype == "double" else name for name, dtype in schema.items()
    )
    return f"""(
    WITH contents AS (SELECT {key} AS id, row({columns_sql}) AS content FROM {table}),
    ids AS (SELECT count(*) AS n, count(DISTINCT content) AS n_variants FROM contents WHERE id IS NOT NULL GROUP BY id)
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(id) AS n_null_keys,
        count(DISTINCT id) AS n_keys, count(*) - count(DISTINCT content) AS n_repeated_rows,
        (SELECT count(*) FROM ids WHERE n > 1) AS n_repeated_keys,
        (SELECT count(*) FROM ids WHERE n_variants > 1) AS n_conflicting_keys,
        (SELECT coalesce(max(n), 0) FROM ids) AS max_rows_per_key
    FROM contents)"""


IMPORT_REVIEW_EXPORTS = f"""
WITH split AS (
    SELECT record_id, regexp_full_match(record_text, '{_RECORD_PATTERN}') AS well_formed,
        regexp_extract(record_text, '^{_RECORD_PATTERN}$', {list(REVIEW_FIELDS)}) AS f
    FROM review_exports),
fields AS (SELECT record_id, well_formed, {_UNQUOTED_FIELDS} FROM split),
graded AS (
    SELECT *, CASE
        WHEN well_formed IS NOT TRUE THEN 'bad_shape'
        WHEN review_id = 'review_id' THEN 'header'
        WHEN review_date IS NOT NULL AND {try_parse_date("review_date")} IS NULL THEN 'bad_date'
        WHEN {_ANY_BAD_SCORE} THEN 'bad_score'
        ELSE 'ok' END AS status
    FROM fields)
SELECT record_id, status, {_TYPED_FIELDS} FROM graded"""

VALIDATE_REVIEWS = f"""
SELECT review_id, user_id, hotel_id, parsed AS review_date,
    CASE
        WHEN given.review_date IS NULL THEN 'missing_date'
        WHEN parsed IS NULL THEN 'bad_date'
        WHEN NOT EXISTS (SELECT 1 FROM hotels WHERE hotels.hotel_id = given.hotel_id) THEN 'unknown_hotel'
        WHEN NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = given.user_id) THEN 'unknown_user'
        ELSE 'ok' END AS status,
    {is_blank("review_text")} AS blank_text
FROM (SELECT *, {try_parse_date("review_date")} AS parsed FROM reviews) given"""

SOURCE_INTEGRITY_AUDIT = f"""
{_audit_key("reviews", REVIEW_FIELDS, "review_id")}
UNION ALL {_audit_key("users", USERS, "user_id")}
UNION ALL {_audit_key("hotels", HOTELS, "hotel_id")}"""

MERGE_REVIEW_BATCHES = f"""
SELECT *, count(*) OVER (PARTITION BY review_id, user_id) AS n_deliveries
FROM (SELECT * REPLACE ({RATINGS_WITHOUT_NAN}) FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY review_id, user_id ORDER BY {_LATEST_FIRST})"""
