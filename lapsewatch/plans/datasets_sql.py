"""DuckDB SQL equivalents of the dataset preparation queries."""

from lapsewatch.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS, STORED_NUMERIC_INPUTS
from lapsewatch.plans.shared_sql import (
    DEVELOPMENT_ROWS,
    unpivot_categorical_sql,
    number,
    with_sentiment,
)


def _development_stat(aggregate: str, column: str) -> str:
    return f"(SELECT {aggregate}({number(column)}) FROM {DEVELOPMENT_ROWS})"


def _min_max_scale(column: str) -> str:
    min_sql = _development_stat("min", column)
    max_sql = _development_stat("max", column)
    return f"({number(column)} - {min_sql}) / coalesce(nullif({max_sql} - {min_sql}, 0), 1) AS {column}"


_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({number(name)}, {_development_stat('median', name)}) {name}"
    for name in STORED_NUMERIC_INPUTS
)
_IMPUTED_COUNT = " + ".join(
    f"({number(f'guest_panel.{name}')} IS NULL AND {_development_stat('count', name)} > 0)::INT"
    for name in STORED_NUMERIC_INPUTS
)
_CATEGORY_INDICES = f"""(
    SELECT *, (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_INPUTS)}, feature), category) - 1)::INT slot
    FROM (SELECT DISTINCT feature, category FROM {unpivot_categorical_sql(DEVELOPMENT_ROWS, CATEGORICAL_INPUTS)}))"""
_ENCODED = f"""(
    SELECT * FROM {unpivot_categorical_sql("guest_panel", CATEGORICAL_INPUTS)} LEFT JOIN {_CATEGORY_INDICES} USING (feature, category))"""

MEDIAN_IMPUTATION = (
    f"SELECT row_id, {_IMPUTED_COLUMNS}, {_IMPUTED_COUNT} AS n_imputed FROM guest_panel"
)

MIN_MAX_SCALING = f"SELECT row_id, {', '.join(map(_min_max_scale, STORED_NUMERIC_INPUTS))} FROM guest_panel"

ONE_HOT_ENCODING = f"""
SELECT row_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (SELECT count(*) FROM {_CATEGORY_INDICES})::INT AS n_slots, (count(category) - count(slot))::INT AS n_unseen
FROM guest_panel LEFT JOIN {_ENCODED} USING (row_id) GROUP BY row_id"""

MODEL_MATRIX = f"""
WITH long_form AS (
    SELECT row_id, ref_date < (SELECT max(ref_date) FROM guest_panel) AS is_development,
        unnest({list(NUMERIC_INPUTS)}) AS feature, unnest([{", ".join(map(number, NUMERIC_INPUTS))}]) AS value
    FROM {with_sentiment("guest_panel")}),
learned AS (
    SELECT feature, median(value) AS middle, min(value) AS low, max(value) AS high
    FROM long_form WHERE is_development GROUP BY feature)
SELECT row_id, feature, coalesce((coalesce(value, middle) - low) / if(high = low, 1, high - low), 0) AS feature_value
FROM long_form LEFT JOIN learned USING (feature)
UNION ALL SELECT row_id, feature || '=' || category, 1 FROM {_ENCODED} WHERE slot IS NOT NULL"""

MINORITY_NEIGHBOURS = f"""
WITH minority AS (
    SELECT row_id FROM {DEVELOPMENT_ROWS} WHERE churn = (SELECT (2 * sum(churn) <= count(*))::INT FROM {DEVELOPMENT_ROWS})),
points AS (
    SELECT row_id, list(feature_value ORDER BY feature) FILTER (feature NOT LIKE '%=%') AS numbers,
        coalesce(list(hash(feature)) FILTER (feature LIKE '%=%'), []) AS indicators
    FROM ({MODEL_MATRIX}) JOIN minority USING (row_id) GROUP BY row_id),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_row_id,
        pow(list_distance(a.numbers, b.numbers), 2) + len(a.indicators) + len(b.indicators)
            - 2 * len(list_intersect(a.indicators, b.indicators)) AS squared
    FROM points a JOIN points b ON a.row_id <> b.row_id)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY round(squared, 9), neighbour_row_id))::INT AS ranking,
    neighbour_row_id, sqrt(squared) AS distance
FROM pairs QUALIFY ranking <= 5"""
