"""Parallel SQLite table reader for teams migrating data from SQLite."""

import math
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.runtime import register_pickle_by_value
from lapsewatch.sources.schemas import Schema, SchemaError, to_ddl

ROWS_PER_TASK = 250_000
MAX_TASKS = 10_000
_ROWS_PER_FETCH = 10_000
_ARROW_TYPES = {"string": pa.string(), "double": pa.float64()}

# SQLite does not enforce column types. Non-numeric text in a numeric column is read as null.
_CAST_TEMPLATES = {
    "string": "CAST({0} AS TEXT)",
    "double": "CASE WHEN {0} = CAST({0} AS REAL) THEN CAST({0} AS REAL) END",
}

register_pickle_by_value(sys.modules[__name__])


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _read_ranges(
    uri: str, query: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        for bounds in (bounds for batch in batches for bounds in batch.to_pylist()):
            cursor = connection.execute(query, bounds)
            while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                yield pa.record_batch(list(zip(*rows)), schema=schema)


def read_sqlite(
    spark: SparkSession,
    db_path: str,
    table: str,
    schema: Schema,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Read a table's declared string and double columns, with one rowid range per task.

    The database is opened read-only and must be available at the same path on every executor.
    """
    uri = f"{Path(db_path).resolve(strict=True).as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        table_columns = {
            name
            for (name,) in connection.execute(
                "SELECT name FROM pragma_table_info(?)", [table]
            )
        }
        if missing_columns := [name for name in schema if name not in table_columns]:
            raise SchemaError(
                f"{table}: {db_path} lacks the columns {', '.join(missing_columns)}"
            )
        min_rowid, max_rowid = (
            connection.execute(
                f"SELECT ifnull({agg_fn}(rowid), 0) FROM {_quote_identifier(table)}"
            ).fetchone()[0]
            for agg_fn in ("min", "max")
        )
    stride = max(rows_per_task, math.ceil((max_rowid - min_rowid + 1) / MAX_TASKS))
    lower_bounds_df = spark.range(
        min_rowid,
        max_rowid + 1,
        stride,
        math.ceil((max_rowid - min_rowid + 1) / stride),
    )
    columns = ", ".join(
        _CAST_TEMPLATES[data_type].format(_quote_identifier(name))
        for name, data_type in schema.items()
    )
    query = f"SELECT {columns} FROM {_quote_identifier(table)} WHERE rowid >= :id AND rowid < :id + {stride}"
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return lower_bounds_df.mapInArrow(
        partial(_read_ranges, uri, query, arrow_schema), to_ddl(schema)
    )
