"""Test helpers for building small tables, running DuckDB over a data directory and comparing results."""

import itertools
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.schemas import GUEST_PANEL, INPUT_TABLES, Schema, to_ddl


def make_arrow_table(schema: Schema, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema. Fields missing from a record are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_synthetic_panel(spark: SparkSession, n_rows: int, **columns: str) -> DataFrame:
    """Build a panel with ``n_rows`` development rows and one row at the latest reference date.

    ``columns`` are SQL expressions over ``id``. Unspecified non-key columns are null.
    """
    key_exprs = {
        "row_id": "id",
        "user_id": "id",
        "ref_date": f"if(id < {n_rows}, '2024-12-31', '2025-12-31')",
    }
    exprs = key_exprs | columns
    cast_exprs = [
        f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in GUEST_PANEL.items()
    ]
    return spark.range(n_rows + 1).selectExpr(*cast_exprs)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables as Parquet files in the layout the library expects, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], records), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns, then rounded floats, so floating-point noise does not affect the order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        normalized = [
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            for value in row
        ]
        exact_keys = [
            repr(value)
            for value, is_float in zip(normalized, float_mask)
            if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return exact_keys, [
            "" if value is None else repr(round(value, 7) + 0.0) for value in floats
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(ours, theirs, floor: float) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=floor)
    return type(ours) is type(theirs) and ours == theirs


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to nine significant digits."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    abs_tolerances = [
        0.0 if name == "p_value" else 1e-12 for name in actual.column_names
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row, abs_tolerances)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(df: pd.DataFrame, score_col: str = "churn_score") -> float:
    """Compute ROC AUC from its definition: the fraction of churner/non-churner pairs ranked correctly."""
    score_diffs = np.subtract.outer(
        *(df.loc[df.churn == label, score_col].to_numpy() for label in (1, 0))
    )
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows Spark reads from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_at_call(target, name: str, call_number: int, after: bool = False):
    """Patch a function to raise ``Stopped`` on the given call, either before or after the original runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, name, inject_failure)
