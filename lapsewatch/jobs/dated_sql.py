"""Run a user-provided SQL query once per reference date."""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.functions.dates import as_date, as_dates
from lapsewatch.sources.versions import MAIN_TABLE, VersionedStore

_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED = r"""'(?:\\.|[^'\\])*+'|"(?:\\.|[^"\\])*+"|`[^`]*+`"""
# Match a semicolon followed only by comments. Quoted strings and comments match first, so they are preserved.
_TRAILING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*+\Z)", re.DOTALL
)


def run_query_for_date(
    query: str, tables: Mapping[str, DataFrame], ref_date: date
) -> DataFrame:
    """Run a query over ``tables``, with the date bound to the parameter ``:ref_date``.

    The tables are exposed as CTEs scoped to this query, so existing session views are not replaced.
    """
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = _TRAILING_SEMICOLON.sub(r"\1", query).replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{body}\n)",
        args={"ref_date": as_date(ref_date)},
        **tables,
    )


def run_query_file(
    query_file: str,
    tables: Mapping[str, DataFrame],
    ref_dates: Iterable[date],
    table_path: str,
) -> DataFrame:
    """Run the query in a UTF-8 file for each date, write the results to a single table, and return it.

    The first date creates the table and the rest append to it. It is published only after all writes succeed.
    """
    ref_dates = as_dates(ref_dates)
    if not ref_dates:
        raise ValueError("give at least one date to run the query for")
    with open(query_file, encoding="utf-8-sig") as file:
        query = file.read()
    first_df, *remaining_dfs = (
        run_query_for_date(query, tables, ref_date) for ref_date in ref_dates
    )
    with VersionedStore(first_df.sparkSession, table_path).publishing() as version:
        version.write(first_df)
        for df in remaining_dfs:
            df.write.parquet(f"{version.path}/{MAIN_TABLE}", mode="append")
    return version.read()
