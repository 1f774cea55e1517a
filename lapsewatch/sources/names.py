"""SQL views that expose the current version of a stored table under a stable name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapsewatch.sources import files
from lapsewatch.sources.schemas import Schema
from lapsewatch.sources.versions import MAIN_TABLE, VersionedStore


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_parquet_view(
    spark: SparkSession,
    name: str,
    folders: Sequence[str],
    schema: Schema,
    temporary: bool = False,
) -> None:
    """Create or update the view ``name``, optionally database-qualified, over zero or more Parquet folders.

    The view is registered in the session catalog, so with a metastore it is visible to all SQL users; a ``temporary``
    view is session-scoped. It is altered atomically and never dropped, so readers always see a complete table.
    """
    columns = ", ".join(map(_quote_identifier, schema))
    selects = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(files.qualify_path(spark, folder))}"
        for folder in folders
    ]
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {_quote_identifier(column)}"
        for column, data_type in schema.items()
    )
    query = " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
    view = ".".join(map(_quote_identifier, name.split(".")))
    if temporary:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
    else:
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )


def create_published_view(
    spark: SparkSession,
    name: str,
    path: str,
    table: str = MAIN_TABLE,
    temporary: bool = False,
) -> None:
    """Create or update the view ``name`` over a table in the latest version published under ``path``."""
    version = VersionedStore(spark, path).latest()
    create_parquet_view(
        spark,
        name,
        [f"{version.path}/{table}"],
        dict(version.read(table).dtypes),
        temporary,
    )
