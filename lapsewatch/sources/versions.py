"""Versioned outputs, replaced atomically by publishing the next numbered version.

Each version is a folder of plain Parquet tables. It becomes visible only once an empty commit marker
of the same name exists under ``_published``, so a failed or interrupted run leaves readers on the
previous version. Nothing is renamed or overwritten, which makes this safe on object stores too.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.constants import create_empty_df
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.schemas import Schema, to_ddl

MAIN_TABLE = "rows"
ADDED_TABLE = "added"


def validate_tag(tag: str) -> str:
    """Validate that a run or batch name is safe to use in a file name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}", tag):
        raise ValueError(
            f"a name takes up to 100 letters, digits, '_', '.' and '-', not {tag!r}"
        )
    return tag


@dataclass(frozen=True)
class Version:
    """One version of a store. ``tag`` identifies the run or batch that wrote it."""

    spark: SparkSession
    number: int
    tag: str
    path: str

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")

    def write(
        self, rows: DataFrame, table: str = MAIN_TABLE, partition_by: str | None = None
    ) -> DataFrame:
        """Write one table and return a DataFrame backed by the written files."""
        rows.write.parquet(f"{self.path}/{table}", partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{table}")

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames backed by the written files."""
        write_tasks = [partial(self.write, df, table) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))


class VersionedStore:
    """Manage the versions under one path. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        markers = files.list_names(self.spark, f"{self.path}/_published")
        return sorted(map(self._version, markers), key=lambda version: version.number)

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return versions[-1]

    def find(self, tag: str) -> Version | None:
        """Return the latest version published with ``tag``, or None if there is none."""
        return next(
            (version for version in reversed(self.versions()) if version.tag == tag),
            None,
        )

    @contextmanager
    def publishing(
        self, tag: str = "run", number: int | None = None
    ) -> Iterator[Version]:
        """Yield the next version for writing, and publish it if the block exits without error.

        If the write depends on previously read versions, pass the expected next ``number`` to detect conflicts.
        """
        number = number or self._next_number()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}-{validate_tag(tag)}"
        yield self._version(name)
        if self._next_number() != number:
            raise RuntimeError(
                f"another job published version {number} under {self.path} first"
            )
        files.touch(self.spark, f"{self.path}/_published/{name}")

    def _next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def _version(self, name: str) -> Version:
        number, _attempt_id, tag = name.split("-", 2)
        return Version(self.spark, int(number), tag, f"{self.path}/{name}")


def read_versions(
    spark: SparkSession, versions: Sequence[Version], table: str, schema: Schema
) -> DataFrame:
    """Read ``table`` from all the given versions into a single DataFrame."""
    paths = [f"{version.path}/{table}" for version in versions]
    return (
        spark.read.schema(to_ddl(schema)).parquet(*paths)
        if paths
        else create_empty_df(spark, to_ddl(schema))
    )


def publish_tables(
    path: str, tables: Mapping[str, DataFrame], tag: str = "run"
) -> dict[str, DataFrame]:
    """Atomically replace a set of tables and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedStore(spark, path).publishing(tag) as version:
        return version.write_all(tables)


def replace_table(rows: DataFrame, path: str, tag: str = "run") -> DataFrame:
    """Create or replace the table at ``path`` and return a DataFrame backed by the written files."""
    with VersionedStore(rows.sparkSession, path).publishing(tag) as version:
        return version.write(rows)


def read_published(
    spark: SparkSession, path: str, table: str = MAIN_TABLE
) -> DataFrame:
    """Read a table from the latest version published under ``path``."""
    return VersionedStore(spark, path).latest().read(table)


def append_batch(rows: DataFrame, path: str, batch_name: str) -> None:
    """Append ``rows`` to an append-only table, unless ``batch_name`` has already been committed."""
    store = VersionedStore(rows.sparkSession, path)
    if store.find(batch_name) is None:
        with store.publishing(batch_name) as version:
            version.write(rows, ADDED_TABLE)


def read_appended(
    spark: SparkSession, path: str, schema: Schema, table: str = ADDED_TABLE
) -> DataFrame:
    """Read an append-only table as the union of all its published versions."""
    return read_versions(spark, VersionedStore(spark, path).versions(), table, schema)
