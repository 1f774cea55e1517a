"""Tests for table storage: overwrites, upserts, and atomicity when a write fails."""

import re
import shutil
import sqlite3
from contextlib import closing
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lapsewatch.operators import joins
from lapsewatch.sources import files
from lapsewatch.sources.keyed import KeyedTable
from lapsewatch.sources.names import create_parquet_view, create_published_view
from lapsewatch.sources.schemas import USERS, SchemaError, enforce_schema
from lapsewatch.sources.snapshots import SnapshotTable
from lapsewatch.sources.sqlite import read_sqlite
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.versions import (
    VersionedStore,
    publish_tables,
    read_published,
    replace_table,
)
from tests.support import Stopped, get_executed_plan, make_df, fail_at_call

SNAPSHOT_SCHEMA = {"ref_date": "date", "value": "int"}
KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
FIRST_DATE = date(2024, 12, 31)
SECOND_DATE = date(2025, 12, 31)


def df_from_tuples(spark, schema, *rows):
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def with_task_failure(df, failing_value):
    """Return ``df`` with an injected error that fails only the task processing ``failing_value``."""
    value_or_error = F.when(
        F.col("value") == failing_value, F.raise_error("task failed")
    ).otherwise(F.col("value"))
    return df.repartition(4).withColumn("value", value_or_error)


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def book(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "book"), SNAPSHOT_SCHEMA)
    table.replace(
        df_from_tuples(spark, SNAPSHOT_SCHEMA, (FIRST_DATE, 1), (SECOND_DATE, 2)),
        [FIRST_DATE, SECOND_DATE],
    )
    return table


def test_snapshot_replace_is_idempotent_and_preserves_other_dates(spark, book):
    for _ in range(2):
        book.replace(
            df_from_tuples(spark, SNAPSHOT_SCHEMA, (SECOND_DATE, 3), (FIRST_DATE, 9)),
            [SECOND_DATE],
        )
    assert content(book.read()) == [(FIRST_DATE, 1), (SECOND_DATE, 3)]


def test_empty_snapshot_overwrites_existing_snapshot(spark, book):
    book.replace(
        df_from_tuples(spark, SNAPSHOT_SCHEMA, (FIRST_DATE, 5)),
        [FIRST_DATE, SECOND_DATE],
    )
    assert content(book.read()) == [(FIRST_DATE, 5)]


def test_failed_write_preserves_existing_snapshot(spark, book):
    with pytest.raises(PySparkException, match="task failed"):
        book.replace(
            with_task_failure(
                df_from_tuples(
                    spark, SNAPSHOT_SCHEMA, *[(SECOND_DATE, n) for n in range(8)]
                ),
                7,
            ),
            [SECOND_DATE],
        )
    assert content(book.read()) == [(FIRST_DATE, 1), (SECOND_DATE, 2)]


@pytest.mark.parametrize("new", [[(SECOND_DATE, 3), (SECOND_DATE, 4)], []])
def test_snapshot_replace_is_atomic_when_interrupted_at_any_step(spark, book, new):
    new_df = df_from_tuples(spark, SNAPSHOT_SCHEMA, *new).repartition(2)
    original_df = book.read()
    for step in [(DataFrameWriter, "parquet"), (files, "list_names"), (files, "touch")]:
        for fail_after in (False, True):
            with fail_at_call(*step, 1, fail_after), pytest.raises(Stopped):
                book.replace(new_df, [SECOND_DATE])
            is_published = fail_after and step[1] == "touch"
            assert content(book.read()) == [
                (FIRST_DATE, 1),
                *(new if is_published else [(SECOND_DATE, 2)]),
            ]
    assert content(original_df) == [(FIRST_DATE, 1), (SECOND_DATE, 2)]


def test_clear_purges_rows_from_files_and_ignores_missing_snapshots(
    spark, book, tmp_path
):
    book.replace(df_from_tuples(spark, SNAPSHOT_SCHEMA, (FIRST_DATE, 7)), [FIRST_DATE])
    for ref_date in (FIRST_DATE, FIRST_DATE, date(2019, 12, 31)):
        book.clear(ref_date)
    assert content(
        spark.read.option("recursiveFileLookup", True).parquet(book.path)
    ) == [(SECOND_DATE, 2)]
    missing_table = SnapshotTable(spark, str(tmp_path / "missing"), SNAPSHOT_SCHEMA)
    missing_table.clear(FIRST_DATE)
    assert missing_table.read().count() == 0


def test_clear_soft_deletes_and_reports_partitions_from_another_run(
    spark, book, tmp_path
):
    copied_dir = shutil.copytree(book.path, tmp_path / "inherited")
    original_bytes = {file: file.read_bytes() for file in copied_dir.rglob("*.parquet")}
    copied_table = SnapshotTable(spark, str(copied_dir), SNAPSHOT_SCHEMA)
    partitions = copied_table.folders([FIRST_DATE])
    assert copied_table.clear(FIRST_DATE) == partitions != []
    assert content(copied_table.read()) == [(SECOND_DATE, 2)]
    assert {
        file: file.read_bytes() for file in copied_dir.rglob("*.parquet")
    } == original_bytes


def test_multi_table_publish_is_atomic(spark, tmp_path):
    path = str(tmp_path)
    old_df = df_from_tuples(spark, KEY_VALUE_SCHEMA, ("a", 1))
    new_df = df_from_tuples(spark, KEY_VALUE_SCHEMA, ("a", 2))
    publish_tables(path, {"left": old_df, "right": old_df})
    with pytest.raises(PySparkException, match="task failed"):
        publish_tables(path, {"left": new_df, "right": with_task_failure(new_df, 2)})
    assert content(read_published(spark, path, "left")) == [("a", 1)]
    publish_tables(path, {"left": new_df, "right": new_df})
    assert [version.number for version in VersionedStore(spark, path).versions()] == [
        1,
        2,
    ]
    assert content(read_published(spark, path, "right")) == [("a", 2)]


def test_empty_table_overwrites_existing_table(spark, tmp_path):
    replace_table(df_from_tuples(spark, KEY_VALUE_SCHEMA, ("a", 1)), str(tmp_path))
    replace_table(df_from_tuples(spark, KEY_VALUE_SCHEMA), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 0


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), VersionedStore(
        spark, str(tmp_path)
    ).publishing():
        replace_table(df_from_tuples(spark, KEY_VALUE_SCHEMA), str(tmp_path))


def test_rejects_path_traversal_in_version_tag(spark, tmp_path):
    with pytest.raises(ValueError, match="a name takes"):
        replace_table(
            df_from_tuples(spark, KEY_VALUE_SCHEMA), str(tmp_path), tag="../elsewhere"
        )


def test_upsert_replaces_rows_by_key_and_stays_idempotent_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2, n_buckets=1
    )
    assert table.read().count() == 0
    table.upsert(
        "one",
        df_from_tuples(
            spark, KEY_VALUE_SCHEMA, ("a", 1), ("a", 2), ("b", 1), (None, 1)
        ),
    )
    table.upsert("two", df_from_tuples(spark, KEY_VALUE_SCHEMA, ("a", 3)))
    table.upsert("three", df_from_tuples(spark, KEY_VALUE_SCHEMA, (None, 4)))
    table.upsert("four", df_from_tuples(spark, KEY_VALUE_SCHEMA, ("c", 5)))
    table.upsert("one", df_from_tuples(spark, KEY_VALUE_SCHEMA, ("a", 9)))
    assert content(table.read()) == [("a", 3), ("b", 1), ("c", 5), (None, 4)]
    assert not any("batch-one" in file for file in table.read().inputFiles())


def test_merge_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    initial_rows = [(f"k{i}", 1) for i in range(100)]
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], n_buckets=5).upsert(
        "all", df_from_tuples(spark, KEY_VALUE_SCHEMA, *initial_rows)
    )
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2, n_buckets=9
    )
    buckets_read = set()

    def sum_by_key(df):
        buckets_read.update(
            file.split("/")[-2] for file in df.inputFiles() if str(tmp_path) in file
        )
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    for batch_id in range(2):
        table.merge(
            str(batch_id),
            df_from_tuples(spark, KEY_VALUE_SCHEMA, ("k7", 10)),
            sum_by_key,
        )
    assert len(buckets_read) == 1
    assert dict(table.read().collect()) == dict(initial_rows) | {"k7": 21}
    assert sorted("compacted" in file for file in table.read().inputFiles()) == [
        False
    ] * 4 + [True]


def test_large_table_merge_and_read_shuffle_only_changed_keys(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", 5000)
    initial_rows = [(None, 1), *((f"k{i}", i) for i in range(3000))]
    plans = []
    table = KeyedTable(at_scale, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], n_buckets=2)
    table.upsert("all", df_from_tuples(at_scale, KEY_VALUE_SCHEMA, *initial_rows))

    def sum_by_key(df):
        plans.append(get_executed_plan(df))
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    for batch_id in range(2):
        table.merge(
            str(batch_id),
            df_from_tuples(
                at_scale, KEY_VALUE_SCHEMA, ("k7", 10), (None, 2), ("new", 3)
            ),
            sum_by_key,
        )
    assert content(table.read()) == sorted(
        (dict(initial_rows) | {"k7": 27, None: 5, "new": 6}).items(), key=str
    )
    assert all(
        re.search(r"BroadcastHashJoin \[xxhash64.*LeftSemi", plan) for plan in plans
    )
    assert re.search(
        r"BroadcastHashJoin \[xxhash64.*LeftAnti", get_executed_plan(table.read())
    )


def test_merge_reads_rows_only_from_versions_with_matching_keys(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", 0)
    table = KeyedTable(at_scale, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], n_buckets=1)
    versions_read = []
    for batch_id, rows in {
        "one": [("a", 1), (None, 1)],
        "two": [("b", 2)],
        "three": [(None, 3)],
    }.items():
        table.upsert(batch_id, df_from_tuples(at_scale, KEY_VALUE_SCHEMA, *rows))

    def sum_by_key(df):
        versions_read.append(
            set(re.findall(r"-batch-(\w+)/", " ".join(df.inputFiles())))
        )
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    table.merge(
        "known",
        df_from_tuples(at_scale, KEY_VALUE_SCHEMA, (None, 10), (None, 10)),
        sum_by_key,
    )
    table.merge("new", df_from_tuples(at_scale, KEY_VALUE_SCHEMA, ("c", 4)), sum_by_key)
    table.merge("empty", df_from_tuples(at_scale, KEY_VALUE_SCHEMA), sum_by_key)
    assert versions_read == [{"one", "three"}, set(), set()]
    assert content(table.read()) == [("a", 1), ("b", 2), ("c", 4), (None, 23)]


def test_published_view_resolves_to_latest_version_across_sessions(spark, tmp_path):
    create_parquet_view(spark, "latest_pairs", [], KEY_VALUE_SCHEMA)
    assert spark.table("latest_pairs").dtypes == list(KEY_VALUE_SCHEMA.items())
    for rows in ([("a", 1)], [], [("a", 2)]):
        replace_table(df_from_tuples(spark, KEY_VALUE_SCHEMA, *rows), str(tmp_path))
        create_published_view(spark, "latest_pairs", str(tmp_path))
        assert content(spark.newSession().sql("SELECT * FROM latest_pairs")) == rows


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    df_from_tuples(spark, {"user_id": "int", "age_group": "string"}).write.parquet(
        str(tmp_path / "users.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="users: column user_id is int, not string; column user_gender is missing",
    ):
        read_table(spark, str(tmp_path), "users")


def test_enforce_schema_widens_numeric_types_and_drops_extra_columns(spark):
    assert enforce_schema(
        df_from_tuples(spark, KEY_VALUE_SCHEMA), {"value": "double"}, "pairs"
    ).dtypes == [("value", "double")]


def test_partitioned_sqlite_read_returns_each_row_once(spark, tmp_path):
    db_path = str(tmp_path / "odd name?.sqlite")
    with closing(sqlite3.connect(db_path)) as connection, connection:
        connection.execute("CREATE TABLE ratings (id, score)")
        rows = [
            (1, "a", 0.1),
            (2, 7, 3),
            (5, None, "4.5"),
            (9, "é", "n/a"),
            (10, "", None),
        ]
        connection.executemany(
            "INSERT INTO ratings (rowid, id, score) VALUES (?, ?, ?)", rows
        )
    ratings_df = read_sqlite(
        spark, db_path, "ratings", {"id": "string", "score": "double"}, rows_per_task=3
    )
    assert content(ratings_df) == [
        ("", None),
        ("7", 3.0),
        ("a", 0.1),
        ("é", None),
        (None, 4.5),
    ]
    with pytest.raises(SchemaError, match="user_id"):
        read_sqlite(spark, db_path, "users", USERS)
