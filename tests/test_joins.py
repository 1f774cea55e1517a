"""Tests that salted joins match plain joins and mitigate key skew with adaptive query execution disabled."""

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.joins import salted_join, split_join
from lapsewatch.runtime import materialize
from tests.support import get_executed_plan

N_ROWS = 90_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    return session


@pytest.fixture
def rows(session):
    """Return the skewed left side: a third of the join keys are 0 and another third are null."""
    return session.range(N_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS key_salt"
    )


@pytest.fixture
def table(session):
    """Return the right side, with two rows for each even join key."""
    return session.range(N_ROWS).selectExpr("id - id % 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    salted = salted_join(rows, table, ["key"], how)
    plain = rows.join(table, "key", how)
    sort_keys = [(name, "ascending") for name in plain.columns]
    assert (
        salted.toArrow().sort_by(sort_keys).equals(plain.toArrow().sort_by(sort_keys))
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(rows, table):
    joined = salted_join(rows, table.where("key = value"), ["key"], "left")
    partition_sizes = (
        joined.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == N_ROWS and partition_sizes.max() < N_ROWS / 7


def test_split_join_respects_session_broadcast_threshold(session, rows, table):
    table = materialize(table)
    assert "Broadcast" not in get_executed_plan(split_join(rows, table, ["key"]))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert "hashpartitioning" not in get_executed_plan(split_join(rows, table, ["key"]))


def test_salted_join_handles_empty_inputs_and_unhashable_columns(rows, table):
    assert salted_join(rows.limit(0), table, ["key"]).isEmpty()
    with_map = rows.withColumn("tags", F.expr("map('a', key)"))
    assert salted_join(with_map, table.limit(0), ["key"], "left").count() == N_ROWS


def test_salted_join_matches_int_and_bigint_keys(rows, table):
    int_key_df = table.selectExpr("int(key) AS key")
    assert (
        salted_join(rows, int_key_df, ["key"]).count()
        == rows.join(int_key_df, "key").count()
    )
