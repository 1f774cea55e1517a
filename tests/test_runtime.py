"""Tests for scratch storage, concurrent actions and column expression helpers."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import count_at_most
from lapsewatch.functions.hashing import digest
from lapsewatch.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_dir,
    repartition_if_needed,
)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope():
        run_concurrently(session, [lambda: materialize(unscoped_df)] * 2)
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "retention")
    try:
        assert run_concurrently(
            spark, [lambda: 1, lambda: sc.getLocalProperty("team")]
        ) == [1, "retention"]
    finally:
        sc.setLocalProperty("team", None)


@pytest.mark.parametrize("n_rows", [10, 10**12])
def test_tiny_and_large_inputs_are_not_repartitioned(spark, n_rows):
    df = spark.range(n_rows)
    assert repartition_if_needed(df) is df


def test_binary_search_matches_linear_count(spark):
    df = spark.range(40 * 30).selectExpr(
        "transform(array_repeat(0, int(id DIV 30)), (zero, i) -> i DIV 2) AS ascending",
        "id % 30 - 2 AS value",
    )
    expected_count = F.expr("size(filter(ascending, element -> element <= value))")
    assert (
        df.filter(
            count_at_most(F.col("ascending"), F.col("value")) == expected_count
        ).count()
        == 40 * 30
    )


def test_digest_distinguishes_null_positions_and_column_boundaries(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('ab', 'c'), ('a', 'bc'), (NULL, NULL)"
    )
    assert df.select(*digest(*df.columns)).distinct().count() == 7
