"""Helpers for scratch directories on shared storage, intermediate tables and concurrent Spark actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_FILE_SPLIT_BYTES = 4 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder on storage that all executors share"
        )
    sc.setCheckpointDir(files.TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = files.TemporaryFolder(spark, get_shared_dir(spark))
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or function when it exits.

    Results must be written elsewhere before the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so a join broadcasts the table only when it is small and can split skewed keys otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_column: str
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Materialize ``rows`` partitioned by an integer column.

    Return the full table and one DataFrame per partition value, each with its own size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    prefix = f"{partition_column}="
    rows.write.parquet(path, partitionBy=partition_column)
    reader = spark.read.schema(rows.drop(partition_column).schema)
    partition_dirs = (
        name for name in files.list_names(spark, path) if name.startswith(prefix)
    )
    partitions = {
        int(name.removeprefix(prefix)): reader.parquet(f"{path}/{name}")
        for name in partition_dirs
    }
    return spark.read.schema(rows.schema).parquet(path), partitions


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size Spark uses to plan joins: exact for stored files, an overestimate for derived data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def materialize_if_large(
    rows: DataFrame, threshold_bytes: int | None = None
) -> DataFrame:
    """Materialize ``rows`` for accurate size statistics if its estimated size exceeds ``threshold_bytes``.

    The default is the session's auto-broadcast join threshold.
    """
    if threshold_bytes is None:
        threshold_bytes = get_broadcast_threshold(rows.sparkSession)
    return rows if estimate_size_bytes(rows) <= threshold_bytes else materialize(rows)


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if too few input splits would leave most cores idle.

    Inputs that are streaming, tiny or already parallel enough are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    n_tasks = min(n_cores, input_bytes // _MIN_BYTES_PER_TASK)
    n_splits = input_bytes // _MIN_FILE_SPLIT_BYTES + 1
    return rows.repartition(n_tasks) if n_tasks >= 4 * n_splits else rows


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(module)
