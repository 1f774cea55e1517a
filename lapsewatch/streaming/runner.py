"""Shared streaming job infrastructure: checkpointing, micro-batch handlers and target tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.runtime import scratch_scope
from lapsewatch.sources.keyed import KeyedTable

Transform = Callable[[DataFrame], DataFrame]

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query inherits them at startup.

    RocksDB keeps aggregation state on disk rather than on the heap. A local session cannot scale out,
    so it gets one state store per core, as each store adds overhead to every micro-batch.
    """
    defaults = dict(STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``store`` writes each micro-batch to the table under ``path``, and ``read`` loads that table.

    On restart, Spark replays the unfinished batch with the same ID and ``store`` applies each ID once,
    giving exactly-once results. The checkpoint is stored under ``path`` because batch IDs are only
    meaningful relative to it. Jobs use no watermark, so late data is never dropped.
    """

    stream: DataFrame
    path: str
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with Spark ``trigger`` options, such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.foreachBatch(
            scratch_scope()(self.store)
        ).outputMode(self.output_mode)
        with _use_state_store_defaults(self.stream.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/_checkpoint"
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the target table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def build_upsert_job(
    aggregated_df: DataFrame, table: KeyedTable, transform: Transform = lambda df: df
) -> StreamJob:
    """Build a job that upserts the streaming aggregates updated by each micro-batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(str(batch_id), transform(updates_df)):
            # Spark commits aggregation state only when the batch is consumed, so write skipped batches to a noop sink.
            updates_df.write.format("noop").mode("append").save()

    return StreamJob(aggregated_df, table.path, upsert_batch, table.read, "update")


def build_merge_job(
    stream_df: DataFrame,
    table: KeyedTable,
    reduce_batch: Transform,
    merge_fn: Transform,
) -> StreamJob:
    """Build a job that reduces each micro-batch, then merges it with existing rows by key using ``merge_fn``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(str(batch_id), reduce_batch(batch_df), merge_fn)

    return StreamJob(stream_df, table.path, merge_batch, table.read)
