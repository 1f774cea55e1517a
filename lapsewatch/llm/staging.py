"""Staging tables on shared storage, and Spark helpers shared by several operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.runtime import estimate_size_bytes, create_scratch_dir, scratch_scope
from lapsewatch.sources.files import TemporaryFolder, qualify_path

MAX_BROADCAST_IDS = 1_000_000

# Shuffle files are not needed once a step is materialized. Split skewed join keys even if that adds a shuffle.
_WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Allowing concurrent writers stops Spark from sorting by bucket, which is unnecessary when a task holds one bucket.
_WHILE_BUCKETING = {**_WHILE_STORING, "spark.sql.maxConcurrentOutputFileWriters": "2"}


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str] = _WHILE_STORING
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def stored(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch space unless ``path`` is given, and read it back.

    The table survives executor loss. When joining materialized tables, Spark has accurate sizes for both sides and
    splits skewed keys across as many tasks as needed.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark)}/rows"
    with _temporary_spark_conf(spark):
        rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _n_buckets(rows: DataFrame) -> int:
    """Estimate a bucket count close to the number of partitions AQE would coalesce a shuffle of ``rows`` into."""
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bucket_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // bucket_bytes + 1,
    )
    return min(target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialise_bucketed(rows: DataFrame, key: str, sized_like: DataFrame) -> DataFrame:
    """Like ``stored``, but bucketed by ``key``: rows are shuffled once, and joins on it shuffle only the other side.

    The bucket count is based on ``sized_like``, because Spark underestimates projections of large columns.
    """
    spark = rows.sparkSession
    n_buckets = _n_buckets(sized_like)
    table_name = f"lapsewatch_{uuid.uuid4().hex}"
    path = f"{create_scratch_dir(spark)}/rows"
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    try:
        with _temporary_spark_conf(spark, _WHILE_BUCKETING):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=qualify_path(spark, path),
                compression="zstd",
            )
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog entry. The files and the DataFrame remain valid after it is dropped.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class PartitionedScratchTable:
    """A scratch table with one directory per zero-based ``part``, so partitions can be deleted once consumed."""

    def __init__(self, rows: DataFrame, n_partitions: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        path = create_scratch_dir(self._spark)
        self._folders = [
            TemporaryFolder(self._spark, path, prefix="tag=")
            for _ in range(n_partitions)
        ]
        tagged = rows.withColumn(
            "tag", F.lit([folder.tag for folder in self._folders])[F.col("part")]
        )
        with _temporary_spark_conf(self._spark):
            tagged.write.parquet(
                path, mode="append", partitionBy="tag", compression="zstd"
            )

    def read(self, partitions: slice = slice(None)) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self._spark.read.schema(self._schema).parquet(
            *(folder.path for folder in self._folders[partitions])
        )

    def free(self, partitions: slice) -> None:
        """Delete partitions that will not be read again."""
        for folder in self._folders[partitions]:
            folder.remove()


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and clean up its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(rows.sparkSession)}/rows"
        with scratch_scope():
            return stored(step(rows, *args, **kwargs), path)

    return wrapper


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter for tasks that lazily evaluates ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so the caller must ensure their size is bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_build


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def corpus_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``."""
    return docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))


def corpus_strings(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep documents whose ``doc_id`` is in the materialized table ``ids``, or exclude them with ``left_anti``.

    The ids are broadcast if there are few enough, to avoid shuffling the texts; otherwise both sides are shuffled.
    """
    ids = ids.select(doc_id())
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    ).select(docs["*"])


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans. ``keys`` must identify at most one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    with_group_starts = spans.select(*keys, "start", "end", group_start.alias("opens"))
    labeled_spans = with_group_starts.select(
        *keys, F.max("opens").over(window).alias("start"), "end"
    )
    return labeled_spans.groupBy(*keys, "start").agg(F.max("end").alias("end"))
