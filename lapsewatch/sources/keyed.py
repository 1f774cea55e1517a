"""A keyed table that supports idempotent batch upserts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.constants import create_empty_df
from lapsewatch.operators.joins import broadcast_if_small, is_small
from lapsewatch.runtime import materialize, scratch_scope
from lapsewatch.sources import files
from lapsewatch.sources.schemas import Schema, enforce_schema, to_ddl
from lapsewatch.sources.versions import MAIN_TABLE, Version, VersionedStore

COMPACTED = "compacted"
COMPACTION_THRESHOLD = 16
# Up to this many buckets, a merge skips the rebalance because each task can afford to write one file per bucket.
SMALL_BUCKET_COUNT = 32


class KeyedTable:
    """A merge-on-read table, bucketed by key hash. Each batch stores only the keys it changes.

    Reads return the latest rows for each key. A batch scans only the buckets containing its keys, and a bucket is
    compacted after ``compact_after`` changes to bound read cost. Batches are atomic, and a batch whose name has
    already been committed is skipped.

    The first rows written fix the bucket count: ``n_buckets``, or one per cluster core by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._n_buckets = n_buckets or spark.sparkContext.defaultParallelism
        self._store = VersionedStore(spark, path)
        self._versions: list[Version] = []
        self._folders: dict[str, list[str]] = defaultdict(list)

    def read(self) -> DataFrame:
        """Return the latest rows per key. Large tables first materialize their changed key hashes to scratch."""
        self._refresh()
        return self._current(self._folders)

    def upsert(self, batch_name: str, df: DataFrame) -> bool:
        """Replace all rows for the keys in ``df`` and insert new keys. Return False if the batch was skipped."""
        return self._apply(batch_name, lambda: df)

    def touched_buckets(self) -> Column:
        """Return an aggregate expression that collects the buckets of a batch's keys."""
        self._refresh()
        return F.collect_set(self._bucket())

    @scratch_scope()
    def merge(
        self,
        batch_name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        is_stored: bool = False,
        touched: Sequence[str] | None = None,
    ) -> bool:
        """Apply ``merge_fn`` to the union of ``df`` and the existing rows for its keys, then upsert the result.

        In a large table, matching rows are looked up by key hash and all other rows are left in place.
        ``df`` is read several times, so it is materialized first unless ``is_stored`` says it is already in storage.
        Pass the precomputed result of ``touched_buckets`` as ``touched`` to save one of those reads.
        """

        def build_merged_df() -> DataFrame:
            batch_df = df if is_stored else materialize(df)
            buckets = touched or [
                bucket
                for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
            ]
            return merge_fn(
                self._current(buckets, only=batch_df.select(*self.keys))
                .select(*df.columns)
                .union(batch_df)
            )

        return self._apply(batch_name, build_merged_df, gather=False)

    def _apply(
        self,
        batch_name: str,
        build_changes: Callable[[], DataFrame],
        gather: bool = True,
    ) -> bool:
        self._refresh()
        tag = f"batch-{batch_name}"
        if any(version.tag == tag for version in self._versions):
            return False
        self._publish(
            build_changes(), tag, gather or self._n_buckets > SMALL_BUCKET_COUNT
        )
        if to_compact := [
            bucket
            for bucket, folders in self._folders.items()
            if len(folders) > self.compact_after
        ]:
            self._publish(self._current(to_compact), COMPACTED)
        return True

    def _key_hash(self) -> Column:
        return F.xxhash64(*[F.col(name).cast(self.schema[name]) for name in self.keys])

    def _bucket(self) -> Column:
        """Return the bucket name, such as ``3-of-8``, which encodes the bucket count in the partition path."""
        return F.concat(
            F.pmod(self._key_hash(), F.lit(self._n_buckets)),
            F.lit(f"-of-{self._n_buckets}"),
        )

    def _current(
        self, buckets: Iterable[str], only: DataFrame | None = None
    ) -> DataFrame:
        folders_per_bucket = [
            self._folders[bucket] for bucket in buckets if bucket in self._folders
        ]
        if not folders_per_bucket:
            return create_empty_df(self.spark, to_ddl(self.schema))
        folders = [
            folder for bucket_folders in folders_per_bucket for folder in bucket_folders
        ]
        df = self._rows_in(folders) if only is None else self._of_keys(folders, only)
        if max(map(len, folders_per_bucket)) == 1:
            return df.select(*self.schema)
        if only is not None or is_small(df):
            return self._newest(df)
        flags_df = df.groupBy(self._key_hash().alias("_hash")).agg(
            F.expr("min(_version) < max(_version) AS changed")
        )
        changed_hashes_df = materialize(flags_df.filter("changed").select("_hash"))
        unchanged_df = self._by_hashes(df, changed_hashes_df, "left_anti").select(
            *self.schema
        )
        return unchanged_df.union(self._newest(self._by_hashes(df, changed_hashes_df)))

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        ddl = to_ddl({**self.schema, "_version": "int"})
        return (
            self.spark.read.schema(ddl).parquet(*folders)
            if folders
            else create_empty_df(self.spark, ddl)
        )

    def _by_hashes(
        self, df: DataFrame, hashes_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(
            broadcast_if_small(hashes_df), self._key_hash() == F.col("_hash"), how
        )

    def _of_keys(self, folders: Sequence[str], keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``. Hashes are only a prefilter; the final join uses the key columns.

        For a large table, full rows are read only from versions that contain a matching hash.
        """
        df = self._rows_in(folders)
        if not is_small(df):
            key_hash = self._key_hash().alias("_hash")
            observation = Observation()
            matches_df = df.select(key_hash, "_version").join(
                keys_df.select(key_hash).distinct(), "_hash", "left_semi"
            )
            matches_df = matches_df.distinct().observe(
                observation, F.collect_set("_version").alias("versions")
            )
            matched_hashes_df = materialize(matches_df.select("_hash"))
            matched_versions = observation.get["versions"]
            paths = tuple(
                f"{version.path}/"
                for version in self._versions
                if version.number in matched_versions
            )
            df = self._rows_in(
                [folder for folder in folders if folder.startswith(paths)]
            )
            df, keys_df = self._by_hashes(df, matched_hashes_df), self._by_hashes(
                keys_df, matched_hashes_df
            )
        keys_df = keys_df.distinct()
        return df.join(
            keys_df,
            [df[key].eqNullSafe(keys_df[key]) for key in self.keys],
            "left_semi",
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.rank().over(version_window))
            .filter("_age = 1")
            .select(*self.schema)
        )

    def _refresh(self) -> None:
        """List the commit markers once. Versions are immutable, so only new ones need indexing."""
        for version in self._store.versions()[len(self._versions) :]:
            self._note(version)

    def _note(self, version: Version) -> None:
        self._versions.append(version)
        table_path = f"{version.path}/{MAIN_TABLE}"
        for name in files.list_names(self.spark, table_path):
            if bucket := name.partition("bucket=")[2]:
                self._n_buckets = int(bucket.rpartition("-")[2])
                if version.tag == COMPACTED:
                    self._folders[bucket].clear()
                self._folders[bucket].append(f"{table_path}/{name}")

    def _publish(self, df: DataFrame, tag: str, gather: bool = True) -> None:
        """Write the next version. If ``gather`` is set, rebalance by bucket first to avoid small files."""
        df = enforce_schema(df, self.schema, self.path).withColumn(
            "key_bucket", self._bucket()
        )
        with self._store.publishing(tag, number=len(self._versions) + 1) as version:
            output_df = df.hint("rebalance", "key_bucket") if gather else df
            versioned_df = output_df.withColumn("_version", F.lit(version.number))
            versioned_df.write.parquet(
                f"{version.path}/{MAIN_TABLE}", partitionBy="key_bucket"
            )
        self._note(version)
