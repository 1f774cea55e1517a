"""A Parquet table partitioned by snapshot date, with atomic replacement of each partition."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.constants import create_empty_df
from lapsewatch.functions.dates import as_date, as_dates
from lapsewatch.sources import files
from lapsewatch.sources.schemas import FEATURE_BOOK, Schema, enforce_schema, to_ddl

_EMPTY_MARKER = "empty"
# Fully qualified paths of the load folders created by this process. It never deletes files from other loads.
_process_load_ids: set[str] = set()


class SnapshotTable:
    """A snapshot table in which each load adds a new folder with one ``day=yyyy-MM-dd`` partition per date.

    An empty commit marker, ``_published/<date>_<number>_<load>``, switches a date to the new load. Loads never rename
    or overwrite files, so even after an interruption readers see either the complete old snapshot of a date or the
    complete new one. Supports concurrent readers and a single writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema = FEATURE_BOOK):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self, ref_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given snapshots (default: all). Return an empty DataFrame if the table does not exist yet."""
        folders = self.folders(ref_dates)
        if not folders:
            return create_empty_df(self.spark, to_ddl(self.schema))
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)

    def folders(self, ref_dates: Iterable[date] | None = None) -> list[str]:
        """Return the current partition paths for the given snapshots (default: all)."""
        commits = self._current()
        selected_dates = (
            sorted(commits)
            if ref_dates is None
            else [day for day in as_dates(ref_dates) if day in commits]
        )
        return [
            self._partition(load_id, day)
            for day in selected_dates
            if (load_id := commits[day][1]) != _EMPTY_MARKER
        ]

    def loaded_dates(self) -> list[date]:
        """Return every date ever loaded, including empty snapshots, using only the commit markers."""
        return sorted(self._current())

    def replace(self, df: DataFrame, ref_dates: Iterable[date]) -> None:
        """Replace the given snapshots with the rows in ``df``, creating the table if needed."""
        ref_dates = as_dates(ref_dates)
        df = enforce_schema(df, self.schema, "snapshot").filter(
            F.col("ref_date").isin(ref_dates)
        )
        if len(ref_dates) > 1:
            # Rebalance so that each task does not write a small file for every date.
            df = df.hint("rebalance", "ref_date")
        load_id = f"load-{uuid.uuid4().hex[:12]}"
        _process_load_ids.add(self._full_path(load_id))
        df.withColumn("day", F.col("ref_date")).write.parquet(
            f"{self.path}/{load_id}", partitionBy="day"
        )
        written_partitions = files.list_names(self.spark, f"{self.path}/{load_id}")
        self._publish(
            {
                day: load_id if f"day={day}" in written_partitions else _EMPTY_MARKER
                for day in ref_dates
            }
        )

    def clear(self, ref_date: date) -> list[str]:
        """Clear one snapshot and return the orphaned partition paths for the table owner to expire.

        An empty snapshot is committed first. The date's partition is then truncated in every load written by this
        process, whether current, superseded or uncommitted. Files from other runs are never deleted: they are left
        unreferenced and their partition paths are returned. A missing table or date is not an error.
        """
        day = as_date(ref_date)
        if day in self._current():
            self._publish({day: _EMPTY_MARKER})
        orphaned_partitions = []
        for load_id in files.list_names(self.spark, self.path):
            if load_id.startswith("load-") and files.exists(
                self.spark, partition := self._partition(load_id, day)
            ):
                if self._full_path(load_id) in _process_load_ids:
                    create_empty_df(self.spark, to_ddl(self.schema)).write.parquet(
                        partition, mode="overwrite"
                    )
                else:
                    orphaned_partitions.append(partition)
        return orphaned_partitions

    def _full_path(self, load_id: str) -> str:
        return files.qualify_path(self.spark, f"{self.path}/{load_id}")

    def _partition(self, load_id: str, ref_date: date) -> str:
        return f"{self.path}/{load_id}/day={ref_date}"

    def _current(self) -> dict[date, tuple[int, str]]:
        """Map each date to the version number and load ID of its latest commit marker."""
        markers = (
            name.split("_")
            for name in files.list_names(self.spark, f"{self.path}/_published")
        )
        return dict(
            sorted(
                (as_date(day), (int(version), load_id))
                for day, version, load_id in markers
            )
        )

    def _publish(self, load_ids_by_date: dict[date, str]) -> None:
        commits = self._current()
        for day, load_id in load_ids_by_date.items():
            version = commits[day][0] + 1 if day in commits else 1
            files.touch(
                self.spark, f"{self.path}/_published/{day}_{version:06d}_{load_id}"
            )
