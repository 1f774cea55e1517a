"""Track the completed steps of a named run so it can resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from lapsewatch.sources import files
from lapsewatch.sources.versions import validate_tag


class ProgressTracker:
    """Store completion markers under ``<path>/_progress/<run_id>``. Without a ``run_id``, no step is skipped."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None):
        self._spark = spark
        self._folder = f"{path}/_progress/{validate_tag(run_id)}" if run_id else None

    def finished(self) -> set[str]:
        """Return the names of the steps marked complete for this run."""
        return (
            set(files.list_names(self._spark, self._folder)) if self._folder else set()
        )

    def mark(self, step: str) -> None:
        if self._folder:
            files.touch(self._spark, f"{self._folder}/{validate_tag(step)}")

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless complete. It must be idempotent, as it reruns if interrupted before being marked."""
        if step not in self.finished():
            action()
            self.mark(step)
