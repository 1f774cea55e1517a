"""Partition the feature space into cells with a bounded number of points, and route rows to those cells.

As in a range partitioner, a fixed-size sample splits the space into at most about ``FAN_OUT`` regions. While regions
are larger than a cell, each is subdivided on the executors using a denser sample of its own points. As a result,
neither the cell size nor the amount collected to the driver grows with the input.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.hashing import SEED, random_fraction, random_index
from lapsewatch.ml import regions
from lapsewatch.ml.regions import RegionTree
from lapsewatch.runtime import materialize, register_pickle_by_value

CELL_SIZE = 8192
FAN_OUT = 1024
_SAMPLED_PER_CELL = 64
_POINTS_PER_TASK = 200_000

Batches = Iterator[pa.RecordBatch]
# Yields (leaf id, rows) pairs that assign a batch's rows to the leaves of a region tree.
BatchRouter = Callable[
    [RegionTree, pa.RecordBatch], Iterator[tuple[int, pa.RecordBatch]]
]

register_pickle_by_value(regions)
register_pickle_by_value(sys.modules[__name__])


def to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the ``point`` column to a matrix with one row per point."""
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def to_home(
    space: RegionTree, batch: pa.RecordBatch
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Route each row to the cell that contains it."""
    return (
        (leaf_id, batch.take(indices))
        for leaf_id, indices in space.homes(to_point_matrix(batch))
    )


def iter_cell_queries[T](
    build_index: Callable[[pa.RecordBatch], T], batches: Batches
) -> Iterator[tuple[T, pa.RecordBatch]]:
    """Build an index from each cell's reference rows, which must come first, and yield it with each query batch."""

    def split_by_cell() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
            yield from (
                batch[start:end] for start, end in pairwise([0, *starts, len(batch)])
            )

    for _, cell_chunks in groupby(
        split_by_cell(), key=lambda chunk: chunk["cell"][0].as_py()
    ):
        reference_batches, index = [], None
        for chunk in cell_chunks:
            n_references = chunk["visiting"].false_count
            if n_references:
                reference_batches.append(chunk[:n_references])
            if n_references < len(chunk):
                index = index or build_index(pa.concat_batches(reference_batches))
                yield index, chunk[n_references:].drop_columns("visiting")


def _route_batch(
    router: BatchRouter, space: RegionTree, batch: pa.RecordBatch
) -> Batches:
    """Route a batch one level down. Cell ids have one digit per level; a level has fewer leaves than sampled points."""
    for leaf_id, routed in router(space, batch):
        cell_ids = routed["cell"].to_numpy() * (FAN_OUT * _SAMPLED_PER_CELL) + leaf_id
        yield routed.drop_columns("cell").append_column("cell", pa.array(cell_ids))


class CellPartitioner:
    """Spatial partitioner for a table of ``id``, ``point`` and ``n_numeric``. Each cell has all points or at least ``k``."""

    def __init__(self, points: DataFrame, k: int, cell_size: int = CELL_SIZE):
        counts = points.agg(
            F.count("*"), F.max("n_numeric"), F.max(F.size("point"))
        ).first()
        n_points, self.n_numeric, dimension = (count or 1 for count in counts)
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        self.n_tasks = max(
            min(n_cores, math.ceil(n_points / cell_size)), n_points // _POINTS_PER_TASK
        )
        self._cut = partial(
            RegionTree,
            n_numeric=self.n_numeric,
            leaf_size=_SAMPLED_PER_CELL,
            min_size=max(k, 8),
            from_sample=True,
        )

        region_sizes = [cell_size]
        while region_sizes[0] * FAN_OUT < n_points:
            region_sizes.insert(0, region_sizes[0] * FAN_OUT)
        random_value = random_fraction(SEED, "cells", "id")
        root_sample, *level_samples = (
            points.filter(random_value < _SAMPLED_PER_CELL / size).select("id", "point")
            for size in region_sizes
        )
        self._top = self._cut(
            np.reshape(
                [row.point for row in sorted(root_sample.collect())], (-1, dimension)
            )
        )
        self._levels = []
        for sample, size in zip(level_samples, region_sizes):
            self._levels.append(
                (
                    materialize(self.route(sample, to_home)),
                    math.ceil(size / _POINTS_PER_TASK),
                )
            )

    def meet(
        self, references: DataFrame, queries: DataFrame, *salt_cols: str
    ) -> DataFrame:
        """Union reference and query rows, partitioned by ``cell`` and salt, and sorted as ``iter_cell_queries`` requires."""
        references = references.selectExpr("*", "false visiting")
        queries = queries.selectExpr("*", "true visiting")
        combined = queries.unionByName(
            references, allowMissingColumns=True
        ).repartition(self.n_tasks, "cell", *salt_cols)
        return combined.drop(*salt_cols).sortWithinPartitions("cell", "visiting", "id")

    def route(self, rows: DataFrame, router: BatchRouter) -> DataFrame:
        """Route rows through every level, returning each row once per ``cell`` that ``router`` assigns it to."""
        root_tree, build_tree = self._top, self._cut

        def route_root_level(batches: Batches) -> Batches:
            return (
                routed
                for batch in batches
                for routed in _route_batch(router, root_tree, batch)
            )

        def build_subtree(sample: pa.RecordBatch) -> RegionTree:
            return build_tree(
                to_point_matrix(sample)[np.unique(sample["id"], return_index=True)[1]]
            )

        def route_next_level(batches: Batches) -> Batches:
            return (
                routed
                for tree_and_batch in iter_cell_queries(build_subtree, batches)
                for routed in _route_batch(router, *tree_and_batch)
            )

        rows = rows.withColumn("cell", F.lit(0).cast("bigint"))
        schema = rows.schema.simpleString()
        rows = rows.mapInArrow(route_root_level, schema)
        for sample, n_salts in self._levels:
            # Salt each region's rows to spread them across tasks, and replicate its full sample for every salt value.
            replicated_sample = sample.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
            )
            salted_rows = rows.withColumn(
                "lane", random_index(n_salts, SEED, "lane", "id")
            )
            rows = self.meet(replicated_sample, salted_rows, "lane").mapInArrow(
                route_next_level, schema
            )
        return rows
