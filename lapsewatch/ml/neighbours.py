"""Distributed k-nearest-neighbour self-joins that avoid a cross join.

The exact search:

1. Limit duplicates of each point to the few that can be returned as neighbours. These are the candidates.
2. Partition the feature space into cells of bounded size (see ``cells``).
3. Search each point's home cell to get an upper bound on its search radius.
4. Shuffle the point only to the other cells within that radius, and merge the results into a top-k.

The approximate search needs a single shuffle. Each point is replicated to a fixed number of adjacent cells, and
is queried only against its home cell, including the replicas there.

``points`` must have a unique integer ID and the ``numbers`` and ``slots`` columns produced by a ``Preparation``.
Distances are Euclidean.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.hashing import DIGEST_COLUMNS, SEED, digest, random_fraction
from lapsewatch.ml.cells import (
    CELL_SIZE,
    Batches,
    CellPartitioner,
    to_point_matrix,
    to_home,
    iter_cell_queries,
)
from lapsewatch.ml.regions import PLACES, CellIndex, RegionTree
from lapsewatch.operators.joins import lookup_join
from lapsewatch.runtime import materialize, register_pickle_by_value

N_NEIGHBOURS = 5
N_ADJACENT_CELLS = 2
_JITTER = 1e-12
_RESULT_SCHEMA = (
    "id bigint, point array<double>, home bigint,"
    " closest array<struct<rounded double, neighbour_id bigint, squared double>>"
)

NeighbourSearch = Callable[[DataFrame, str, int], DataFrame]

register_pickle_by_value(sys.modules[__name__])


def _search_cells(n_numeric: int, k: int, batches: Batches) -> Batches:
    """Find each query point's nearest candidates in the cell it was routed to."""

    def build_index(candidates: pa.RecordBatch) -> CellIndex:
        return CellIndex(
            candidates["id"].to_numpy(), to_point_matrix(candidates), n_numeric
        )

    for index, queries in iter_cell_queries(build_index, batches):
        query_rows, ids, sq_distances = index.nearest(
            to_point_matrix(queries), queries["limit"].to_numpy(), k
        )
        matches = pa.record_batch(
            {
                "rounded": sq_distances.round(PLACES),
                "neighbour_id": ids,
                "squared": sq_distances,
            }
        )
        offsets = np.searchsorted(query_rows, np.arange(len(queries) + 1))
        closest = pa.ListArray.from_arrays(offsets, matches.to_struct_array())
        yield queries.select(["id", "point", "home"]).append_column("closest", closest)


def _route_within_limit(
    space: RegionTree, batch: pa.RecordBatch
) -> Iterator[tuple[int, pa.RecordBatch]]:
    return (
        (cell_id, batch.take(indices))
        for cell_id, indices in space.within(
            to_point_matrix(batch), batch["limit"].to_numpy()
        )
    )


def _find_nearest_by_point(candidates: DataFrame, k: int, cell_size: int) -> DataFrame:
    """Return each distinct point's digest with its ``k`` nearest candidates in ``closest``, sorted by distance."""
    partitioner = CellPartitioner(candidates, k, cell_size)
    routed = partitioner.route(candidates.select("id", "point", "copy_no"), to_home)

    def search(queries: DataFrame) -> DataFrame:
        return partitioner.meet(routed.drop("copy_no"), queries).mapInArrow(
            partial(_search_cells, partitioner.n_numeric, k), _RESULT_SCHEMA
        )

    distinct_points = routed.filter("copy_no = 1").drop("copy_no")
    home_results = materialize(
        search(
            distinct_points.withColumns(
                {"home": F.col("cell"), "limit": F.lit(math.inf)}
            )
        )
    )
    sq_radius = F.coalesce(F.get("closest", k - 1)["squared"], F.lit(math.inf)).alias(
        "limit"
    )
    queries = partitioner.route(
        home_results.select("id", "point", "home", sq_radius), _route_within_limit
    ).filter("cell <> home")
    # Each point collects one list of up to k candidates per cell that intersects its search radius.
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("closest"))), 1, k).alias(
        "closest"
    )
    return home_results.union(search(queries)).groupBy(*digest("point")).agg(top_k)


def nearest_neighbours(
    points: DataFrame, id_column: str, k: int = N_NEIGHBOURS, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Join each row to its ``k`` nearest other rows, adding ``ranking``, ``neighbour_id`` and ``distance``.

    Ties are broken by ID. ``cell_size`` bounds memory use per task and does not affect the result.
    """
    df = points.withColumn(
        "point", F.concat("numbers", F.col("slots").cast("array<double>"))
    )
    df = df.select("*", *digest("point"))
    # Keep k + 1 duplicates because a point also matches itself. Spark applies this limit before the shuffle as well.
    copy_no = F.row_number().over(
        Window.partitionBy(*DIGEST_COLUMNS).orderBy(id_column)
    )
    candidates = materialize(
        df.withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= k + 1)
        .selectExpr(
            f"bigint(`{id_column}`) AS id",
            "point",
            "copy_no",
            "size(numbers) AS n_numeric",
        )
    )
    nearest_by_point = _find_nearest_by_point(candidates, k + 1, cell_size)
    neighbours = F.slice(
        F.filter(
            "closest", lambda candidate: candidate["neighbour_id"] != F.col(id_column)
        ),
        1,
        k,
    )
    pairs = lookup_join(df, nearest_by_point, DIGEST_COLUMNS).select(
        *points.columns, F.posexplode(neighbours)
    )
    return pairs.select(
        *points.columns,
        F.expr("pos + 1 AS ranking"),
        "col.neighbour_id",
        F.sqrt("col.squared").alias("distance"),
    )


def _route_to_home_and_adjacent(
    space: RegionTree, batch: pa.RecordBatch
) -> Iterator[tuple[int, pa.RecordBatch]]:
    yield from to_home(space, batch)
    originals = batch.filter(batch["at_home"])
    if len(originals):
        flag_index = originals.schema.get_field_index("at_home")
        replicas = originals.set_column(
            flag_index, originals.field(flag_index), pa.repeat(False, len(originals))
        )
        yield from (
            (cell_id, replicas.take(indices))
            for cell_id, indices in space.next_doors(
                to_point_matrix(originals), N_ADJACENT_CELLS
            )
        )


def _search_home_cell(n_numeric: int, k: int, cell: pa.Table) -> pa.Table:
    """Find neighbours for the non-replica points in one cell. Duplicate points share a single query."""
    (batch,) = cell.sort_by("id").combine_chunks().to_batches()
    ids = batch["id"].to_numpy()
    points = np.ascontiguousarray(to_point_matrix(batch)[:, 1:])
    query_rows = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    _, first_rows, group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    order = np.argsort(group_ids, kind="stable")
    candidate_rows = order[
        np.arange(len(ids)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]
    query_groups, query_inverse = np.unique(group_ids[query_rows], return_inverse=True)
    index = CellIndex(ids[candidate_rows], points[candidate_rows], n_numeric)
    _, neighbour_ids, sq_distances = index.nearest(
        points[first_rows[query_groups]], np.full(len(query_groups), np.inf), k + 1
    )

    neighbour_ids, sq_distances = (
        values.reshape(len(query_groups), -1)[query_inverse]
        for values in (neighbour_ids, sq_distances)
    )
    is_not_self = neighbour_ids != ids[query_rows, None]
    rankings = np.cumsum(is_not_self, axis=1, dtype=np.int32)
    mask = is_not_self & (rankings <= k)
    pairs = {
        "ranking": rankings[mask],
        "neighbour_id": neighbour_ids[mask],
        "distance": np.sqrt(sq_distances[mask]),
    }
    return pa.table({"id": ids[query_rows[mask.nonzero()[0]]], **pairs})


def near_neighbours(
    points: DataFrame, id_column: str, k: int = N_NEIGHBOURS, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each row's ID with the ``ranking``, ``neighbour_id`` and ``distance`` of ``k`` approximate neighbours.

    Distances are exact. Recall against the true ``k`` nearest neighbours is about 96%.
    """
    # Prepend a dimension of negligible jitter so that duplicate points can be spread over as many cells as needed.
    jitter = F.array(random_fraction(SEED, "jitter", id_column) * _JITTER)
    point = F.concat(jitter, "numbers", F.col("slots").cast("array<double>")).alias(
        "point"
    )
    df = points.select(
        F.col(id_column).cast("bigint").alias("id"),
        point,
        F.expr("size(numbers) + 1 AS n_numeric"),
    )
    partitioner = CellPartitioner(df, k + 1, cell_size)
    n_numeric = partitioner.n_numeric - 1

    def search(cell: pa.Table) -> pa.Table:
        return _search_home_cell(n_numeric, k, cell)

    routed = partitioner.route(
        df.select("id", "point", F.lit(True).alias("at_home")),
        _route_to_home_and_adjacent,
    )
    by_cell = routed.repartition(partitioner.n_tasks, "cell").groupBy("cell")
    pairs = by_cell.applyInArrow(
        search, "id bigint, ranking int, neighbour_id bigint, distance double"
    )
    return pairs.withColumnRenamed("id", id_column)
