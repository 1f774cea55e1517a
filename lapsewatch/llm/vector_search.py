"""Approximate nearest neighbour search by cosine similarity, using multiprobe LSH (see ``multiprobe``) and exact reranking.

The index is sharded by id rather than by bucket, so even a vector shared by a third of all rows causes no skew.
Queries are partitioned into blocks, and each task processes one shard-block pair. It probes the shard's hash tables,
scores only the candidates, and emits the top matches for each query.

Vector tables have an integer ``vec_id`` and an ``embedding``. Rows are skipped if their id is null, or if their
vector is null, is zero, differs from the most common dimension, or contains a null or non-finite component.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.batches import (
    matrix_to_binary,
    flatten_lists,
    binary_to_matrix,
    split_batches,
)
from lapsewatch.llm.multiprobe import (
    PStableLSH,
    iter_candidates,
    row_norms,
    rescale_vectors,
)
from lapsewatch.llm.staging import stored

ELEMENTS_PER_SHARD = 1 << 21
QUERIES_PER_BLOCK = 1 << 11
_MIN_QUERIES_PER_BLOCK = 1 << 7
_HASH_BATCH_ELEMENTS = 1 << 18
# Bucket widths to try for unit vectors. The largest puts nearly all vectors in the same buckets.
_CANDIDATE_BUCKET_WIDTHS = tuple(0.1 * 1.05**step for step in range(130))
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex(NamedTuple):
    """LSH hash functions and a materialized table of ``vec_id``, ``vector`` and bucket ``keys``."""

    hashes: PStableLSH
    entries: DataFrame


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return df if dimension is None else df.filter(F.size("vector") == dimension)


def _infer_dimension(vectors: DataFrame) -> int:
    return (
        _filter_valid_vectors(vectors)
        .agg(F.mode(F.size("vector"), deterministic=True))
        .first()[0]
        or 1
    )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rescale_vectors(flatten_lists(column)[0].reshape(len(column), -1))


def _with_bucket_keys(
    df: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def append_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "vector", _HASH_BATCH_ELEMENTS):
            yield batch.append_column(
                "keys", matrix_to_binary(key_fn(_to_scaled_matrix(batch["vector"])))
            )

    return df.mapInArrow(append_keys, "vec_id long, vector array<double>, keys binary")


def _rank_candidates(
    entries: DataFrame, queries: DataFrame, k: int, dimension: int, shard_numbers: int
) -> DataFrame:
    """Rank the entries in each query's probed buckets, or all entries if ``queries`` has no ``keys`` column."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(shard["vector"])
        query_vectors = _to_scaled_matrix(block["vector"])
        norms, results = row_norms(vectors), []
        candidates = repeat(np.arange(len(ids)))
        if "keys" in block.column_names:
            candidates = iter_candidates(
                *(
                    binary_to_matrix(table["keys"].combine_chunks(), np.int32)
                    for table in (shard, block)
                )
            )
        top_n = k + len(ids) - len(np.unique(ids))
        for query_id, query, norm, indices in zip(
            block["vec_id"].to_numpy(),
            query_vectors,
            row_norms(query_vectors),
            candidates,
        ):
            indices = indices[ids[indices] != query_id]
            scores = np.einsum("ij,j->i", vectors[indices], query) / (
                norms[indices] * norm
            )
            top_indices = np.flatnonzero(
                scores >= np.sort(scores)[-top_n:].min(initial=np.inf)
            )
            top_indices = top_indices[
                np.argsort(-scores[top_indices], kind="stable")[:top_n]
            ]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[indices[top_indices]],
                    scores[top_indices],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), schema=_NEIGHBOUR_SCHEMA
        )

    def replicate_and_group(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_expr = f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
        return df.selectExpr(
            "*",
            f"pmod(hash(vec_id, vector), {n_partitions}) AS {partition_col}",
            replica_expr,
        ).groupBy("shard", "block")

    n_shards = max(1, math.ceil(entries.count() * dimension / shard_numbers))
    n_queries = queries.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1,
        math.ceil(n_queries / QUERIES_PER_BLOCK),
        min(n_cores // n_shards, n_queries // _MIN_QUERIES_PER_BLOCK),
    )
    shards = replicate_and_group(entries, "shard", n_shards, "block", n_blocks)
    blocks = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    matches = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    matches = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by brute force, in the same format as ``nearest_neighbours``."""
    dimension = _infer_dimension(vectors)
    return _rank_candidates(
        _filter_valid_vectors(vectors, dimension),
        stored(_filter_valid_vectors(queries, dimension)),
        k,
        dimension,
        ELEMENTS_PER_SHARD,
    )


def _fit_hashes(
    vectors: DataFrame, dimension: int, k: int, target_recall: float, sample_size: int
) -> PStableLSH:
    """Return hash functions with the smallest bucket width that reaches ``target_recall`` on a sample of rows."""
    sample = stored(vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size))
    ground_truth = stored(
        _rank_candidates(vectors, sample, k, dimension, ELEMENTS_PER_SHARD)
    )
    expected_matches = ground_truth.join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors.join(F.broadcast(expected_matches), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(pairs):
        return PStableLSH(dimension, _CANDIDATE_BUCKET_WIDTHS[-1])
    queries, query_indices = np.unique(
        _to_scaled_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    neighbours = _to_scaled_matrix(pairs["vector"])

    def meets_target_recall(width: float) -> bool:
        lsh = PStableLSH(dimension, width)
        probe_keys = [set(keys) for keys in lsh.probes(queries).tolist()]
        missed = [
            probe_keys[i].isdisjoint(keys)
            for i, keys in zip(query_indices, lsh.keys(neighbours).tolist())
        ]
        return 1 - np.mean(missed) >= target_recall

    return PStableLSH(
        dimension,
        _CANDIDATE_BUCKET_WIDTHS[
            bisect_left(
                _CANDIDATE_BUCKET_WIDTHS,
                True,
                hi=len(_CANDIDATE_BUCKET_WIDTHS) - 1,
                key=meets_target_recall,
            )
        ],
    )


def build_index(
    vectors: DataFrame, k: int, target_recall: float = 0.98, sample_size: int = 128
) -> VectorIndex:
    """Index all valid rows for ``k``-nearest-neighbour search.

    The bucket width is tuned to the data: ``sample_size`` rows are searched by brute force, and the smallest width
    that reaches ``target_recall`` on them is used. Only the sample and its neighbours are collected to the driver.
    """
    dimension = _infer_dimension(vectors)
    valid_vectors = stored(_filter_valid_vectors(vectors, dimension))
    lsh = _fit_hashes(valid_vectors, dimension, k, target_recall, sample_size)
    return VectorIndex(lsh, stored(_with_bucket_keys(valid_vectors, lsh.keys)))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    shard_numbers: int = ELEMENTS_PER_SHARD,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Ties are broken by ascending id, and a query never matches its own id. Queries whose probes yield fewer than ``k``
    rows fall back to a full scan. Matches are deduplicated by id, keeping the highest score. Other columns are
    ignored. The result is empty if there are no queries or no indexed rows.
    """
    lsh, entries = index
    queries = _filter_valid_vectors(queries, lsh.dimension)
    matches = stored(
        _rank_candidates(
            entries,
            stored(_with_bucket_keys(queries, lsh.probes)),
            k,
            lsh.dimension,
            shard_numbers,
        )
    )
    complete_query_ids = matches.filter(F.col("rank") == k).select("query_id")
    fallback_queries = stored(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return matches
    fallback_matches = _rank_candidates(
        entries, fallback_queries, k, lsh.dimension, shard_numbers
    )
    return matches.join(complete_query_ids, "query_id", "left_semi").union(
        fallback_matches
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of true neighbours that were retrieved, or None if ``ground_truth`` is empty."""
    hits = ground_truth.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.avg(F.nvl("hit", F.lit(0)))).first()[0]
