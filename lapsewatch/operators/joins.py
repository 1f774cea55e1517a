"""Skew-aware joins between a large DataFrame and a table with few rows per join key.

A small table is broadcast, which avoids shuffling the large side. Otherwise the join is salted:
keys are hashed into buckets (slots), the rows in each bucket are counted, and each skewed bucket is
spread over as many salts as it needs. Only the bucket counts are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.constants import nested_literal
from lapsewatch.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize_if_large,
)

MAX_DIMENSION_BYTES = 32 << 20
MIN_ROWS_PER_SALT = 1_000
_SLOTS_PER_PARTITION = 8


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table that grows with the data, such as users, materializing it first unless clearly small."""
    return split_join(rows, materialize_if_large(lookup), keys, how)


def dimension_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension table, such as hotels. Broadcast it if it is small, as expected; otherwise salt the join."""
    dimension = materialize_if_large(dimension, MAX_DIMENSION_BYTES)
    if is_small(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    return salted_join(rows, dimension, keys, how)


def split_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table. Broadcast it if it is within the session's threshold; otherwise salt the join."""
    if estimate_size_bytes(table) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting skewed keys (including null) to spread them across tasks.

    Counting the keys takes an extra scan of ``rows``. The salt is a hash of the row's values, so it is deterministic
    across task retries, and exact duplicates stay in the same partition. ``table`` is replicated once per salt in
    skewed buckets only, which increases its size by about half at most.
    """
    # Cast to a common type, because equal keys only hash to the same value if their types match.
    widened_keys = [
        F.col(key.name).cast(key.dataType)
        for key in rows.select(*keys).union(table.select(*keys)).schema
    ]
    bucket, n_buckets = _slot(rows, widened_keys)
    salts_per_bucket = (
        [1]
        if rows.isStreaming
        else _compute_salts_per_bucket(_count_rows_per_bucket(rows, bucket, n_buckets))
    )
    if max(salts_per_bucket) == 1:
        return rows.join(table, list(keys), how)

    n_salts = nested_literal(salts_per_bucket, "array<int>")[bucket]
    salt_column = max([*rows.columns, *table.columns], key=len) + "_salt"
    hashable_columns = [
        rows[i]
        for i, (_, dtype) in enumerate(rows.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = F.when(
        n_salts > 1, F.pmod(F.hash(*hashable_columns), n_salts)
    ).otherwise(0)
    replicated = table.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        rows.withColumn(salt_column, row_salt)
        .join(replicated, [*keys, salt_column], how)
        .drop(salt_column)
    )


def detect_skewed_keys(rows: DataFrame, key: str) -> tuple[Column | None, int]:
    """Return a predicate for keys in skewed buckets (None if there is no skew) and the non-skewed row count."""
    bucket, n_buckets = _slot(rows, [F.col(key)])
    counts = _count_rows_per_bucket(rows, bucket, n_buckets)
    salts_per_bucket = _compute_salts_per_bucket(counts)
    is_skewed = (
        nested_literal(salts_per_bucket, "array<int>")[bucket] > 1
        if max(salts_per_bucket) > 1
        else None
    )
    return is_skewed, sum(
        count for count, n_salts in zip(counts, salts_per_bucket) if n_salts == 1
    )


def _slot(rows: DataFrame, keys: Sequence[Column]) -> tuple[Column, int]:
    """Return the hash bucket expression for ``keys`` and the number of buckets."""
    n_buckets = _SLOTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int"), n_buckets


def _count_rows_per_bucket(rows: DataFrame, bucket: Column, n_slots: int) -> list[int]:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    counts = dict(rows.groupBy(bucket).count().coalesce(n_cores).collect())
    return [counts.get(i, 0) for i in range(n_slots)]


def _compute_salts_per_bucket(counts: Sequence[int]) -> list[int]:
    """Return each bucket's salt count. A salt covers twice the mean bucket size, or a quarter of a partition."""
    rows_per_salt = max(MIN_ROWS_PER_SALT, 2 * sum(counts) / len(counts))
    return [max(1, math.ceil(count / rows_per_salt)) for count in counts]


def is_small(table: DataFrame) -> bool:
    """Return whether a table's estimated size is at most ``MAX_DIMENSION_BYTES``."""
    return estimate_size_bytes(table) <= MAX_DIMENSION_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small."""
    return F.broadcast(table) if is_small(table) else table
