"""Seeded dataset splits that depend only on row keys, not on row order or partitioning."""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import SNAPSHOT_KEY
from lapsewatch.functions.hashing import SEED, random_bits, random_index
from lapsewatch.operators.panel import is_latest_snapshot

TEST_SHARE = 0.2
_HISTOGRAM_BITS = 12
_ROWS_SORTED_AT_ONCE = 10_000


def get_key_columns(rows: DataFrame) -> list[str]:
    """Return the key columns of labelled rows: ``row_id`` if present, otherwise snapshot and user."""
    return ["row_id"] if "row_id" in rows.columns else list(SNAPSHOT_KEY)


def exact_sample_condition(
    rows: DataFrame, size: Callable[[int], int], seed: int, purpose: str
) -> Column:
    """Build a filter condition that randomly samples exactly ``size(n)`` of the ``n`` rows.

    The rows with the lowest key hashes are selected. Histograms over progressively longer hash
    prefixes locate the cutoff, which avoids sorting or shuffling the full dataset.
    """
    keys = get_key_columns(rows)
    key_hash = random_bits(seed, purpose, *keys)
    candidates = rows.select(key_hash.alias("draw"), *keys)
    rank = None
    for low_bits in range(64 - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        prefix = F.shiftright("draw", low_bits)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rank is None:
            n_rows = sum(count for _, count in histogram)
            rank = size(n_rows)
            if not 0 < rank < n_rows:
                return F.lit(rank > 0)
        for bucket, count in histogram:
            if rank <= count:
                break
            rank -= count
        candidates = candidates.filter(prefix == bucket)
        if count <= _ROWS_SORTED_AT_ONCE:
            break
    cutoff_row = candidates.orderBy(*candidates.columns).take(rank)[-1]
    cutoff = F.struct(
        *[
            F.lit(cutoff_row[name]).cast(dtype).alias(name)
            for name, dtype in candidates.dtypes
        ]
    )
    return F.struct(key_hash.alias("draw"), *keys) <= cutoff


def with_split(
    panel: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``oot`` (out-of-time) for the latest snapshot, else ``test`` or ``train`` at random.

    Exactly ``test_share`` of the older rows, rounded up, are ``test``. Sampling is per row, so a
    user can appear in both sets; ``with_fold`` keeps each user's rows together.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    is_latest = is_latest_snapshot(panel)
    fraction = Fraction(str(test_share))
    is_test = exact_sample_condition(
        panel.filter(~is_latest),
        lambda n_rows: math.ceil(n_rows * fraction),
        seed,
        "split",
    )
    return panel.withColumn(
        "split_name", F.when(is_latest, "oot").when(is_test, "test").otherwise("train")
    )


def with_fold(rows: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` by hashing ``user_id``, so a user's rows stay in the same fold as the data grows."""
    return rows.withColumn(
        "fold", random_index(n_folds, seed, "fold", "user_id").cast("int")
    )
