"""Exact isotonic calibration: a non-decreasing mapping from raw scores to observed churn rates."""

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arrays import count_at_most
from lapsewatch.functions.numbers import number
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.runtime import register_pickle_by_value

SCORES_PER_CHUNK = 10_000
CHUNKS_PER_MERGE = 64
_N_SCORE_BUCKETS = 256

register_pickle_by_value(sys.modules[__name__])


def _pool_adjacent_violators(chunk: pa.Table) -> pa.Table:
    """Pool adjacent scores until churn rates are strictly increasing. Each pool keeps its lowest score."""
    chunk = chunk.sort_by("score")
    starts = []
    row_counts = []
    churn_counts = []
    counts = zip(chunk["n_rows"].to_pylist(), chunk["n_churned"].to_pylist())
    for start, (n_rows, n_churned) in enumerate(counts):
        while starts and churn_counts[-1] * n_rows >= n_churned * row_counts[-1]:
            start = starts.pop()
            n_rows = n_rows + row_counts.pop()
            n_churned = n_churned + churn_counts.pop()
        starts.append(start)
        row_counts.append(n_rows)
        churn_counts.append(n_churned)
    pools = chunk.take(starts).drop_columns(["n_rows", "n_churned"])
    return pools.append_column("n_rows", pa.array(row_counts)).append_column(
        "n_churned", pa.array(churn_counts)
    )


def fit_isotonic_steps(
    counts: DataFrame,
    keys: Sequence[str],
    chunk_size: int = SCORES_PER_CHUNK,
    fan_in: int = CHUNKS_PER_MERGE,
) -> DataFrame:
    """Fit an isotonic regression for each group from ``n_rows`` and ``n_churned`` per distinct ``score``.

    Returns a step function: each step starts at ``from_score`` and has the value ``calibrated``.
    Scores pooled within a contiguous range stay pooled in the global fit, so chunks of consecutive
    scores are pooled in parallel, and the few remaining pools are merged ``fan_in`` chunks at a time.
    """
    max_group_size = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size > chunk_size:
        chunked = with_running_totals(counts, keys, ["score"]).selectExpr(
            "*", f"(position - 1) DIV {chunk_size} chunk"
        )
    else:
        chunked = counts.selectExpr("*", "0L AS chunk")
    pools = chunked.select(*keys, "chunk", "score", "n_rows", "n_churned")
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in pools.dtypes)
    scores_covered = chunk_size
    while True:
        pools = pools.groupBy(*keys, "chunk").applyInArrow(
            _pool_adjacent_violators, schema
        )
        if scores_covered >= max_group_size:
            return pools.selectExpr(
                *keys, "score AS from_score", "n_churned / n_rows AS calibrated"
            )
        pools = pools.withColumn("chunk", F.expr(f"chunk DIV {fan_in}"))
        scores_covered *= fan_in


def calibrate(scored: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated`` to rows with a ``score`` in [0, 1]; null if the group has no fitted calibration.

    Steps are bucketed by score range, so each row joins to a single short array of steps.
    """
    window = Window.partitionBy(*keys).orderBy("from_score")
    start = F.when(F.row_number().over(window) == 1, 0.0).otherwise(F.col("from_score"))
    intervals = steps.withColumns(
        {"start": start, "end": F.lead("from_score", default=1.0).over(window)}
    )
    buckets = F.sequence(
        *[F.floor(F.col(bound) * _N_SCORE_BUCKETS) for bound in ("start", "end")]
    )
    lookup = (
        intervals.withColumn("_cell", F.explode(buckets))
        .groupBy(*keys, "_cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "calibrated"))).alias("steps")
        )
        .selectExpr(
            *keys, "_cell", "steps.start AS _starts", "steps.calibrated AS _values"
        )
    )
    score = number("score")
    joined = dimension_join(
        scored.withColumn("_cell", F.floor(score * _N_SCORE_BUCKETS)),
        lookup,
        [*keys, "_cell"],
        "left",
    )
    calibrated = F.get("_values", count_at_most(F.col("_starts"), score) - 1)
    return joined.select(*scored.columns, calibrated.alias("calibrated"))
