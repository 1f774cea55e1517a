"""Running totals and row numbers over groups of any size.

An ordered window processes each group in a single task. To avoid that, rows are range-partitioned
first. Each partition is summed independently, then offset by the subtotals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions.constants import nested_literal
from lapsewatch.runtime import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``weights``, ordered by ``order_by`` within each group of ``keys``.

    Adds a 1-based ``position`` and, for each weight, ``<weight>_through`` (the cumulative sum including
    the current row) and ``<weight>_total`` (the group total). ``order_by`` must be unique within
    a group. Pre-aggregating to value counts guarantees this and also removes skew from frequent values.
    """
    partition_key = F.struct(F.spark_partition_id().alias("slice"), *keys)
    # Range boundaries are sampled, so materialize to give every consumer the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_part", partition_key)
    )
    partition_window = Window.partitionBy("_part").orderBy(*order_by)
    cumulative_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggs = {
        "position": F.count("*"),
        **{f"{weight}_through": F.sum(weight) for weight in weights},
    }
    local_totals = [
        agg.over(cumulative_frame).alias(name) for name, agg in aggs.items()
    ]

    # A group has at most one subtotal per partition, so this window stays small.
    subtotals = partitioned.groupBy("_part").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    group_window = Window.partitionBy(*[f"_part.{key}" for key in keys]).orderBy(
        "_part.slice"
    )
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        "_part",
        *[F.sum(name).over(preceding_frame).alias(f"{name}_carried") for name in aggs],
        *[
            F.sum(f"{weight}_through")
            .over(_unbounded_frame(group_window))
            .alias(f"{weight}_total")
            for weight in weights
        ],
    )
    running_totals = [f"{name} + nvl({name}_carried, 0) AS {name}" for name in aggs]
    joined = partitioned.select("*", *local_totals).join(offsets, "_part")
    return joined.select(
        *df.columns,
        *map(F.expr, running_totals),
        *[f"{weight}_total" for weight in weights],
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global 1-based row number ordered by ``order_by``.

    The rows are shuffled and materialized once. Reading the result only adds each partition's offset
    to the stored row numbers, so there is no need to materialize it again.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    position = nested_literal(offsets, "array<bigint>")[partition_id] + F.col(
        "_row"
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return numbered.select(*df.columns, position.alias("position"))
