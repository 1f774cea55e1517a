"""A churn decision tree with exact split finding: every threshold is evaluated at every node.

The tree grows level by level. At each level, rows are aggregated by node, feature and distinct value, so frequent values
do not cause skew. Range-partitioned running totals give the class counts on both sides of every threshold. One-hot
features stay sparse: only non-zero entries are counted. Only each node's best split is collected to the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.functions.constants import nested_literal, create_small_df
from lapsewatch.functions.numbers import FLOAT_TOLERANCE
from lapsewatch.ml.balancing import ClassSizes
from lapsewatch.ml.fitting import MAX_DEPTH, TrainingSet, TreeFit
from lapsewatch.ml.preparation import NO_SLOT
from lapsewatch.ml.tree import ChurnTree, Node
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import class_counts
from lapsewatch.runtime import materialize, scratch_scope


class Split(NamedTuple):
    """A node's split condition, its impurity decrease, and the class counts of its left child."""

    feature_no: int
    feature: str
    threshold: float
    gain: float
    left: ClassSizes


class ExactTree(NamedTuple):
    """The fitted tree and its node table. The root is node 1, and node ``k`` has children ``2k`` and ``2k + 1``."""

    fit: TreeFit | None
    nodes: DataFrame


def _node_at_depth(splits: dict[int, Split], n_numeric: int, depth: int) -> Column:
    """Return the ID of the node a point reaches after ``depth`` splits, or null if it reaches a leaf earlier."""
    conditions = [None] * (1 << depth)
    for node_id, split in splits.items():
        conditions[node_id] = {
            "feature_no": split.feature_no,
            "threshold": split.threshold,
        }
    condition_lookup = nested_literal(
        conditions, "array<struct<feature_no int, threshold double>>"
    )

    def descend(node_id: Column, _level: Column) -> Column:
        condition = F.get(condition_lookup, node_id)
        is_set = F.array_contains("slots", condition.feature_no - n_numeric).cast(
            "double"
        )
        return 2 * node_id + (
            F.nvl(F.get("numbers", condition.feature_no), is_set) > condition.threshold
        ).cast("int")

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(1), descend)


def _candidates(
    placed: DataFrame, sizes: dict[int, ClassSizes], n_numeric: int
) -> DataFrame:
    """Return a candidate split per node, feature and ``value``, with the class counts at or below it and its ``gain``."""
    keys = ["node_id", "feature_no"]
    values = placed.select(
        "node_id", LABEL, F.posexplode("numbers").alias("feature_no", "value")
    )
    counts = values.groupBy(*keys, "value").agg(*class_counts())
    numeric = with_running_totals(counts, keys, ["value"], ["n_stayed", "n_churned"])
    parent = nested_literal(
        [sizes.get(node_id) for node_id in range(max(sizes) + 1)],
        "array<array<bigint>>",
    )[F.col("node_id")]
    slots = placed.select(
        "node_id", LABEL, F.explode(F.array_remove("slots", NO_SLOT)).alias("slot")
    )
    indicators = slots.groupBy(
        "node_id", (F.col("slot") + n_numeric).alias("feature_no")
    ).agg(*class_counts())
    unset = indicators.select(
        *keys, F.lit(0.0), parent[0] - F.col("n_stayed"), parent[1] - F.col("n_churned")
    )
    candidates = numeric.selectExpr(
        *keys, "value", "n_stayed_through AS stayed", "n_churned_through AS churned"
    ).union(unset)

    def weighted_impurity(stayed: Column, churned: Column) -> Column:
        stayed = stayed / sizes[1].stayed
        churned = churned / sizes[1].churned
        return F.try_divide(2 * stayed * churned, stayed + churned)

    left = F.col("stayed"), F.col("churned")
    child_impurity = weighted_impurity(*left) + weighted_impurity(
        parent[0] - left[0], parent[1] - left[1]
    )
    weight = parent[0] / sizes[1].stayed + parent[1] / sizes[1].churned
    return candidates.withColumn(
        "gain", (weighted_impurity(parent[0], parent[1]) - child_impurity) / weight
    )


@scratch_scope()
def _find_best_splits(
    placed: DataFrame, sizes: dict[int, ClassSizes], names: DataFrame, n_numeric: int
) -> dict[int, Split]:
    """Return each node's best split, breaking ties within float tolerance by feature name, then lowest threshold."""
    candidates = materialize(_candidates(placed, sizes, n_numeric))
    # The broadcast tables are small: one row per node at this level.
    max_gains = (
        candidates.groupBy("node_id")
        .agg(F.max("gain").alias("top"))
        .filter(F.col("top") > FLOAT_TOLERANCE)
    )
    tied = candidates.join(F.broadcast(max_gains), "node_id").filter(
        F.col("gain") >= F.col("top") - FLOAT_TOLERANCE
    )
    tie_breaker = F.min(
        F.struct(
            "feature",
            F.col("value").alias("below"),
            "feature_no",
            "gain",
            "stayed",
            "churned",
        )
    )
    best_splits = (
        dimension_join(tied, names, ["feature_no"])
        .groupBy("node_id")
        .agg(tie_breaker.alias("cut"))
    )
    feature_values = candidates.join(F.broadcast(best_splits), "node_id").filter(
        "feature_no = cut.feature_no"
    )
    next_value = F.expr("nvl(min(value) FILTER (WHERE value > cut.below), 1D)")
    splits = {}
    for node_id, best, above in (
        feature_values.groupBy("node_id", "cut").agg(next_value).collect()
    ):
        midpoint = (best.below + above) / 2
        threshold = midpoint if midpoint < above else best.below
        splits[node_id] = Split(
            best.feature_no,
            best.feature,
            threshold,
            best.gain,
            ClassSizes(best.stayed, best.churned),
        )
    return splits


def fit_exact_tree(training: TrainingSet, max_depth: int = MAX_DEPTH) -> ExactTree:
    """Fit a Gini tree with balanced class weights. Return no fit and an empty node table if either class is absent."""
    spark = training.points.sparkSession
    preparation = training.preparation
    total = training.sizes
    schema = f"node_id int, feature string, threshold double, n_rows bigint, n_churned bigint, {SCORE} double"
    if not min(total):
        return ExactTree(None, create_small_df(spark, [], schema))

    n_numeric = len(preparation.numeric)
    points = materialize(training.points.select(LABEL, "numbers", "slots"))
    feature_names = materialize(preparation.feature_table())
    sizes, splits = {1: total}, {}
    for depth in range(max_depth):
        assigned = points.withColumn(
            "node_id", _node_at_depth(splits, n_numeric, depth)
        ).filter("node_id IS NOT NULL")
        level_splits = _find_best_splits(assigned, sizes, feature_names, n_numeric)
        if not level_splits:
            break
        for node_id, split in level_splits.items():
            right = ClassSizes(
                *(parent - left for parent, left in zip(sizes[node_id], split.left))
            )
            sizes |= {2 * node_id: split.left, 2 * node_id + 1: right}
        splits |= level_splits

    origins = preparation.origins(split.feature_no for split in splits.values())
    gains = [0.0] * preparation.model_width()
    nodes = []
    records = []
    for node_id, size in sorted(sizes.items()):
        stayed = size.stayed / total.stayed
        churned = size.churned / total.churned
        node = Node(node_id - 1, churned / (stayed + churned))
        record = {
            "node_id": node_id,
            "n_rows": sum(size),
            "n_churned": size.churned,
            SCORE: node.score,
        }
        if split := splits.get(node_id):
            gains[split.feature_no] += split.gain * (stayed + churned)
            split_fields = (
                *origins[split.feature_no],
                split.threshold,
                2 * node_id - 1,
                2 * node_id,
            )
            node = Node(node.node_id, node.score, *split_fields)
            record |= {"feature": split.feature, "threshold": split.threshold}
        nodes.append(node)
        records.append(record)
    total_gain = sum(gains) or 1.0
    tree = ChurnTree(preparation.numeric, tuple(nodes), preparation.vocabulary.features)
    fit = TreeFit(
        tree, preparation, tuple(gain / total_gain for gain in gains), sum(total)
    )
    return ExactTree(fit, create_small_df(spark, records, schema))
