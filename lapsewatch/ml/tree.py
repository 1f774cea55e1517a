"""A churn decision tree with its preprocessing parameters, scored using native Spark expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import CATEGORICAL_INPUTS
from lapsewatch.functions.arrays import bind_once
from lapsewatch.functions.constants import nested_literal, create_small_df
from lapsewatch.functions.numbers import number
from lapsewatch.ml.inputs import ModelInputs
from lapsewatch.ml.preparation import NumericInputStats
from lapsewatch.sources.schemas import MODEL_STORE, to_ddl

ROOT_ID = 0
_NODE_SCHEMA = (
    "struct<node_id int, score double, input int, category string, median double, low double, span double,"
    " threshold double, left_step int, right_step int>"
)


@dataclass(frozen=True)
class Node:
    """A decision tree node. Leaves have no ``feature``; split nodes send values <= ``threshold`` left.

    If ``category`` is set, the value is 1 when the feature equals it and 0 when it does not.
    Otherwise the value is the imputed and scaled feature.
    """

    node_id: int
    score: float
    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass(frozen=True)
class ChurnTree:
    """A decision tree rooted at ``ROOT_ID``, with its numeric input statistics and categorical input names."""

    inputs: tuple[NumericInputStats, ...]
    nodes: tuple[Node, ...]
    categorical: tuple[str, ...] = CATEGORICAL_INPUTS

    @classmethod
    def from_registry_row(cls, row: Row) -> "ChurnTree":
        input_stats = tuple(NumericInputStats(**stats.asDict()) for stats in row.inputs)
        tree = cls(input_stats, tuple(Node(**node.asDict()) for node in row.nodes))
        categorical = getattr(row, "categorical", None)
        return (
            tree
            if categorical is None
            else replace(tree, categorical=tuple(categorical))
        )

    @property
    def columns(self) -> ModelInputs:
        """The input columns that the tree was trained on."""
        return ModelInputs(
            tuple(stats.feature for stats in self.inputs), self.categorical
        )

    def registry_row(self, spark: SparkSession, version: int) -> DataFrame:
        """Serialize the tree as a single-row DataFrame for the model registry."""
        df = create_small_df(
            spark,
            [{"model_version": str(version), **asdict(self)}],
            to_ddl(MODEL_STORE),
        )
        return df.withColumn("registered_at", F.current_timestamp())

    def paths(self) -> Iterator[tuple[Node, ...]]:
        """Yield the path from the root to each node, depth first."""
        nodes_by_id = {node.node_id: node for node in self.nodes}
        stack = [(nodes_by_id[ROOT_ID],)]
        while stack:
            path = stack.pop()
            if len(path) > len(nodes_by_id):
                raise ValueError("the nodes of the model do not form a tree")
            yield path
            if not path[-1].is_leaf:
                stack += [
                    (*path, nodes_by_id[child])
                    for child in (path[-1].right_node, path[-1].left_node)
                ]

    @property
    def depth(self) -> int:
        return max(len(path) for path in self.paths()) - 1

    def cut_to(self, depth: int) -> "ChurnTree":
        """Prune the tree to ``depth``. Splits are chosen greedily, so this is equivalent to fitting to that depth."""
        paths = (path for path in self.paths() if len(path) <= depth + 1)
        nodes = (
            path[-1] if len(path) <= depth else Node(path[-1].node_id, path[-1].score)
            for path in paths
        )
        return replace(self, nodes=tuple(nodes))

    def in_original_units(self) -> "ChurnTree":
        """Return an equivalent tree whose numeric thresholds apply to unscaled inputs."""
        stats_by_feature = {stats.feature: stats for stats in self.inputs}

        def unscale_threshold(node: Node) -> Node:
            if node.is_leaf or node.category is not None:
                return node
            stats = stats_by_feature[node.feature]
            return replace(node, threshold=stats.low + node.threshold * stats.span)

        unscaled_inputs = tuple(
            replace(stats, low=0.0, high=1.0) for stats in self.inputs
        )
        return replace(
            self,
            inputs=unscaled_inputs,
            nodes=tuple(map(unscale_threshold, self.nodes)),
        )

    def leaf(self) -> Column:
        """Return each row's predicted leaf as a struct with its ``node_id`` and ``score``."""
        return predict_leaf([self], F.lit(0))

    def score(self) -> Column:
        """Return each row's churn probability, even for rows with missing values or unseen categories."""
        return self.leaf()["score"]


def predict_leaf(trees: Sequence[ChurnTree], tree_index: Column) -> Column:
    """Return the leaf that each row reaches in the tree at ``tree_index``.

    The nodes are stored in an array literal and traversed by one small expression, so the query
    plan does not grow with the size or number of trees. A leaf's child pointers refer to itself.
    """
    nodes = [(index, node) for index, tree in enumerate(trees) for node in tree.nodes]
    offsets = {
        (index, node.node_id): offset for offset, (index, node) in enumerate(nodes)
    }
    split_nodes = [node for _, node in nodes if not node.is_leaf]
    numeric = sorted({node.feature for node in split_nodes if node.category is None})
    categorical = sorted(
        {node.feature for node in split_nodes if node.category is not None}
    )

    def encode_node(index: int, node: Node) -> dict:
        children = (
            (node.node_id, node.node_id)
            if node.is_leaf
            else (node.left_node, node.right_node)
        )
        record = {
            **asdict(node),
            "left_step": offsets[index, children[0]],
            "right_step": offsets[index, children[1]],
        }
        if node.is_leaf:
            return record
        if node.category is not None:
            return {**record, "input": categorical.index(node.feature)}
        stats = {stats.feature: stats for stats in trees[index].inputs}[node.feature]
        return {
            **record,
            **asdict(stats),
            "span": stats.span,
            "input": numeric.index(node.feature),
        }

    node_array = nested_literal(
        [encode_node(index, node) for index, node in nodes], f"array<{_NODE_SCHEMA}>"
    )
    roots = nested_literal(
        [offsets[index, ROOT_ID] for index in range(len(trees))], "array<int>"
    )
    levels = F.array_repeat(F.lit(0), max((tree.depth for tree in trees), default=0))

    def traverse(numeric_values: Column, categories: Column) -> Column:
        def descend(node: Column, _level: Column) -> Column:
            scaled = (
                F.coalesce(F.get(numeric_values, node["input"]), node["median"])
                - node["low"]
            ) / node["span"]
            indicator = (
                F.get(categories, node["input"])
                .eqNullSafe(node["category"])
                .cast("double")
            )
            value = F.when(node["category"].isNull(), scaled).otherwise(indicator)
            return node_array[
                F.when(value <= node["threshold"], node["left_step"]).otherwise(
                    node["right_step"]
                )
            ]

        return F.aggregate(levels, node_array[roots[tree_index]], descend)

    values = F.array(*map(number, numeric)).cast("array<double>"), F.array(
        *categorical
    ).cast("array<string>")
    return bind_once(*values, then=traverse)
