"""Fitting the churn tree and its challenger models with MLlib."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.functions.constants import nested_literal
from lapsewatch.functions.hashing import SEED
from lapsewatch.ml.balancing import (
    ClassSizes,
    TrainingExamples,
    BalancingStrategy,
    build_feature_vector,
    oversampled,
)
from lapsewatch.ml.inputs import DEFAULT_INPUTS, ModelInputs
from lapsewatch.ml.preparation import Preparation
from lapsewatch.ml.tree import ChurnTree, Node
from lapsewatch.runtime import run_concurrently

MAX_DEPTH = 5
MAX_BINS = 128
N_TREES = 20
BOOSTED_DEPTH = 3
ROWS_PER_PARTITION = 500_000
BYTES_PER_PARTITION = 64 << 20
# MLlib trees cache each example as a few objects plus a bin index per feature, even when its vector is sparse.
_BYTES_PER_EXAMPLE = 160
_BYTES_PER_FEATURE = 4
_FEW_PARTITIONS = 8
_FEW_ROWS = 5_000
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def repartition_deterministically(
    rows: DataFrame, row_hash: Column, n_rows: int, row_bytes: int = 0
) -> DataFrame:
    """Repartition and sort within partitions by ``row_hash``, deriving the partition count from row count and size.

    MLlib samples within partitions, so this makes training reproducible across clusters and reruns.
    ``row_bytes`` is the number of bytes the estimator caches per row and rereads on each pass.
    """
    min_partitions = math.ceil(
        max(n_rows / ROWS_PER_PARTITION, n_rows * row_bytes / BYTES_PER_PARTITION)
    )
    n_partitions = max(
        min_partitions, min(_FEW_PARTITIONS, math.ceil(n_rows / _FEW_ROWS))
    )
    return rows.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows, their class counts, and the preprocessing fitted on those rows only."""

    preparation: Preparation
    sizes: ClassSizes
    points: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, inputs: ModelInputs = DEFAULT_INPUTS) -> "TrainingSet":
        """Build a training set by fitting the preprocessing, counting the classes and encoding the rows."""
        tasks = [partial(Preparation.fit, rows, *inputs), partial(ClassSizes.of, rows)]
        preparation, sizes = run_concurrently(rows.sparkSession, tasks)
        if infinite_features := [
            scaler.feature for scaler in preparation.numeric if math.isinf(scaler.span)
        ]:
            raise ValueError(
                f"inputs with infinite values cannot be scaled: {', '.join(infinite_features)}"
            )
        return cls(preparation, sizes, preparation.with_points(rows))

    @contextmanager
    def vectors(
        self, strategy: BalancingStrategy, seed: int = SEED
    ) -> Iterator[TrainingExamples]:
        """Yield the balanced examples with MLlib ``features`` vectors, cached until the context exits."""
        rows, n_rows = strategy(self.points, self.sizes, seed)
        if not n_rows:
            raise ValueError("there are no rows to train on")
        row_bytes = (
            _BYTES_PER_EXAMPLE + _BYTES_PER_FEATURE * self.preparation.model_width()
        )
        repartitioned = repartition_deterministically(
            rows, F.col("example_no"), n_rows, row_bytes
        )
        label = F.col(LABEL).alias("label", metadata=_TWO_CLASSES)
        cached = repartitioned.select(
            label, "weight", build_feature_vector(self.preparation).alias("features")
        ).persist()
        try:
            yield TrainingExamples(cached, n_rows)
        finally:
            cached.unpersist()


@dataclass(frozen=True)
class TreeFit:
    """A fitted tree with its preprocessing, importances by feature index, and training row count."""

    tree: ChurnTree
    preparation: Preparation
    importances: tuple[float, ...]
    n_fit: int

    def importance_table(self) -> DataFrame:
        """Rank features by their share of the tree's total impurity decrease, most important first."""
        importance = nested_literal(self.importances, "array<double>")[
            F.col("feature_no")
        ]
        features = self.preparation.feature_table().withColumn("importance", importance)
        # An unpartitioned window is safe here: one row per feature is no larger than the fitted model itself.
        ranking = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        return features.withColumn("ranking", ranking).drop("feature_no")


def fit_tree(
    training: TrainingSet,
    strategy: BalancingStrategy = oversampled,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_bins: int = MAX_BINS,
) -> TreeFit:
    """Fit a Gini tree whose nodes hold churn probabilities.

    The variance of a 0/1 label is half its Gini impurity, so a regression tree makes the same
    splits. MLlib's classification tree would merge sibling leaves that predict the same class,
    losing the difference between a 5% and a 45% risk. Candidate thresholds come from
    ``max_bins`` quantiles per feature; ``exact_tree`` evaluates every possible threshold.
    """
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=max_bins, weightCol="weight", seed=seed
    )
    with training.vectors(strategy, seed) as examples:
        model = estimator.fit(examples.rows)
    importances = tuple(model.featureImportances.toArray().tolist())
    return TreeFit(
        _to_churn_tree(model, training.preparation),
        training.preparation,
        importances,
        examples.size,
    )


def _to_churn_tree(
    model: DecisionTreeRegressionModel, preparation: Preparation
) -> ChurnTree:
    """Convert an MLlib tree in breadth-first order, mapping each feature index to its input column and category."""
    nodes = []
    feature_indices = {}
    java_nodes = [model._call_java("rootNode")]
    for node_id, java_node in enumerate(java_nodes):
        node = Node(node_id, min(1.0, max(0.0, java_node.prediction())))
        if java_node.numDescendants():
            split = java_node.split()
            left_id = len(java_nodes)
            feature_indices[node_id] = split.featureIndex()
            node = replace(
                node,
                threshold=split.threshold(),
                left_node=left_id,
                right_node=left_id + 1,
            )
            java_nodes += [java_node.leftChild(), java_node.rightChild()]
        nodes.append(node)
    origins = preparation.origins(feature_indices.values())
    for node_id, feature_no in feature_indices.items():
        feature, category = origins[feature_no]
        nodes[node_id] = replace(nodes[node_id], feature=feature, category=category)
    return ChurnTree(preparation.numeric, tuple(nodes), preparation.vocabulary.features)


def build_ensemble_estimators(
    n_trees: int = N_TREES, seed: int = SEED, max_bins: int = MAX_BINS
) -> dict[str, Estimator]:
    """Build random forest and gradient-boosted estimators. Boosted trees are shallower, as each only fits residuals.

    Most features are rare one-hot indicators, so the forest samples half of the features per split.
    The usual square root would often miss every numeric input.
    """
    shared_params = {"maxBins": max_bins, "weightCol": "weight", "seed": seed}
    return {
        "forest": RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=MAX_DEPTH,
            featureSubsetStrategy="0.5",
            **shared_params,
        ),
        "boosted": GBTClassifier(
            maxIter=n_trees, maxDepth=BOOSTED_DEPTH, **shared_params
        ),
    }


def with_probability(
    rows: DataFrame, model: Model, preparation: Preparation
) -> DataFrame:
    """Add an MLlib classifier's predicted probability as ``churn_score`` to rows of model inputs."""
    point = F.struct("numbers", "slots")
    points = preparation.with_points(rows).withColumns(
        {"base": point, "neighbour": point, "gap": F.lit(0.0)}
    )
    predictions = model.transform(
        points.withColumn("features", build_feature_vector(preparation))
    )
    return predictions.select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias(SCORE)
    )
