"""Churn tree inspection: decision rules, feature contributions, input ablation and version comparison.

Input DataFrames must contain the model inputs, including sentiment.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, MODEL_INPUTS, SCORE
from lapsewatch.functions.constants import (
    nested_literal,
    create_empty_df,
    create_small_df,
)
from lapsewatch.ml.registry import MODELS_PER_PAGE, iter_model_pages
from lapsewatch.ml.tree import ChurnTree, Node, predict_leaf
from lapsewatch.operators.evaluation import ScoreRanking, predicts_churn
from lapsewatch.operators.panel import churn_counts, class_counts
from lapsewatch.runtime import materialize

DEFAULT_TOP_N = 20


def _heap_indices(path: Sequence[Node]) -> list[int]:
    """Return the heap index of each node on a path: the root is 1 and the children of k are 2k and 2k + 1."""
    indices = [1]
    for parent, child in pairwise(path):
        indices.append(2 * indices[-1] + (child.node_id == parent.right_node))
    return indices


def extract_tree_rules(df: DataFrame, tree: ChurnTree) -> DataFrame:
    """Return one row per node with its split condition in original units and its row and churn counts."""
    tree = tree.in_original_units()
    rules = [
        {
            "leaf_id": path[-1].node_id,
            "node_id": heap_index,
            "feature": node.feature,
            "category": node.category,
            "threshold": node.threshold if node.category is None else None,
            SCORE: node.score,
        }
        for path in tree.paths()
        if path[-1].is_leaf
        for node, heap_index in zip(path, _heap_indices(path))
    ]
    schema = f"leaf_id int, node_id int, feature string, category string, threshold double, {SCORE} double"
    leaf_counts = materialize(
        df.groupBy(tree.leaf()["node_id"].alias("leaf_id")).agg(*churn_counts())
    )
    rule_columns = ("node_id", "feature", "category", "threshold")
    count_columns = ("n_rows", "n_churned")
    return (
        create_small_df(df.sparkSession, rules, schema)
        .join(leaf_counts, "leaf_id", "left")
        .groupBy(*rule_columns, SCORE)
        .agg(*[F.expr(f"nvl(sum({name}), 0) AS {name}") for name in count_columns])
        .select(*rule_columns, *count_columns, SCORE)
    )


def _path_contributions(path: Sequence[Node]) -> list[dict]:
    """Return the split count and total score contribution of each input used on a path."""
    split_counts = Counter()
    contributions = defaultdict(float)
    for parent, child in pairwise(path):
        split_counts[parent.feature] += 1
        contributions[parent.feature] += child.score - parent.score
    # Adding 0.0 normalises a contribution that rounds to -0.0.
    return [
        {
            "feature": name,
            "n_tests": count,
            "contribution": round(contributions[name], 9) + 0.0,
        }
        for name, count in split_counts.items()
    ]


def compute_contributions(
    df: DataFrame, tree: ChurnTree, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute the score contribution of each input on each row's decision path.

    A row's ``churn_score`` equals the root score plus its contributions. Contributions depend only
    on the leaf, so they are precomputed per leaf and looked up per row.
    """
    by_leaf = {
        path[-1].node_id: _path_contributions(path)
        for path in tree.paths()
        if path[-1].is_leaf
    }
    lookup = nested_literal(
        by_leaf,
        "map<string, array<struct<feature string, n_tests int, contribution double>>>",
    )
    row_leaves = df.select(*keys, tree.leaf().alias("leaf"))
    contributions = lookup[F.col("leaf.node_id").cast("string")]
    return row_leaves.select(
        *keys, F.inline(contributions), F.col("leaf.score").alias(SCORE)
    )


def compute_input_ablation(
    df: DataFrame, tree: ChurnTree, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Set each input to null in turn and report the score changes and the resulting ROC AUC."""
    ablated_feature = F.col("feature")
    variants = df.select(
        LABEL, *MODEL_INPUTS, tree.score().alias("baseline")
    ).withColumn("feature", F.explode(nested_literal(list(inputs), "array<string>")))
    ablated = variants.withColumns(
        {name: F.when(ablated_feature != name, F.col(name)) for name in inputs}
    )
    counts = (
        ablated.select("feature", LABEL, "baseline", tree.score().alias("score"))
        .groupBy("feature", "score")
        .agg(
            *class_counts(),
            F.expr("count_if(score <> baseline) AS n_changed"),
            F.expr("sum(abs(score - baseline)) AS change"),
        )
    )
    metrics = ScoreRanking(counts, ["feature"]).area(
        F.sum("n_changed").alias("n_changed"),
        F.expr("sum(change) / sum(n_stayed + n_churned) mean_abs_change"),
    )
    return metrics.select("feature", "n_changed", "mean_abs_change", "auc")


def compare_versions(
    df: DataFrame, registry: DataFrame, page_size: int = MODELS_PER_PAGE
) -> DataFrame:
    """Compute each model version's mean score, accuracy, ROC AUC and number of disagreements with the latest.

    Each page of versions is scored in a single pass over the data.
    """
    latest = None
    page_counts = []
    for page in iter_model_pages(registry, page_size):
        latest = latest or page[0]
        versions = nested_literal([model.version for model in page], "array<bigint>")
        score = predict_leaf([model.tree for model in page], F.col("tree_no"))["score"]
        page_counts.append(
            df.select(
                LABEL,
                *MODEL_INPUTS,
                predicts_churn(latest.tree.score()).alias("latest_flag"),
            )
            .select("*", F.posexplode(versions).alias("tree_no", "model_version"))
            .groupBy("model_version", score.alias("score"))
            .agg(*class_counts(), F.count_if("latest_flag").alias("n_latest_flags"))
        )
    metrics_schema = "n_rows bigint, mean_score double, accuracy double, auc double, n_disagree bigint"
    if latest is None:
        return create_empty_df(
            df.sparkSession,
            f"model_version bigint, is_latest boolean, {metrics_schema}",
        )
    is_flagged = predicts_churn(F.col("score"))
    n = F.expr("n_stayed + n_churned")
    n_latest_flags = F.col("n_latest_flags")
    metrics = ScoreRanking(
        reduce(DataFrame.unionByName, page_counts), ["model_version"]
    ).area(
        F.sum(n).alias("n_rows"),
        (F.sum(n * F.col("score")) / F.sum(n)).alias("mean_score"),
        (
            F.sum(F.when(is_flagged, F.col("n_churned")).otherwise(F.col("n_stayed")))
            / F.sum(n)
        ).alias("accuracy"),
        F.sum(F.when(is_flagged, n - n_latest_flags).otherwise(n_latest_flags)).alias(
            "n_disagree"
        ),
    )
    is_latest = (F.col("model_version") == latest.version).alias("is_latest")
    return metrics.select(
        "model_version",
        is_latest,
        "n_rows",
        "mean_score",
        "accuracy",
        "auc",
        "n_disagree",
    )


def get_top_risk_guests(scored_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each hotel's ``top_n`` guests by ``churn_score``, along with its total guest count.

    The total is aggregated separately so that the ranking stays a plain top-k. Spark applies that
    limit within each map task, which prevents a very large hotel from overloading one reducer.
    """
    guests = scored_df.filter("hotel_name IS NOT NULL")
    risk_window = Window.partitionBy("hotel_name").orderBy(F.desc(SCORE), "user_id")
    ranked = guests.select(
        "hotel_name",
        F.row_number().over(risk_window).alias("ranking"),
        "user_id",
        SCORE,
    )
    totals = guests.groupBy("hotel_name").agg(F.count("*").alias("n_guests"))
    return ranked.filter(F.col("ranking") <= top_n).join(totals, "hotel_name")
