"""Train and evaluate the churn tree, and publish it as a new version in the model store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.functions.constants import create_small_df
from lapsewatch.functions.hashing import SEED
from lapsewatch.ml.fitting import MAX_BINS, MAX_DEPTH, TrainingSet, TreeFit, fit_tree
from lapsewatch.ml.inputs import DEFAULT_INPUTS, ModelInputs, build_training_inputs
from lapsewatch.ml.neighbours import N_NEIGHBOURS
from lapsewatch.ml.registry import MODEL_TABLE
from lapsewatch.ml.splits import TEST_SHARE, get_key_columns, with_split
from lapsewatch.operators.evaluation import (
    ScoreRanking,
    compute_classification_metrics,
    predicts_churn,
)
from lapsewatch.runtime import scratch_scope
from lapsewatch.sources.versions import Version, VersionedStore


def build_parameter_table(
    spark: SparkSession, parameters: Mapping[str, object]
) -> DataFrame:
    """Return a run's parameters as a DataFrame of names and string values."""
    records = [
        {"parameter": name, "value": str(value)} for name, value in parameters.items()
    ]
    return create_small_df(spark, records, "parameter string, value string")


def _build_model_tables(fit: TreeFit, version: Version) -> dict[str, DataFrame]:
    return {
        MODEL_TABLE: fit.tree.registry_row(version.spark, version.number),
        "importances": fit.importance_table(),
    }


def publish_tree(
    spark: SparkSession, fit: TreeFit, store_path: str
) -> dict[str, DataFrame]:
    """Publish a fitted tree and its feature importances without evaluating it, and return both published tables."""
    with VersionedStore(spark, store_path).publishing() as version:
        return version.write_all(_build_model_tables(fit, version))


@scratch_scope()
def train_and_publish(
    labelled: DataFrame,
    lexicon: DataFrame,
    store_path: str,
    run_id: str | None = None,
    max_depth: int = MAX_DEPTH,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    inputs: ModelInputs = DEFAULT_INPUTS,
    max_bins: int = MAX_BINS,
) -> Version:
    """Fit the class-balanced tree on the training split and publish it with its evaluation results.

    ``inputs`` lists the numeric and categorical feature columns.

    The version contains the tables ``model`` (inputs, preprocessing and tree, in one registry row),
    ``importances``, ``parameters``, ``scores``, and per-split ``metrics`` and ``roc_curves``. If a
    version was already published for this ``run_id``, it is returned and training is skipped.
    """
    spark = labelled.sparkSession
    store = VersionedStore(spark, store_path)
    if run_id and (existing_version := store.find(f"run-{run_id}")):
        return existing_version

    df = with_split(build_training_inputs(labelled, lexicon, inputs), test_share, seed)
    training_set = TrainingSet.of(df.filter("split_name = 'train'"), inputs)
    fit = fit_tree(training_set, max_depth=max_depth, seed=seed, max_bins=max_bins)
    scores = df.select(
        *get_key_columns(df), "split_name", LABEL, fit.tree.score().alias(SCORE)
    )
    parameters = {
        "numeric_inputs": ",".join(inputs.numeric),
        "categorical_inputs": ",".join(inputs.categorical),
        "impurity": "gini",
        "max_depth": max_depth,
        "max_bins": max_bins,
        "balancing": "synthetic",
        "n_neighbours": N_NEIGHBOURS,
        "test_share": test_share,
        "seed": seed,
        "n_fit": fit.n_fit,
    }
    with store.publishing(f"run-{run_id}" if run_id else "run") as version:
        scores = version.write(
            scores.withColumn("predicted", predicts_churn(F.col(SCORE)).cast("int")),
            "scores",
        )
        scored_df = scores.withColumnRenamed(SCORE, "score")
        ranking = ScoreRanking.of(scored_df, ["split_name"])
        metrics = compute_classification_metrics(scored_df, ["split_name"]).join(
            ranking.area(), "split_name"
        )
        run_tables = {
            "metrics": metrics,
            "roc_curves": ranking.curve(),
            "parameters": build_parameter_table(spark, parameters),
        }
        version.write_all({**_build_model_tables(fit, version), **run_tables})
    return version
