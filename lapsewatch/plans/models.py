"""Churn decision tree training and related experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.functions.constants import create_empty_df
from lapsewatch.jobs import experiments
from lapsewatch.jobs.datasets import build_development_set
from lapsewatch.jobs.end_to_end import run_all_stages
from lapsewatch.jobs.screening import screen_inputs
from lapsewatch.jobs.training import publish_tree, train_and_publish
from lapsewatch.ml.exact_tree import fit_exact_tree
from lapsewatch.ml.fitting import fit_tree
from lapsewatch.ml.inspection import extract_tree_rules
from lapsewatch.ml.registry import load_latest_model, load_registry
from lapsewatch.ml.splits import with_split
from lapsewatch.plans import schedule
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import (
    Sources,
    read_panel_and_lexicon,
    read_table,
    read_tables,
)


def churn_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw reviews through snapshots, labelling and training to published scores."""
    lexicon, *raw_tables = read_tables(
        spark, data_dir, "sentiment_lexicon", *Sources._fields
    )
    last_day = schedule.LAST_OBSERVED_DAY
    return run_all_stages(
        Sources(*raw_tables),
        lexicon,
        create_scratch_dir(spark),
        schedule.YEAR_ENDS,
        last_day,
        str(last_day),
    )


def train_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and publish the churn tree, then return every row with its split and score."""
    return train_and_publish(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    ).read("scores")


def trained_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a tree, then return its metrics per split, including accuracy and ROC AUC."""
    return train_and_publish(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    ).read("metrics")


def screened_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features, train and publish a tree on them, then score every row with the reloaded model."""
    panel, lexicon = read_panel_and_lexicon(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    selected_inputs = screen_inputs(panel, lexicon, f"{scratch_dir}/screening")
    if not selected_inputs.names:
        return create_empty_df(
            spark,
            f"row_id long, split_name string, {LABEL} int, inputs array<string>, {SCORE} double",
        )
    train_and_publish(panel, lexicon, f"{scratch_dir}/models", inputs=selected_inputs)
    tree = load_latest_model(load_registry(spark, f"{scratch_dir}/models")).tree
    inputs_col = F.lit(sorted(tree.columns.names)).alias("inputs")
    features_df = tree.columns.computed(with_split(panel), lexicon)
    return features_df.select(
        "row_id", "split_name", LABEL, inputs_col, tree.score().alias(SCORE)
    )


def exact_churn_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a class-weighted tree using exhaustive split search, and return its nodes."""
    fit, nodes = fit_exact_tree(
        build_development_set(*read_panel_and_lexicon(spark, data_dir))
    )
    if fit:
        publish_tree(spark, fit, create_scratch_dir(spark))
    return nodes


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted tree as readable rules, with actual guest and churner counts at each node."""
    development_set = build_development_set(*read_panel_and_lexicon(spark, data_dir))
    return extract_tree_rules(development_set.points, fit_tree(development_set).tree)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the fitted tree."""
    fit = fit_tree(build_development_set(*read_panel_and_lexicon(spark, data_dir)))
    return publish_tree(spark, fit, create_scratch_dir(spark))["importances"]


def tree_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depths 3, 5 and 7 and flag the best depth."""
    return experiments.select_depth(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot with a tree trained only on data available before it."""
    return experiments.backtest(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def class_balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no balancing, class weights, oversampling and undersampling on the latest snapshot."""
    return experiments.compare_balancing(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def ensemble_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest snapshot with a random forest and with gradient-boosted trees."""
    return experiments.challenge_with_ensembles(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest snapshot with L2-regularised logistic regression."""
    return experiments.fit_logistic_baseline(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def guest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the guests in the latest snapshot into five behavioural segments."""
    return experiments.segment_guests(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )
