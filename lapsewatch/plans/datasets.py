"""Dataset splitting, feature preprocessing and class balancing for the labelled guest panel."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import LABEL, STORED_NUMERIC_INPUTS
from lapsewatch.jobs import datasets
from lapsewatch.ml.balancing import find_minority_neighbours
from lapsewatch.ml.neighbours import (
    NeighbourSearch,
    near_neighbours,
    nearest_neighbours,
)
from lapsewatch.ml.splits import with_fold
from lapsewatch.operators.panel import get_development_rows
from lapsewatch.runtime import create_scratch_dir
from lapsewatch.sources.tables import read_panel_and_lexicon, read_table


def train_test_oot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest snapshot as out-of-time and randomly split the rest exactly 80/20 into train and test."""
    splits = datasets.write_splits(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )
    return splits.select("row_id", "ref_date", LABEL, "split_name")


def guest_grouped_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Assign random cross-validation folds, keeping each guest's rows in the same fold."""
    development_rows = get_development_rows(read_table(spark, data_dir, "guest_panel"))
    return with_fold(development_rows, n_folds).select("row_id", "user_id", "fold")


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the stored numeric inputs with exact development set medians."""
    imputed = datasets.impute_missing_values(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )
    return imputed.select("row_id", *STORED_NUMERIC_INPUTS, "n_imputed")


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the stored numeric inputs using their development set minimum and maximum."""
    scaled = datasets.scale_inputs(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )
    return scaled.select("row_id", *STORED_NUMERIC_INPUTS)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical inputs in sparse form; null and unseen values encode as all zeros."""
    encoded = datasets.encode_categories(
        read_table(spark, data_dir, "guest_panel"), create_scratch_dir(spark)
    )
    return encoded.select("row_id", "hot_slots", "n_slots", "n_unseen")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed, scaled and encoded feature matrix used to fit every model."""
    return datasets.prepare_features(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, search: NeighbourSearch = nearest_neighbours
) -> DataFrame:
    """Find each churner's five nearest neighbours among the other churners, using exact search by default."""
    training_set = datasets.build_development_set(
        *read_panel_and_lexicon(spark, data_dir)
    )
    return find_minority_neighbours(
        training_set.points, training_set.sizes, search=search
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each churner's five approximate nearest neighbours among the other churners, in a single shuffle."""
    return minority_neighbours(spark, data_dir, near_neighbours)


def smote_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority samples with SMOTE to balance the development snapshots."""
    balanced = datasets.write_balanced_set(
        *read_panel_and_lexicon(spark, data_dir), create_scratch_dir(spark)
    )
    return balanced.filter("synthetic_id IS NOT NULL").selectExpr(
        "synthetic_id",
        LABEL,
        "base.row_id AS base_row_id",
        "neighbour.row_id AS neighbour_row_id",
        "gap",
        "feature_names",
        "feature_values",
    )
