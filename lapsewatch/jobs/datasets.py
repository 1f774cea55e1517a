"""Split, preprocess and balance a labelled table, saving the fitted parameters for reuse on new rows.

All parameters are fitted on the development snapshots, i.e. those before the latest snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import STORED_NUMERIC_INPUTS
from lapsewatch.functions.hashing import SEED
from lapsewatch.ml import balancing, preparation
from lapsewatch.ml.fitting import TrainingSet
from lapsewatch.ml.inputs import build_training_inputs
from lapsewatch.ml.preparation import Preparation, Vocabulary
from lapsewatch.ml.splits import TEST_SHARE, get_key_columns, with_split
from lapsewatch.operators.panel import get_development_rows
from lapsewatch.runtime import scratch_scope
from lapsewatch.sources.versions import VersionedStore, publish_tables


def write_splits(
    labelled: DataFrame, path: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Write the ``train``, ``test`` and ``oot`` sets, partitioned by split, and return the stored rows."""
    with VersionedStore(labelled.sparkSession, path).publishing() as version:
        return version.write(
            with_split(labelled, test_share, seed), partition_by="split_name"
        )


def impute_missing_values(labelled: DataFrame, path: str) -> DataFrame:
    """Fit and save the medians of the stored numeric inputs, and return all rows with missing values imputed."""
    numeric_stats = preparation.fit_numeric(
        get_development_rows(labelled), STORED_NUMERIC_INPUTS
    )
    publish_tables(
        path,
        {
            "numeric_inputs": preparation.numeric_stats_to_table(
                labelled.sparkSession, numeric_stats
            )
        },
    )
    return preparation.impute(labelled, numeric_stats)


def scale_inputs(labelled: DataFrame, path: str) -> DataFrame:
    """Fit and save the bounds of the stored numeric inputs, and return all rows scaled using those bounds."""
    numeric_stats = preparation.fit_bounds(
        get_development_rows(labelled), STORED_NUMERIC_INPUTS
    )
    publish_tables(
        path,
        {
            "numeric_inputs": preparation.numeric_stats_to_table(
                labelled.sparkSession, numeric_stats
            )
        },
    )
    return preparation.scale(labelled, numeric_stats)


def encode_categories(labelled: DataFrame, path: str) -> DataFrame:
    """Fit and save the vocabulary of the categorical inputs, and return all rows one-hot encoded."""
    vocabulary = Vocabulary.fit(get_development_rows(labelled))
    publish_tables(path, {"vocabulary": vocabulary.table})
    return vocabulary.one_hot(labelled)


def prepare_features(labelled: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """Fit and save the full preprocessing pipeline, then reload it to compute the features for all rows."""
    inputs_df = build_training_inputs(labelled, lexicon)
    published_tables = publish_tables(
        path, Preparation.fit(get_development_rows(inputs_df)).tables()
    )
    return Preparation.from_tables(**published_tables).named_features(
        inputs_df, get_key_columns(inputs_df)
    )


def build_development_set(labelled: DataFrame, lexicon: DataFrame) -> TrainingSet:
    """Preprocess the development snapshots into a training set, ready for class balancing and model fitting."""
    return TrainingSet.of(
        build_training_inputs(get_development_rows(labelled), lexicon)
    )


@scratch_scope()
def write_balanced_set(
    labelled: DataFrame, lexicon: DataFrame, path: str, seed: int = SEED
) -> DataFrame:
    """Write the development points together with synthetic SMOTE points that balance the classes.

    Each point stores its non-zero features by name. Original points have a null ``synthetic_id`` and
    reference themselves in ``base`` and ``neighbour``.
    """
    training_set = build_development_set(labelled, lexicon)
    categorical_columns = training_set.preparation.vocabulary.features
    original_df = balancing.to_original_points(training_set.points, categorical_columns)
    synthetic_df = balancing.generate_smote_points(
        training_set.points, training_set.sizes, seed=seed, carried=categorical_columns
    )
    sparse_df = balancing.with_sparse_features(
        synthetic_df.unionByName(original_df, allowMissingColumns=True),
        training_set.preparation,
    )
    balanced_df = sparse_df.withColumns(
        {"base": F.col("base.key"), "neighbour": F.col("neighbour.key")}
    )
    return publish_tables(
        path, {"rows": balanced_df, **training_set.preparation.tables()}
    )["rows"]
