"""Selection and validation of churn model inputs from a labelled table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lapsewatch.columns import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS, SNAPSHOT_KEY
from lapsewatch.ml.splits import get_key_columns
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.runtime import materialize
from lapsewatch.sources.schemas import LABELLED_TABLE, check


class ModelInputs(NamedTuple):
    """A model's input columns, defaulting to the ten standard inputs. ``sentiment`` is derived from ``review_text``."""

    numeric: Sequence[str] = NUMERIC_INPUTS
    categorical: Sequence[str] = CATEGORICAL_INPUTS

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def check(self, labelled_df: DataFrame, *extra_columns: str) -> None:
        """Raise ``SchemaError`` if a snapshot key, input or extra column is missing or has the wrong type."""
        actual_types = dict(labelled_df.dtypes)
        expected_types = {
            name: LABELLED_TABLE[name] for name in (*SNAPSHOT_KEY, *extra_columns)
        }
        for name in self.numeric:
            if name == "sentiment":
                expected_types["review_text"] = "string"
            else:
                expected_types[name] = (
                    "bigint" if actual_types.get(name) == "bigint" else "double"
                )
        check(
            labelled_df,
            expected_types | dict.fromkeys(self.categorical, "string"),
            "labelled table",
        )

    def computed(self, labelled_df: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Add the ``sentiment`` column if it is one of the inputs."""
        return (
            with_sentiment(labelled_df, lexicon)
            if "sentiment" in self.numeric
            else labelled_df
        )


DEFAULT_INPUTS = ModelInputs()


def build_training_inputs(
    labelled_df: DataFrame, lexicon: DataFrame, inputs: ModelInputs = DEFAULT_INPUTS
) -> DataFrame:
    """Select the keys, label and model inputs, materializing them so that sentiment is computed only once."""
    if LABEL in inputs.names:
        raise ValueError(f"the label {LABEL} cannot be an input")
    if not inputs.names or len(set(inputs.names)) < len(inputs.names):
        raise ValueError("list at least one input, and none twice")
    inputs.check(labelled_df, LABEL)
    columns = dict.fromkeys(
        [*get_key_columns(labelled_df), *SNAPSHOT_KEY, LABEL, *inputs.names]
    )
    return materialize(inputs.computed(labelled_df, lexicon).select(*columns))
