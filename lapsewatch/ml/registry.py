"""Load models from the registry, a table with one row per published version of the churn tree."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.ml.tree import ChurnTree
from lapsewatch.sources.schemas import MODEL_REGISTRY, MODEL_STORE, check
from lapsewatch.sources.versions import read_appended

MODEL_TABLE = "model"
MODELS_PER_PAGE = 200


class PublishedModel(NamedTuple):
    version: int
    tree: ChurnTree


def load_registry(spark: SparkSession, store_path: str) -> DataFrame:
    """Load the registry of all models published to a model store."""
    return read_appended(spark, store_path, MODEL_STORE, MODEL_TABLE)


def iter_model_pages(
    registry: DataFrame, page_size: int = MODELS_PER_PAGE
) -> Iterator[list[PublishedModel]]:
    """Yield pages of up to ``page_size`` models in descending version order."""
    check(registry, MODEL_REGISTRY, "model registry")
    # Versions are digit strings without leading zeros, so sorting by length first gives numeric order.
    newest_first = registry.orderBy(
        F.length("model_version").desc(), F.desc("model_version")
    )
    offset = 0
    while rows := newest_first.offset(offset).take(page_size):
        yield [
            PublishedModel(int(row.model_version), ChurnTree.from_registry_row(row))
            for row in rows
        ]
        if len(rows) < page_size:
            return
        offset += page_size


def load_latest_model(registry: DataFrame) -> PublishedModel:
    """Load the model with the numerically highest version."""
    for page in iter_model_pages(registry, page_size=1):
        return page[0]
    raise LookupError("the model registry is empty: train and publish a model first")
