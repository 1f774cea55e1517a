"""Strategies for handling class imbalance: SMOTE oversampling, class weights and undersampling.

Each takes preprocessed points and returns training examples: a point with its label, a ``weight``, and an
``example_no`` sort key that makes training independent of the input's partitioning and order. Every example is
interpolated at ``gap`` between a ``base`` and a ``neighbour``; an original row uses itself as both endpoints.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.columns import LABEL
from lapsewatch.functions.constants import create_empty_df
from lapsewatch.functions.hashing import (
    SEED,
    random_bits,
    random_fraction,
    random_index,
)
from lapsewatch.ml.neighbours import N_NEIGHBOURS, NeighbourSearch, nearest_neighbours
from lapsewatch.ml.preparation import NO_SLOT, Preparation
from lapsewatch.ml.splits import exact_sample_condition, get_key_columns
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ordering import with_position
from lapsewatch.runtime import materialize

_SAMPLES_PER_TASK = 2_000_000


class ClassSizes(NamedTuple):
    """Row counts for label 0 and label 1."""

    stayed: int
    churned: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        counts = dict(df.groupBy(LABEL).count().take(3))
        if not counts.keys() <= {0, 1}:
            raise ValueError(f"{LABEL} must be 0 or 1 in every training row")
        return cls(counts.get(0, 0), counts.get(1, 0))

    @property
    def minority(self) -> int:
        """The minority class label; 1 (churn) on a tie."""
        return 0 if self.stayed < self.churned else 1


class TrainingExamples(NamedTuple):
    """Training examples and their row count, which is known without running a count."""

    rows: DataFrame
    size: int


def find_minority_neighbours(
    points: DataFrame,
    sizes: ClassSizes,
    k: int = N_NEIGHBOURS,
    search: NeighbourSearch = nearest_neighbours,
) -> DataFrame:
    """Return each minority row's ``k`` nearest neighbours within its class, keyed by ``row_id``."""
    minority = points.filter(F.col(LABEL) == sizes.minority).select(
        "row_id", "numbers", "slots"
    )
    pairs = search(materialize(minority), "row_id", k)
    return pairs.selectExpr(
        "row_id", "ranking", "neighbour_id AS neighbour_row_id", "distance"
    )


def count_synthetic_rows(sizes: ClassSizes, k: int = N_NEIGHBOURS) -> int:
    """Return the number of rows needed to balance the classes, or 0 if the minority is too small for ``k`` neighbours."""
    return max(sizes) - min(sizes) if min(sizes) > k else 0


def _endpoint_struct(points: DataFrame, carried: Sequence[str]) -> Column:
    return F.struct(
        F.struct(*get_key_columns(points)).alias("key"), "numbers", "slots", *carried
    )


def to_original_points(points: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Convert rows to the ``generate_smote_points`` format, using each row as both endpoints."""
    endpoint = _endpoint_struct(points, carried)
    return points.select(
        LABEL,
        endpoint.alias("base"),
        endpoint.alias("neighbour"),
        F.lit(0.0).alias("gap"),
    )


def generate_smote_points(
    points: DataFrame,
    sizes: ClassSizes,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Generate SMOTE points (Chawla et al. 2002), each between a random minority row and a random near neighbour.

    ``base`` and ``neighbour`` hold the ``key``, ``numbers``, ``slots`` and ``carried`` columns of those
    two rows, and ``gap`` is the interpolation factor between them.
    """
    spark = points.sparkSession
    minority = (
        points.filter(F.col(LABEL) == sizes.minority)
        .select(_endpoint_struct(points, carried).alias("end"))
        .select("end.*")
    )
    n_synthetic = count_synthetic_rows(sizes, k)
    if not n_synthetic:
        endpoint_type = minority.schema.simpleString()
        return create_empty_df(
            spark,
            f"synthetic_id bigint, {LABEL} int, base {endpoint_type}, neighbour {endpoint_type}, gap double",
        )

    indexed = with_position(minority, ["key"])
    neighbour_lookup = indexed.select(
        F.col("position").alias("neighbour_id"),
        F.struct(*minority.columns).alias("neighbour"),
    )
    neighbour_pairs = lookup_join(
        nearest_neighbours(indexed, "position", k), neighbour_lookup, ["neighbour_id"]
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // _SAMPLES_PER_TASK
    )
    samples = spark.range(1, n_synthetic + 1, numPartitions=n_partitions).select(
        F.col("id").alias("synthetic_id"),
        (random_index(min(sizes), seed, "base", "id") + 1).alias("position"),
        (random_index(k, seed, "neighbour", "id") + 1).cast("int").alias("ranking"),
        random_fraction(seed, "gap", "id").alias("gap"),
    )
    # Force a sort-merge join: the samples are the larger side, but Spark might broadcast them as their size is known.
    sampled_pairs = samples.join(neighbour_pairs.hint("merge"), ["position", "ranking"])
    label = F.lit(sizes.minority).alias(LABEL)
    return sampled_pairs.select(
        "synthetic_id",
        label,
        F.struct(*minority.columns).alias("base"),
        "neighbour",
        "gap",
    )


class _Feature(NamedTuple):
    """A potentially nonzero feature: its source column, index, value, and the endpoint that supplies its category."""

    source: str
    number: Column
    value: Column
    end: Column | None = None


def _interpolate_features(preparation: Preparation) -> Iterator[_Feature]:
    """Yield the features of ``base + gap * (neighbour - base)`` in ascending index order.

    A categorical column whose endpoints differ yields two fractional indicators. Omitted features are 0.
    """
    base = F.col("base")
    neighbour = F.col("neighbour")

    def interpolate(start: Column, end: Column) -> Column:
        return start + F.col("gap") * (end - start)

    for index, fitted in enumerate(preparation.numeric):
        yield _Feature(
            fitted.feature,
            F.lit(index),
            interpolate(base.numbers[index], neighbour.numbers[index]),
        )
    for index, name in enumerate(preparation.vocabulary.features):
        endpoint_slots = base.slots[index], neighbour.slots[index]
        low = F.least(*endpoint_slots)
        high = F.greatest(*endpoint_slots)
        for slot, is_active in ((low, low != NO_SLOT), (high, high != low)):
            value = interpolate(
                *[
                    (is_active & (slot == endpoint_slot)).cast("double")
                    for endpoint_slot in endpoint_slots
                ]
            )
            endpoint = F.when(slot == endpoint_slots[0], base).otherwise(neighbour)
            yield _Feature(name, slot + len(preparation.numeric), value, endpoint)


def _filter_nonzero(
    features: Sequence[_Feature], key_fn: Callable[[_Feature], Column], sentinel
) -> tuple[Column, Column]:
    """Return the keys and values of the nonzero features. No key may equal ``sentinel``."""
    keys = F.array(
        *[
            F.when(feature.value != 0, key_fn(feature)).otherwise(sentinel)
            for feature in features
        ]
    )
    return F.array_remove(keys, sentinel), F.array_remove(
        F.array(*[feature.value for feature in features]), 0.0
    )


def with_sparse_features(examples: DataFrame, preparation: Preparation) -> DataFrame:
    """Add ``feature_names`` and ``feature_values`` for the nonzero features, sorted by name in code point order.

    The endpoints must include the categorical input columns, which are used to build the indicator names.
    """

    def get_prefix(feature: _Feature) -> str:
        return feature.source if feature.end is None else f"{feature.source}="

    def build_name(feature: _Feature) -> Column:
        return F.concat(
            F.lit(get_prefix(feature)),
            F.lit("") if feature.end is None else feature.end[feature.source],
        )

    # Slots are already in code point order within a column, so sorting the columns sorts all the names.
    names, values = _filter_nonzero(
        sorted(_interpolate_features(preparation), key=get_prefix), build_name, ""
    )
    return examples.withColumns({"feature_names": names, "feature_values": values})


def build_feature_vector(preparation: Preparation) -> Column:
    """Build a sparse MLlib vector for the interpolated point, in the order of the preparation's feature table."""
    indices, values = _filter_nonzero(
        list(_interpolate_features(preparation)), lambda feature: feature.number, -1
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(preparation.model_width()),
        "indices": indices,
        "values": values,
    }
    sparse_struct = F.struct(*[field.alias(name) for name, field in fields.items()])
    # Parsing JSON is the only built-in way to create a sparse vector from indices and values. Doubles round-trip exactly.
    return F.from_json(
        F.to_json(F.struct(sparse_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector


def as_they_are(
    points: DataFrame, sizes: ClassSizes, seed: int = SEED
) -> TrainingExamples:
    """Return every row once with weight 1, without balancing."""
    extra_columns = {
        "example_no": random_bits(seed, "order", "base.key"),
        "weight": F.lit(1.0),
    }
    return TrainingExamples(
        to_original_points(points).withColumns(extra_columns), sum(sizes)
    )


def oversampled(
    points: DataFrame, sizes: ClassSizes, seed: int = SEED
) -> TrainingExamples:
    """Return all rows plus enough synthetic minority rows to balance the classes."""
    original = as_they_are(points, sizes, seed)
    extra_columns = {
        "example_no": random_bits(seed, "synthetic order", "synthetic_id"),
        "weight": F.lit(1.0),
    }
    synthetic = (
        generate_smote_points(points, sizes, seed=seed)
        .withColumns(extra_columns)
        .drop("synthetic_id")
    )
    return TrainingExamples(
        original.rows.unionByName(synthetic),
        original.size + count_synthetic_rows(sizes),
    )


def weighted(
    points: DataFrame, sizes: ClassSizes, seed: int = SEED
) -> TrainingExamples:
    """Weight each row by the size of the other class, so that both classes have the same total weight.

    Integer weights sum exactly in any order, so rounding errors cannot break ties between equally good splits.
    """
    original = as_they_are(points, sizes, seed)
    weights = F.lit([float(max(size, 1)) for size in (sizes.churned, sizes.stayed)])
    return TrainingExamples(
        original.rows.withColumn("weight", weights[F.col(LABEL)]), original.size
    )


def undersampled(
    points: DataFrame, sizes: ClassSizes, seed: int = SEED
) -> TrainingExamples:
    """Return all minority rows and a random sample of exactly as many majority rows."""
    is_minority = F.col(LABEL) == sizes.minority
    is_sampled = exact_sample_condition(
        points.filter(~is_minority), lambda _: min(sizes), seed, "undersample"
    )
    return as_they_are(
        points.filter(is_minority | is_sampled),
        ClassSizes(min(sizes), min(sizes)),
        seed,
    )


BalancingStrategy = Callable[[DataFrame, ClassSizes, int], TrainingExamples]
BALANCING_STRATEGIES: dict[str, BalancingStrategy] = {
    "none": as_they_are,
    "weights": weighted,
    "synthetic": oversampled,
    "undersample": undersampled,
}
