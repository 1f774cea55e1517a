"""Feature preprocessing: median imputation, min-max scaling and one-hot encoding."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from lapsewatch.functions.constants import create_empty_df, create_small_df
from lapsewatch.functions.numbers import number
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.ordering import with_position
from lapsewatch.operators.panel import unpivot_categorical
from lapsewatch.operators.profiling import summarize
from lapsewatch.runtime import run_concurrently

NO_SLOT = -1


@dataclass(frozen=True)
class NumericInputStats:
    """Training statistics for one numeric input; all ``None`` if every value was missing."""

    feature: str
    median: float | None
    low: float | None
    high: float | None

    @property
    def span(self) -> float:
        """The scaling divisor, which is 1 for a constant input."""
        return self.high - self.low if self.high != self.low else 1.0

    def filled(self) -> Column:
        return F.coalesce(number(self.feature), F.lit(self.median))

    def scaled(self, value: Column) -> Column:
        """Scale the training range to [0, 1]. Out-of-range values are not clipped."""
        return (value - F.lit(self.low)) / self.span

    def prepared(self) -> Column:
        """Return the imputed and scaled input, or 0 if it had no training values."""
        return F.coalesce(self.scaled(self.filled()), F.lit(0.0))


def fit_numeric(
    rows: DataFrame, features: Sequence[str]
) -> tuple[NumericInputStats, ...]:
    """Compute the exact median, minimum and maximum of each feature."""
    if not features:
        return ()
    summary = summarize(rows, features).select(
        "feature", "p50", "min_value", "max_value"
    )
    stats_by_feature = {
        row.feature: NumericInputStats(*row) for row in summary.collect()
    }
    return tuple(stats_by_feature[name] for name in features)


def fit_bounds(
    rows: DataFrame, features: Sequence[str]
) -> tuple[NumericInputStats, ...]:
    """Compute only the minimum and maximum of each feature, which avoids a sort."""
    bounds = rows.agg(
        *[F.struct(F.min(number(name)), F.max(number(name))) for name in features]
    ).first()
    return tuple(
        NumericInputStats(name, None, *min_max)
        for name, min_max in zip(features, bounds)
    )


def numeric_stats_to_table(
    spark: SparkSession, input_stats: Sequence[NumericInputStats]
) -> DataFrame:
    """Convert numeric input statistics to a DataFrame for saving."""
    records = [
        {"input_no": index, **asdict(stats)} for index, stats in enumerate(input_stats)
    ]
    return create_small_df(
        spark,
        records,
        "input_no int, feature string, median double, low double, high double",
    )


def numeric_stats_from_table(table: DataFrame) -> tuple[NumericInputStats, ...]:
    """Load numeric input statistics from the output of ``numeric_stats_to_table``."""
    return tuple(NumericInputStats(*row[1:]) for row in sorted(table.collect()))


def impute(rows: DataFrame, input_stats: Sequence[NumericInputStats]) -> DataFrame:
    """Replace null and NaN with the medians, and count each row's imputed values as ``n_imputed``."""
    null_flags = [
        number(stats.feature).isNull().cast("int")
        for stats in input_stats
        if stats.median is not None
    ]
    imputed_cols = {stats.feature: stats.filled() for stats in input_stats}
    return rows.withColumns({**imputed_cols, "n_imputed": sum(null_flags, F.lit(0))})


def scale(rows: DataFrame, input_stats: Sequence[NumericInputStats]) -> DataFrame:
    """Apply min-max scaling using the training bounds. Null and NaN map to null."""
    return rows.withColumns(
        {stats.feature: stats.scaled(number(stats.feature)) for stats in input_stats}
    )


def _indicator_name(feature: Column, category: Column) -> Column:
    """Return ``column=value``, or null if the value is null."""
    return F.concat(feature, F.lit("="), category)


@dataclass(frozen=True)
class Vocabulary:
    """The one-hot index (slot) of each training category, as a stored table of ``feature``, ``category``, ``slot``."""

    features: tuple[str, ...]
    table: DataFrame
    size: int

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str] = CATEGORICAL_INPUTS
    ) -> "Vocabulary":
        """Index the categories from 0, by feature in the given order and then by code point."""
        if not features:
            return cls(
                (),
                create_empty_df(
                    rows.sparkSession, "feature string, category string, slot int"
                ),
                0,
            )
        categories = (
            unpivot_categorical(rows, features)
            .filter("category IS NOT NULL")
            .distinct()
        )
        feature_no = F.array_position(F.lit(list(features)), F.col("feature"))
        indexed = with_position(
            categories.withColumn("feature_no", feature_no), ["feature_no", "category"]
        )
        return cls.of(
            indexed.selectExpr("feature", "category", "int(position - 1) slot"),
            features,
        )

    @classmethod
    def of(
        cls, table: DataFrame, features: Sequence[str] = CATEGORICAL_INPUTS
    ) -> "Vocabulary":
        return cls(tuple(features), table, table.count())

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add ``slots``: each feature's one-hot index, or ``NO_SLOT`` for a null or unseen category."""
        # Joining on the indicator name lets all features share one lookup table, so Spark sends it only once.
        lookup = broadcast_if_small(
            self.table.select(
                _indicator_name(F.col("feature"), F.col("category")), "slot"
            )
        )
        joined = rows
        for index, name in enumerate(self.features):
            keyed = joined.withColumn(
                "_indicator", _indicator_name(F.lit(name), F.col(name))
            )
            joined = keyed.join(
                lookup.toDF("_indicator", f"_slot{index}"), "_indicator", "left"
            )
        slots_sql = ", ".join(
            f"nvl(_slot{index}, {NO_SLOT})" for index in range(len(self.features))
        )
        return joined.select(
            *rows.columns, F.expr(f"CAST(array({slots_sql}) AS array<int>) AS slots")
        )

    def one_hot(self, rows: DataFrame) -> DataFrame:
        """Add the sparse one-hot encoding and the number of unseen categories in each row."""
        n_non_null = sum(F.isnotnull(name).cast("int") for name in self.features)
        hot_slots = F.array_remove("slots", NO_SLOT)
        encoded = {
            "hot_slots": hot_slots,
            "n_slots": F.lit(self.size),
            "n_unseen": n_non_null - F.size(hot_slots),
        }
        return self.with_slots(rows).withColumns(encoded).drop("slots")


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessing pipeline. Outputs the numeric features, then one indicator per slot."""

    numeric: tuple[NumericInputStats, ...]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        categorical: Sequence[str] = CATEGORICAL_INPUTS,
    ) -> "Preparation":
        """Learn medians, bounds and categories from ``rows``."""
        fit_tasks = [
            partial(fit_numeric, rows, numeric),
            partial(Vocabulary.fit, rows, categorical),
        ]
        return cls(*run_concurrently(rows.sparkSession, fit_tasks))

    @classmethod
    def from_tables(
        cls,
        numeric_inputs: DataFrame,
        vocabulary: DataFrame,
        categorical: Sequence[str] = CATEGORICAL_INPUTS,
    ) -> "Preparation":
        """Load a fitted pipeline from the saved output of ``tables``."""
        return cls(
            numeric_stats_from_table(numeric_inputs),
            Vocabulary.of(vocabulary, categorical),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as DataFrames for saving."""
        vocabulary = self.vocabulary.table
        return {
            "numeric_inputs": numeric_stats_to_table(
                vocabulary.sparkSession, self.numeric
            ),
            "vocabulary": vocabulary,
        }

    def model_width(self) -> int:
        """Return the number of output features."""
        return len(self.numeric) + self.vocabulary.size

    def feature_table(self) -> DataFrame:
        """Return each feature's ``feature_no``, name and ``source_column``. Indicators are named ``column=value``."""
        offset = len(self.numeric)
        numeric, vocabulary = self.tables().values()
        name = _indicator_name(F.col("feature"), F.col("category"))
        indicators = vocabulary.select(F.col("slot") + offset, name, "feature")
        features = numeric.select("input_no", "feature", "feature").union(indicators)
        return features.toDF("feature_no", "feature", "source_column")

    def origins(
        self, feature_indices: Iterable[int]
    ) -> dict[int, tuple[str, str | None]]:
        """Map a small set of feature indices to their source column and, for indicators, their category."""
        offset = len(self.numeric)
        sources = {
            index: (stats.feature, None) for index, stats in enumerate(self.numeric)
        }
        slots = sorted(
            {
                feature_no - offset
                for feature_no in feature_indices
                if feature_no >= offset
            }
        )
        if slots:
            vocabulary_rows = self.vocabulary.table.filter(
                F.col("slot").isin(slots)
            ).collect()
            sources |= {
                row.slot + offset: (row.feature, row.category)
                for row in vocabulary_rows
            }
        return sources

    def with_points(self, rows: DataFrame) -> DataFrame:
        """Add each row's feature vector in compact form: preprocessed ``numbers`` and one-hot ``slots``."""
        numeric_values = F.array(*[stats.prepared() for stats in self.numeric]).cast(
            "array<double>"
        )
        return self.vocabulary.with_slots(rows).withColumn("numbers", numeric_values)

    def named_features(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot to one row per numeric feature and per active indicator, with its ``feature_value``."""
        pairs = [
            (F.lit(stats.feature), F.col("numbers")[i])
            for i, stats in enumerate(self.numeric)
        ]
        for index, name in enumerate(self.vocabulary.features):
            pairs.append(
                (
                    _indicator_name(F.lit(name), F.col(name)),
                    F.when(F.col("slots")[index] != NO_SLOT, 1.0),
                )
            )
        stacked = F.stack(F.lit(len(pairs)), *[expr for pair in pairs for expr in pair])
        unpivoted = self.with_points(rows).select(
            *keys, stacked.alias("feature", "feature_value")
        )
        return unpivoted.filter("feature_value IS NOT NULL")
