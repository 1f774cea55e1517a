"""Spearman rank correlations and correlation-based feature selection."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.constants import (
    nested_literal,
    create_empty_df,
    create_small_df,
)
from lapsewatch.functions.numbers import zero_if_tiny
from lapsewatch.operators.joins import is_small
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import unpivot_numeric
from lapsewatch.operators.profiling import count_non_missing
from lapsewatch.runtime import materialize, materialize_partitions

# Excluded from the shortlist: counts that nearly duplicate n_reviews or recency, and the often missing star rating.
REDUNDANT_FEATURES = (
    "n_reviews_90d",
    "n_reviews_180d",
    "n_reviews_365d",
    "n_hotels",
    "n_cities",
    "avg_stars",
)
# Always shortlisted: satisfaction, sentiment and the label.
ESSENTIAL_FEATURES = ("avg_overall", "sentiment", LABEL)
REDUNDANCY_THRESHOLD = 0.85
# A value is a hot key if it occurs in more than 1 / MAX_COMMON_VALUES of the rows,
# so each feature has fewer than this many hot keys.
MAX_COMMON_VALUES = 5_000


def _compute_centred_ranks(
    df: DataFrame, features: Sequence[str], features_with_nulls: Sequence[str]
) -> DataFrame:
    """Compute the mid-rank minus the mean rank for each feature and distinct value, in every scope.

    Scope 0 is all rows; scope k is the rows where the k-th feature in ``features_with_nulls`` is not null.
    """
    weights = [f"_scope{k}" for k in range(len(features_with_nulls) + 1)]
    scope_exprs = ["1", *[f"int(`{name}` IS NOT NULL)" for name in features_with_nulls]]
    flagged = df.selectExpr(
        "*", *[f"{expr} AS {weight}" for expr, weight in zip(scope_exprs, weights)]
    )
    grouped = unpivot_numeric(flagged, features, weights).groupBy("feature", "value")
    counts = grouped.agg(*[F.sum(weight).alias(weight) for weight in weights])
    centred_sql = ", ".join(
        f"{weight}_through - ({weight} + {weight}_total) / 2" for weight in weights
    )
    ranked = with_running_totals(counts, ["feature"], ["value"], weights)
    feature_no = (
        F.array_position(nested_literal(features, "array<string>"), F.col("feature"))
        - 1
    )
    arrays = F.expr(f"array({centred_sql}) AS ranks"), F.array(*weights).alias("counts")
    return ranked.select(feature_no.cast("int").alias("feature_no"), "value", *arrays)


def _join_ranks_unpivoted(
    df: DataFrame, lookups: dict[int, DataFrame], n_rows: int
) -> DataFrame:
    """Look up the ranks of any number of features with one shuffle join and one aggregation.

    The input is unpivoted to one row per feature value. The few hot keys use a broadcast join
    instead to avoid skew, and nulls are excluded from the lookup.
    """
    keyed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    entries = [
        F.struct(F.lit(i).alias("feature_no"), F.col(f"_value{i}").alias("value"))
        for i in lookups
    ]
    entries = keyed.select("_row", F.inline(F.array(*entries))).filter(
        "value IS NOT NULL"
    )
    rank_table = reduce(
        DataFrame.union,
        (lookup.withColumn("feature_no", F.lit(i)) for i, lookup in lookups.items()),
    )
    keys = ["feature_no", "value"]
    hot_keys = rank_table.filter(
        F.col("counts")[0] * MAX_COMMON_VALUES > n_rows
    ).select(*keys, "ranks")
    non_skewed = entries.join(F.broadcast(hot_keys), keys, "left_anti").join(
        rank_table.select(*keys, "ranks"), keys
    )
    ranked = entries.join(F.broadcast(hot_keys), keys).union(non_skewed).drop("value")

    passthrough = keyed.drop(*[f"_value{i}" for i in lookups])
    rank_aggs = [
        F.expr(f"any_value(ranks) FILTER (WHERE feature_no = {i}) AS _ranks{i}")
        for i in lookups
    ]
    passthrough_aggs = [
        F.max(name).alias(name) for name in passthrough.columns if name != "_row"
    ]
    return (
        ranked.unionByName(passthrough, allowMissingColumns=True)
        .groupBy("_row")
        .agg(*rank_aggs, *passthrough_aggs)
    )


def _with_ranks(df: DataFrame, lookups: dict[int, DataFrame], n_rows: int) -> DataFrame:
    """Add ``_ranks<i>`` for each feature column. Small lookups are broadcast to avoid a shuffle."""
    df = df.toDF(*[f"_value{i}" for i in range(len(lookups))])
    if large_lookups := {
        i: lookup for i, lookup in lookups.items() if not is_small(lookup)
    }:
        df = _join_ranks_unpivoted(df, large_lookups, n_rows)
    for i in lookups.keys() - large_lookups.keys():
        lookup = lookups[i].selectExpr(f"value AS _value{i}", f"ranks AS _ranks{i}")
        df = df.join(F.broadcast(lookup), f"_value{i}", "left")
    return df


def rank_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Spearman's rho for every ordered pair of features, using pairwise complete observations.

    Features whose values are all missing are excluded, and rho is null if either feature is constant.
    Ranks are computed once per distinct value, which also gives their sums of squares. A single
    aggregation over the rows then sums the rank products for all pairs.
    """
    values = rows.selectExpr(
        *[f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in features]
    )
    n_rows, non_null_counts = count_non_missing(values)
    features = [name for name in features if non_null_counts[name]]
    if not features:
        return create_empty_df(
            rows.sparkSession,
            "feature_a string, feature_b string, n_rows bigint, rho double",
        )
    features_with_nulls = [name for name in features if non_null_counts[name] < n_rows]
    scopes = [
        features_with_nulls.index(name) + 1 if name in features_with_nulls else 0
        for name in features
    ]

    rank_table, lookups = materialize_partitions(
        _compute_centred_ranks(values, features, features_with_nulls), "feature_no"
    )
    by_scope = rank_table.select(
        "feature_no", "ranks", F.posexplode("counts").alias("scope", "n")
    )
    sums = by_scope.groupBy("feature_no", "scope").agg(
        F.sum("n"), F.expr("sum(n * pow(ranks[scope], 2))")
    )
    rank_stats = {
        (feature_no, scope): (n, sum_sq)
        for feature_no, scope, n, sum_sq in sums.collect()
    }

    pairs = list(combinations(range(len(features)), 2))
    pair_indices = {pair: index for index, pair in enumerate(pairs)}
    entries = []
    for a, b in product(range(len(features)), repeat=2):
        (n, sum_sq_a), (_, sum_sq_b) = (
            rank_stats[a, scopes[b]],
            rank_stats[b, scopes[a]],
        )
        metadata = {
            "n_rows": n,
            "scale": math.sqrt(sum_sq_a * sum_sq_b),
            "place": pair_indices.get((min(a, b), max(a, b))),
        }
        entries.append({"feature_a": features[a], "feature_b": features[b], **metadata})
    entry_schema = "struct<feature_a string, feature_b string, n_rows bigint, scale double, place int>"
    products = ", ".join(
        [
            *(
                f"sum(_ranks{a}[{scopes[b]}] * _ranks{b}[{scopes[a]}])"
                for a, b in pairs
            ),
            "count(*)",
        ]
    )
    totals = _with_ranks(values.select(*features), lookups, n_rows).selectExpr(
        f"array({products}) AS products"
    )
    rho = zero_if_tiny(
        F.expr("try_divide(nvl2(place, get(products, place), scale), scale)")
    )
    matrix = totals.select(
        "products", F.inline(nested_literal(entries, f"array<{entry_schema}>"))
    )
    return matrix.select("feature_a", "feature_b", "n_rows", rho.alias("rho"))


def shortlist_features(
    features: Sequence[str],
    exclude: Sequence[str] = REDUNDANT_FEATURES,
    always_include: Sequence[str] = ESSENTIAL_FEATURES,
) -> list[str]:
    """Return the ``features`` not in ``exclude``, plus everything in ``always_include``, deduplicated."""
    return list(
        dict.fromkeys(
            [*(name for name in features if name not in exclude), *always_include]
        )
    )


def redundancy_verdicts(
    rows: DataFrame,
    features: Sequence[str],
    protected: Sequence[str] = ESSENTIAL_FEATURES,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Classify each feature, in order, as ``kept``, ``empty``, or ``redundant`` with a previously kept feature."""
    matrix = {
        (a, b): rho for a, b, _, rho in rank_correlations(rows, features).collect()
    }
    selected = []
    results = []
    for name in features:
        covered_by = next(
            (
                other
                for other in selected
                if abs(matrix.get((name, other)) or 0) >= threshold
            ),
            None,
        )
        if name not in protected and (name, name) not in matrix:
            results.append({"feature": name, "status": "empty"})
        elif name not in protected and covered_by:
            results.append(
                {
                    "feature": name,
                    "status": "redundant",
                    "covered_by": covered_by,
                    "rho": matrix[name, covered_by],
                }
            )
        else:
            results.append({"feature": name, "status": "kept"})
            selected.append(name)
    return create_small_df(
        rows.sparkSession,
        results,
        "feature string, status string, covered_by string, rho double",
    )
