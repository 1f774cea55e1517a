"""Snapshot filters, unpivots and churn aggregates over a labelled table, shared by the studies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.numbers import percent


def get_latest_ref_date(panel: DataFrame) -> date | None:
    """Return the latest ``ref_date``, or None if empty. Taking the top row needs one stage; ``max`` needs two."""
    latest_row = panel.select("ref_date").orderBy(F.desc("ref_date")).first()
    return latest_row.ref_date if latest_row else None


def is_latest_snapshot(panel: DataFrame) -> Column:
    """Return a predicate for the latest snapshot, using a literal to allow file and partition pruning."""
    return F.col("ref_date") == F.lit(get_latest_ref_date(panel))


def split_out_of_time(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into the development snapshots and the latest snapshot, which is held out from all fitting."""
    is_latest = is_latest_snapshot(panel)
    return panel.filter(~is_latest), panel.filter(is_latest)


def get_development_rows(panel: DataFrame) -> DataFrame:
    """Return the rows before the latest snapshot."""
    return panel.filter(~is_latest_snapshot(panel))


def get_latest_snapshot(panel: DataFrame) -> DataFrame:
    return panel.filter(is_latest_snapshot(panel))


def unpivot_numeric(
    rows: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature`` and ``value``, keeping ``id_columns`` and dropping null and NaN values."""
    as_doubles = rows.selectExpr(
        *id_columns, *[f"double(`{name}`) AS `{name}`" for name in features]
    )
    unpivoted = as_doubles.unpivot(list(id_columns), list(features), "feature", "value")
    return unpivoted.filter("value IS NOT NULL AND NOT isnan(value)")


def unpivot_categorical(
    rows: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature`` and ``category``, keeping ``id_columns`` and null categories."""
    return rows.unpivot(list(id_columns), list(features), "feature", "category")


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_stayed`` and ``n_churned``."""
    return [
        F.expr(f"count_if({LABEL} = 0) AS n_stayed"),
        F.expr(f"count_if({LABEL} = 1) AS n_churned"),
    ]


def churn_counts() -> list[Column]:
    """Return aggregate expressions for ``n_rows`` and ``n_churned``."""
    return [F.expr("count(*) AS n_rows"), F.expr(f"count_if({LABEL} = 1) AS n_churned")]


def with_churn_pct(counts: DataFrame) -> DataFrame:
    """Add ``churn_pct`` to the result of ``churn_counts``."""
    return counts.withColumn("churn_pct", percent("n_churned", "n_rows"))


def overall_churn(rows: DataFrame) -> DataFrame:
    """Return a single row with the row count, churner count and churn percentage."""
    return with_churn_pct(rows.agg(*churn_counts()))


def base_pct(rows: DataFrame) -> Column:
    """Return the overall churn percentage of ``rows`` as a scalar subquery."""
    return overall_churn(rows).select("churn_pct").scalar()


def with_lift(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``churn_pct`` and its ``lift`` over the base rate of ``rows``. Lift is null if there are no churners."""
    return with_churn_pct(counts).withColumn(
        "lift", F.try_divide("churn_pct", base_pct(rows))
    )
