"""Helpers for missing values, safe division and p-values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 1e-9
MIN_P_VALUE = 1e-300


def number(column: str) -> Column:
    """Cast a numeric column to double and replace NaN with null, so that aggregates skip both."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def numbers(columns: Iterable[str]) -> dict[str, Column]:
    """Apply ``number`` to each column and return a mapping for ``withColumns``."""
    return {column: number(column) for column in columns}


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null when ``denominator`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def zero_if_tiny(value: Column, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability using Apache Commons Math, which ships with Spark."""
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.java_method(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    )
    return F.when(
        statistic.isNotNull() & (dof > 0),
        zero_if_tiny(p_value.cast("double"), MIN_P_VALUE),
    )


def two_sided_normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(chi_square_p_value(z * z, F.lit(1)))
