"""Helpers for array expressions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(*values: Column, then: Callable[..., Column]) -> Column:
    """Evaluate ``values`` once per row and pass them to ``then`` as lambda variables.

    Spark may inline a regular column into a lambda and recompute it for every element, which is
    quadratic in the array length. Lambda variables cannot be inlined this way.
    """
    if not values:
        return then()
    return F.transform(
        F.array(values[0]),
        lambda first: bind_once(*values[1:], then=partial(then, first)),
    )[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array using binary search. Returns 0 for null input."""
    highest_bit = F.floor(
        F.log2(F.greatest(F.array_size(sorted_array), F.lit(1)) + 0.5)
    ).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
