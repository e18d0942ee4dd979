"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an array sorted in ascending order, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
