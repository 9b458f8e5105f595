"""Expressions for combining conditions and generating deterministic pseudo-random values."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    equal_null,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the columns are non-null."""
    return all_of(isnotnull(name) for name in columns)


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check whether two values differ, using a null-safe comparison."""
    return ~equal_null(left, right)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def draw(
    columns: Iterable[Column | str], num_buckets: Column | int, seed: int = 0
) -> Column:
    """Hash the columns and seed to a uniformly distributed integer from 0 to ``num_buckets - 1``.

    Unlike ``rand()``, the result is deterministic across task retries.
    """
    return pmod(xxhash64(lit(seed), *columns), lit(num_buckets)).cast("int")


def hash_fraction(columns: Iterable[Column | str], seed: int = 0) -> Column:
    """Hash the columns and seed like ``draw``, but to a fraction in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at each reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]
