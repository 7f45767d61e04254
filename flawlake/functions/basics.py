"""Basic helpers for composing column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_MAX_GCD_STEPS = 92


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often or in which branch it is used."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_non_null(values: Column) -> Column:
    """Return the first non-null element of an array."""
    return F.get(F.array_compact(values), 0)


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, treating null outer or inner arrays as empty."""
    return F.coalesce(F.flatten(F.array_compact(arrays)), F.array())


def distinct_values(values: Column) -> Column:
    """Return the distinct non-null elements of an array, or an empty array for null input."""
    return F.coalesce(F.array_distinct(F.array_compact(values)), F.array())


def look_up(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def greatest_common_divisor(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive numbers, or 0 for an empty array."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    def gcd(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_GCD_STEPS)),
            F.array(left, right),
            euclid_step,
        )[0]

    return F.aggregate(numbers, F.lit(0).cast("bigint"), gcd)
