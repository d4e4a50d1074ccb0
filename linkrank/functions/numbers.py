"""Numeric helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def rank_distance(first: Column | str, second: Column | str) -> Column:
    """Return the absolute difference of two ranks, treating unranked (null) as 0."""
    return F.abs(null_to_zero(first) - null_to_zero(second))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit integer with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def member_bit_mask(node: Column, members: Sequence[int]) -> Column:
    """Return the bit mask for a node's index in ``members`` (at most 64), or 0 if it is absent."""
    position = F.array_position(F.lit(list(members)).cast("array<long>"), node)
    return F.when(position > 0, single_bit_mask(position - 1)).otherwise(0)


def power_of_two_floor(count: Column) -> Column:
    """Round a count down to a power of two. Zero stays 0."""
    return F.when(count > 0, single_bit_mask(F.length(F.bin(count)) - 1)).otherwise(0)


def seeded_hash(seed: int | str, *columns: Column | str) -> Column:
    """Return a 64-bit hash to use as a random number that is deterministic across task retries."""
    # A string seed is not inlined into the generated code, so loops compile that code only once.
    return F.xxhash64(F.lit(str(seed)), *columns)


def seeded_uniform(seed: int | str, *columns: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) for each combination of values."""
    return F.shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(1 << 53)
