"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null if it is null."""
    return F.abs(value) < float("inf")


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def stable_uniform(value: Column, seed: int) -> Column:
    """Hash `value` and `seed` to a number in [0, 1) that is deterministic across task retries."""
    modulus = 2**53
    return F.pmod(F.xxhash64(F.lit(seed), value), F.lit(modulus)) / modulus
