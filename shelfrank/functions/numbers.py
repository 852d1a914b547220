"""Finite-number checks and rounding for score comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this many decimal places so floating-point summation order cannot change a ranking.
DECIMALS = 9


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def finite(column: str) -> Column:
    """Replace non-finite values with null so aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def rounded(value: Column | str, decimals: int = DECIMALS) -> Column:
    """Round half away from zero using plain arithmetic, avoiding the per-row BigDecimal that ``F.round`` allocates."""
    value = F.col(value) if isinstance(value, str) else value
    scale = 10.0**decimals
    rounded_value = F.signum(value) * F.floor(F.abs(value) * scale + 0.5) / scale + 0.0
    return F.when(F.abs(value) < 2.0**52 / scale, rounded_value).otherwise(value)


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) based only on the seed and column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53
