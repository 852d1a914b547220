"""Arithmetic on vectors held as ``ARRAY<DOUBLE>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, width: int) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite. A null element makes ``array_contains`` null."""
    return (
        (F.size(column) == width)
        & ~F.array_contains(column, math.nan)
        & (F.array_min(column) > -math.inf)
        & (F.array_max(column) < math.inf)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return F.coalesce(
        F.try_divide(dot(left, right), norm(left) * norm(right)), F.lit(0.0)
    )


def add(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise sum of two vectors."""
    return F.zip_with(left, right, lambda a, b: a + b)


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def safe_divide(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``, returning zeros if it is 0. The divisor is evaluated only once."""
    divisors = F.array_repeat(divisor, F.size(vector))
    return F.zip_with(
        vector, divisors, lambda x, d: F.when(d == 0, 0.0).otherwise(x / d)
    )


def max_abs(vector: Column | str) -> Column:
    """Return the maximum absolute value in a vector."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))
