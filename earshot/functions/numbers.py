"""Column expressions for doubles and fixed-length vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return whether a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def double_bytes(number: Column) -> Column:
    """Encode a double as eight big-endian IEEE 754 bytes."""
    bits = F.java_method(
        F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), number
    )
    return F.unhex(F.lpad(F.hex(bits.cast("bigint")), 16, "0"))


def dot(left: str, right: str, rank: int, start: int = 0) -> Column:
    """Compute the double-precision dot product over ``rank`` elements of two array columns.

    The sum is unrolled to use Spark's codegen, since higher-order array functions are interpreted.
    """
    products = (
        f"double({left}[{i}]) * {right}[{i}]" for i in range(start, start + rank)
    )
    return F.expr(" + ".join(products))


def is_nonzero(vector: str) -> Column:
    """Return whether an array column contains a non-zero element."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def l2_norm(vector: str) -> Column:
    """Compute the L2 norm of an array column."""
    return F.aggregate(vector, F.lit(0.0), _add_square, F.sqrt)


def l2_normalize(vector: str) -> Column:
    """Scale a non-zero array column to unit L2 norm."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        return F.transform(vector, lambda x: x / F.sqrt(sum_of_squares))

    return F.aggregate(vector, F.lit(0.0), _add_square, divide_by_norm)


def _add_square(total: Column, entry: Column) -> Column:
    return total + entry.cast("double") * entry
