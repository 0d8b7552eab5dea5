"""Arithmetic on the doubles returned by :func:`tripleloom.functions.values.number`.

Non-finite results are treated as errors and become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def add(left: Column, right: Column) -> Column:
    return finite_or_null(left + right)


def subtract(left: Column, right: Column) -> Column:
    return finite_or_null(left - right)


def multiply(left: Column, right: Column) -> Column:
    return finite_or_null(left * right)


def divide(left: Column, right: Column) -> Column:
    return finite_or_null(try_divide(left, right))


def negate(value: Column) -> Column:
    return finite_or_null(-value)


def magnitude(value: Column) -> Column:
    return finite_or_null(F.abs(value))


# Spark's built-in ceil and floor return 64-bit integers, which cannot hold large doubles.


def ceiling(value: Column) -> Column:
    rounded = rint(value)
    return finite_or_null(rounded + (rounded < value).cast("int"))


def floor(value: Column) -> Column:
    rounded = rint(value)
    return finite_or_null(rounded - (rounded > value).cast("int"))


def nearest_whole(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity (-2.5 rounds to -2)."""
    rounded = rint(value)
    return finite_or_null(rounded + (value - rounded == 0.5).cast("int"))
