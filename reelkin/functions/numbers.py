"""Numeric helpers and strict number parsing. Invalid input yields null, never an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, greatest, least, lit, regexp_replace, when

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Supports Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def clip_to_bound(value: Column, bound: float) -> Column:
    """Clip a non-null value to the range from ``-bound`` to ``bound``."""
    return least(greatest(value, lit(-bound)), lit(bound))


def power_of_two_scale(magnitude: float | None) -> float:
    """Return a power of two near ``magnitude``, an exact divisor that keeps squares finite."""
    return math.ldexp(0.5, math.frexp(magnitude or 1.0)[1])


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. ``NaN``, ``4,5`` and ``1e999`` yield null."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def whole_number(text: Column) -> Column:
    """Parse a decimal string losslessly as a bigint: ``10.0`` yields 10, ``10.5`` yields null.

    The result is never converted through a double, so ids above 2^53 keep full precision.
    """
    rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
    digits = _extract_significant_digits(text)
    in_range = F.abs(text.try_cast("double")).between(1.0, 1e19)
    is_lossless = digits == _extract_significant_digits(rounded.cast("string"))
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(in_range & is_lossless, rounded)
    )


def exact_integer(text: Column) -> Column:
    """Parse an integer in canonical form, such as ``17``. ``017`` and ``17.0`` yield null."""
    value = text.try_cast("bigint")
    return when(value.cast("string") == text, value)


def _extract_significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
