"""Numeric column expressions for parsing, missing values, binning and array literals."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for missing features in models that cannot handle nulls.
MISSING_FEATURE = -1

LOG_BINS_PER_DOUBLING = 256
SMALLEST_BINARY_EXPONENT = -1075

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def fill_missing(value: Column, filler: float = MISSING_FEATURE) -> Column:
    """Replace null, NaN and infinity with ``filler``."""
    return F.when(is_finite(value), value).otherwise(filler)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null. Surrounding spaces and an exponent are allowed.

    A plain cast would also accept ``NaN``, ``12d`` and hexadecimal floats.
    """
    return finite_or_null(
        F.when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def bin_index(value: Column, width: float, origin: float = 0.0) -> Column:
    """Return a value's fixed-width bin index. Bin 0 starts at ``origin``, and lower edges are inclusive."""
    if width <= 0:
        raise ValueError(f"Bin width must be positive, got {width}")
    return F.floor((value - float(origin)) / float(width))


def bin_lower_edge(index: Column, width: float, origin: float = 0.0) -> Column:
    """Return the lower edge of the bin at ``index``."""
    return index * float(width) + float(origin)


def log_bin_index(value: Column) -> Column:
    """Return a finite value's log-scale bin index. Indices increase with the value, and 0 has its own bin.

    Bins are 0.3% wide. About a million bins cover all doubles, and real data occupies a few thousand.
    """
    magnitude = F.floor(
        (F.log2(F.abs(value)) - SMALLEST_BINARY_EXPONENT) * LOG_BINS_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a non-negative fraction by expanding it to 36 decimal places.

    The ordering is exact for denominators below 10^18. As doubles, two different fractions of large counts could tie.
    """
    digits = []
    remainder = numerator.cast("decimal(38, 0)")
    for _ in range(3):
        digits.append(F.call_function("div", remainder, denominator))
        remainder = (remainder % denominator).cast("decimal(18, 0)") * 10**18
    return F.array(*digits)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal that is sent to the JVM as a single string; ``lit(list)`` makes one call per element."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast(
        f"array<{element_type}>"
    )
