"""Report filters and sort orders for dimension values. Null is treated as a regular dimension value."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values for one dimension. ``None`` allows all values; a ``None`` inside the collection allows null.
AllowedValues = Collection[int | None] | None


def is_allowed_value(value: Column, allowed: AllowedValues) -> Column:
    """Check whether a value is in ``allowed``. Null matches only if ``allowed`` is or contains ``None``."""
    if allowed is None:
        return F.lit(True)
    matches_non_null = value.isin([item for item in allowed if item is not None])
    return matches_non_null | value.isNull() if None in allowed else matches_non_null


def matches_filters(filters: Mapping[str, AllowedValues]) -> Column:
    """Check whether a row matches all ``filters``, which map column names to allowed values."""
    return reduce(
        and_,
        (is_allowed_value(F.col(name), allowed) for name, allowed in filters.items()),
        F.lit(True),
    )


def filters_allow_nulls(filters: Mapping[str, AllowedValues]) -> bool:
    """Check whether an all-null row would match every filter."""
    return all(allowed is None or None in allowed for allowed in filters.values())


def all_not_null(col_names: Sequence[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def position_in_order(value: Column, order: Sequence) -> Column:
    """Return a value's 1-based position in a custom sort order, or null if it is not listed."""
    return F.nullif(F.array_position(F.lit(list(order)), value), F.lit(0)).cast("int")
