"""Expressions for catalog arrays, which may be null or hold null, blank and duplicate strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    coalesce,
    concat,
    lit,
    size,
)


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array().cast("array<string>"))


def contains_empty_string(values: Column | str) -> Column:
    """Check whether the array contains ``""``. Unlike ``array_contains``, never returns null."""
    return coalesce(array_contains(values, ""), lit(False))


def has_non_empty_value(values: Column | str) -> Column:
    """Check whether ``distinct_non_empty`` would have any elements, without building the array."""
    return coalesce(array_max(values) > "", lit(False))


def distinct_non_empty(values: Column | str) -> Column:
    """Return the distinct elements other than null and ``""``. Null input gives an empty array."""
    return coalesce_to_empty_array(array_except(values, array(lit(""), lit(None))))


def add_subtotal_marker(values: Column | str) -> Column:
    """Append a null marker to the array, which must not already contain nulls.

    Exploding and grouping the result yields a subtotal under the null key, in the same pass and
    shuffle as the per-element counts.
    """
    return concat(coalesce_to_empty_array(values), array(lit(None).cast("string")))


def slice_after(values: Column | str, position: Column) -> Column:
    """Return the elements after the zero-based index ``position``."""
    return F.slice(values, position + 2, size(values))
