"""Predicates and helpers for the free-form key/value tags of map entities."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    map_filter,
    size,
    try_element_at,
    when,
)

# Tag keys and values that identify a medical facility.
MEDICAL_KEYS = ("amenity",)
MEDICAL_VALUES = ("hospital", "doctors", "clinic")
FACILITY_COUNT_COLUMNS = {
    "hospital": "hospitals",
    "doctors": "doctors",
    "clinic": "clinics",
}

# Values of the `place` tag that identify a settlement.
SETTLEMENT_VALUES = ("city", "town", "village", "hamlet")


def tag(key: str, tags: str = "tags") -> Column:
    """Return the value of a tag, or null if the key is missing or the map is null."""
    return try_element_at(tags, lit(key))


def has_tag(
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    tags: str = "tags",
) -> Column:
    """Check whether any tag exactly matches one of ``keys`` and one of ``values``. Never returns null.

    Uses key lookups because they support whole-stage codegen, unlike a higher-order function over the map.
    """
    matches = (tag(key, tags).isin(*values) for key in keys)
    return coalesce(reduce(operator.or_, matches, lit(False)), lit(False))


def first_matching_value(
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    tags: str = "tags",
) -> Column:
    """Return the value of the first key in ``keys`` whose value is in ``values``, or null if none match."""
    return coalesce(
        *(when(tag(key, tags).isin(*values), tag(key, tags)) for key in keys)
    )


def filter_tags(
    keys: Sequence[str] = MEDICAL_KEYS,
    values: Sequence[str] = MEDICAL_VALUES,
    tags: str = "tags",
) -> Column:
    """Filter the tag map to entries that match both ``keys`` and ``values``. Returns null for a null map."""
    return map_filter(tags, lambda key, value: key.isin(*keys) & value.isin(*values))


def element_count(collection: Column | str) -> Column:
    """Return the size of a map or array, or 0 for null, regardless of ANSI mode."""
    return greatest(size(collection), lit(0))


def is_empty(collection: Column | str) -> Column:
    """Check whether a map or array is null or empty. Never returns null."""
    return element_count(collection) == 0


def counts_by_kind(type_col: str = "amenity") -> list[Column]:
    """Return aggregate expressions that count medical facilities by type and in total."""
    type_counts = [
        count_if(col(type_col) == value).alias(column)
        for value, column in FACILITY_COUNT_COLUMNS.items()
    ]
    return [*type_counts, count(type_col).alias("facilities")]
