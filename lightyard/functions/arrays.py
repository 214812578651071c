"""Column expressions for arrays that hold a single device snapshot."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    get,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
)


def evaluate_once(value: Column) -> Column:
    """Return ``value`` as an output column that is evaluated only once per row.

    The optimizer inlines a plain column's expression into every filter on that column, which for
    a parser multiplies the cost of the job. A generator acts as an optimization barrier.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def last_per_key(entries: Column) -> Column:
    """Deduplicate ``(key, pos, value)`` entries by key, keeping the highest ``pos``.

    Returns ``(key, value)`` entries in ascending key order.
    """

    def keep_last(ordered: Column) -> Column:
        deduplicated = F.filter(
            ordered, lambda e, i: ~e["key"].eqNullSafe(get(ordered, i + 1)["key"])
        )
        return transform(
            deduplicated,
            lambda e: struct(e["key"].alias("key"), e["value"].alias("value")),
        )

    return bind(sort_array(entries), keep_last)


def make_entry(key: Column, pos: Column, value: Column) -> Column:
    """Build a ``(key, pos, value)`` entry for :func:`last_per_key`."""
    return struct(key.alias("key"), pos.alias("pos"), value.alias("value"))


def diff_by_key(old: Column, new: Column) -> Column:
    """Compare two ``(key, value)`` arrays and return ``(key, old, new)`` for each changed key."""
    zipped = map_zip_with(
        map_from_entries(old),
        map_from_entries(new),
        lambda key, a, b: struct(key.alias("key"), a.alias("old"), b.alias("new")),
    )
    return F.filter(map_values(zipped), lambda e: ~e["old"].eqNullSafe(e["new"]))
