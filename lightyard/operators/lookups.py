"""Deduplication and lookup joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, min_by, pmod, sequence, struct

SALTS = 8


def least_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by ``order``.

    Uses an aggregate, so partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("least")).select(*keys, "least.*")


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Run ``rows.join(per_key, keys, how)`` as a salted join, with the salt from ``spread_by``.

    Spark still broadcasts ``per_key`` if it is small enough. Otherwise, the salt splits hot keys
    and forces a new shuffle on both sides. Adaptive query execution needs that shuffle to split a
    hot key further: it skips joins whose other side is already partitioned by the join key.
    """
    salts = explode(sequence(lit(0), lit(SALTS - 1)))
    return (
        rows.withColumn("_salt", pmod(F.hash(spread_by), SALTS))
        .join(per_key.withColumn("_salt", salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_device(
    rows: DataFrame, per_device: DataFrame, how: str, *, spread_by: str
) -> DataFrame:
    """Run :func:`lookup` with ``device_id`` as the join key."""
    return lookup(rows, per_device, ["device_id"], how, spread_by=spread_by)
