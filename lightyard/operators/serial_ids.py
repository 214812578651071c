"""Generate consecutive ids without a shuffle or a single-partition sort.

Each partition is assigned an id range sized to its row count. The DataFrame must be cached between
counting and id assignment to keep its partitioning stable; a lost partition is recomputed with the
same rows. After an ``orderBy``, ids follow the sort order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count_if,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def count_per_partition(df: DataFrame, condition: Column) -> tuple[list[int], int]:
    """Return per-partition counts of rows matching ``condition``, and the non-matching total."""
    counts = (
        df.groupBy(spark_partition_id().alias("partition"))
        .agg(count_if(condition).alias("met"), count_if(~condition).alias("unmet"))
        .collect()
    )
    matched = {row.partition: row.met for row in counts}
    sizes = [
        matched.get(partition, 0) for partition in range(max(matched, default=0) + 1)
    ]
    return sizes, sum(row.unmet for row in counts)


def serial_id(partition_sizes: Sequence[int], first_id: int) -> Column:
    """Return a column of consecutive ids starting at ``first_id``, given each partition's size."""
    start_ids = list(accumulate(partition_sizes, initial=first_id))
    start_id = from_json(lit(json.dumps(start_ids)), "array<bigint>")[
        spark_partition_id()
    ]
    return start_id + monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
