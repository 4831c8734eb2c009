"""Find heavy hitters (the most frequent values in a table) in a single pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

MERGE_GROUPS = 256

# The error of a frequent-items sketch with c counters over n rows is at most this factor times n / c.
_SKETCH_ERROR = 3.5


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return ``field``, ``value`` and ``estimated_rows`` for non-null values found in at least ``share`` of all rows.

    All ``columns`` must have the same type. The estimation error is less than ``error`` times the row count, and no
    value with a frequency below ``share - error`` is reported, so each field has at most ``1 / (share - error)``
    results. Only sketches are shuffled, and they are merged in two stages so that no single task receives a sketch
    from every other task.
    """
    num_counters = math.ceil(2 * _SKETCH_ERROR / error)
    max_results = math.ceil(1 / (share - error)) + 1
    unpivoted = rows.unpivot([], list(columns), "field", "value")
    partial_sketches = unpivoted.groupBy(
        "field", pmod(spark_partition_id(), lit(MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged = partial_sketches.groupBy("field").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_results})"
        ).alias("leaders"),
        F.sum("rows").alias("rows"),
    )
    top_values = merged.select(
        "field", "rows", inline("leaders").alias("value", "estimated_rows")
    )
    is_heavy_hitter = col("estimated_rows") >= (share - error / 2) * col("rows")
    return top_values.filter(col("value").isNotNull() & is_heavy_hitter).drop("rows")
