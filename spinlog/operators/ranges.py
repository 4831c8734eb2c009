"""Range-partitioned aggregation that co-locates similar rows, for wide rows that gain little from map-side combining."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from spinlog.operators.heavy_values import find_heavy_hitters

# A key is hot if it reaches both this fraction of all rows and this row count.
HOT_KEY_FRACTION = 0.01
HOT_KEY_ROWS = 1_000
# Keys with the same first column value stay in one partition, unless together they reach this fraction of all rows.
SKEWED_PREFIX_FRACTION = 0.002


class SkewProfile(NamedTuple):
    """Hashes of the keys (``hot``) and first key column values (``crowded``) that are too frequent for one task."""

    hot: list[int]
    crowded: list[int]


def measure_skew(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[SkewProfile]:
    """Return a skew profile of ``rows`` for each list of key columns, using a single scan."""
    if not key_sets:
        return []
    hash_columns = {"all": lit(0).cast("bigint")}
    for i, keys in enumerate(key_sets):
        hash_columns |= {f"key_{i}": xxhash64(*keys), f"first_{i}": xxhash64(keys[0])}
    heavy_hitters = find_heavy_hitters(
        rows.withColumns(hash_columns),
        list(hash_columns),
        SKEWED_PREFIX_FRACTION,
        error=SKEWED_PREFIX_FRACTION / 2,
    ).collect()
    total_rows = sum(row.estimated_rows for row in heavy_hitters if row.field == "all")

    def get_frequent_hashes(field: str, min_rows: float = 0) -> list[int]:
        return [
            row.value
            for row in heavy_hitters
            if row.field == field and row.estimated_rows >= max(min_rows, HOT_KEY_ROWS)
        ]

    return [
        SkewProfile(
            get_frequent_hashes(f"key_{i}", HOT_KEY_FRACTION * total_rows),
            get_frequent_hashes(f"first_{i}"),
        )
        for i in range(len(key_sets))
    ]


def combine_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    hot: list[int] | None = None,
    range_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``combine`` to ``rows`` with a single shuffle that range-partitions them by ``keys``.

    A regular aggregation hash-partitions its groups. Range partitioning keeps rows with similar keys adjacent, so their
    common text compresses well in this shuffle and in downstream shuffles and files. This costs two extra scans of
    ``rows``. One detects hot keys, unless their hashes are passed as ``hot``. The other samples the partition bounds,
    unless ``range_columns`` already bucket the rows into small ranges, which are then hash-partitioned intact.

    ``combine`` must group by at least the keys and range columns, preserve the columns and accept its own output. It is
    also used to pre-aggregate hot keys before the shuffle, since all rows of a key end up in one task.
    """
    key_hash = xxhash64(*keys)
    if hot is None:
        heavy_hitters = find_heavy_hitters(
            rows.select(key_hash.alias("digest")),
            ["digest"],
            HOT_KEY_FRACTION,
            error=HOT_KEY_FRACTION / 2,
        )
        hot = [
            row.value
            for row in heavy_hitters.collect()
            if row.estimated_rows >= HOT_KEY_ROWS
        ]
    if hot:
        is_hot = key_hash.isin(hot)
        rows = rows.filter(~is_hot).unionByName(combine(rows.filter(is_hot)))
    return combine(
        rows.repartition(*range_columns)
        if range_columns
        else rows.repartitionByRange(*keys)
    )
