"""Skew-resistant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from spinlog.session import materialize

HOT_KEY_SALT_BUCKETS = 256
TILE_ROWS = 2_000
SAMPLES_PER_TILE = 20
BLOOM_FILTER_WORDS = 2**18


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough; otherwise AQE splits skewed partitions of ``rows`` at run time.
    Skew handling only applies when the join has its own shuffles, so both sides also join on a salt column
    (``_lane``) that no adjacent aggregation is partitioned by.

    Each key normally has a single salt value. Keys matching the ``hot`` condition are salted across many buckets up
    front. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    row_salt = table_salt = xxhash64(*on)
    if hot is not None:
        row_salt = when(
            hot, pmod(F.hash(*rows.columns), lit(HOT_KEY_SALT_BUCKETS))
        ).otherwise(0)
        table_salt = explode(
            sequence(lit(0), when(hot, HOT_KEY_SALT_BUCKETS - 1).otherwise(0))
        )
    return (
        rows.withColumn("_lane", row_salt)
        .join(table.withColumn("_lane", table_salt), [*on, "_lane"], how)
        .drop("_lane")
    )


def possible_matches(
    rows: DataFrame,
    target_keys: DataFrame,
    on: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose key is in ``target_keys``, plus some false positives, without shuffling ``rows``.

    Matching is null-safe, and key types must be the same on both sides. The keys are broadcast as a Bloom filter of
    at most ``words`` 64-bit words. The false positive rate is about 1% with up to four keys per word; with far more
    keys, the filter saturates and every row passes.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(words))
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), _extract_six_bits(key_hash, n)
        )
        for n in range(3)
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, without moving the whole group to one partition as a window would.

    Rows with a null key get null aggregates.
    """
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys, "left")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    Such keys have small inputs but huge outputs, which AQE cannot detect, so a sampling pass identifies them first.
    Their rows are distributed over a grid of tiles with about ``tile_rows`` rows per side, and each tile is joined
    independently. Other keys are joined without splitting, so the estimate affects only performance.

    Neither side is ever broadcast: inputs often come from an explode, whose size Spark estimates from its input.
    """
    key_hash = xxhash64(*on).alias("_key")
    grid_sizes = _compute_grid_sizes(
        left.select(key_hash), right.select(key_hash), tile_rows
    )
    if grid_sizes.isEmpty():
        return left.join(right.hint("merge"), list(on))
    grid_sizes = materialize(grid_sizes)

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        with_grid_size = lookup(
            rows.select("*", key_hash), grid_sizes, ["_key"], "left"
        ).fillna(1, ["_left_tiles", "_right_tiles"])
        return with_grid_size.select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), f"_{side}_tiles").alias(f"_{side}_tile"),
            explode(sequence(lit(0), col(f"_{other_side}_tiles") - 1)).alias(
                f"_{other_side}_tile"
            ),
        )

    tile_columns = ["_left_tile", "_right_tile"]
    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left").hint("merge"), [*on, *tile_columns])
        .drop(*tile_columns)
    )


def _extract_six_bits(value: Column, chunk_index: int) -> Column:
    return shiftright(value, 6 * chunk_index).bitwiseAND(63).cast("int")


def _compute_grid_sizes(
    left_keys: DataFrame, right_keys: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the hash of each skewed key and the estimated number of tiles needed on each side."""
    fraction = min(1.0, SAMPLES_PER_TILE / tile_rows)
    samples = [keys.sample(fraction, seed=0) for keys in (left_keys, right_keys)]
    sampled_keys = (
        samples[0]
        .withColumn("side", lit("left"))
        .union(samples[1].withColumn("side", lit("right")))
    )

    def estimate_tile_count(side: str) -> Column:
        tile_count = ceil(count_if(col("side") == side) / (fraction * tile_rows))
        return greatest(tile_count, lit(1)).alias(f"_{side}_tiles")

    return (
        sampled_keys.groupBy("_key")
        .agg(estimate_tile_count("left"), estimate_tile_count("right"))
        .filter("_left_tiles * _right_tiles > 1")
    )
