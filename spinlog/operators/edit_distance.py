"""Find texts within a small edit distance of each other by joining on their unedited segments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    md5,
    sequence,
    size,
    substr,
    unhex,
    xxhash64,
)

from spinlog.operators.costly import repartition_by_keys
from spinlog.operators.joins import tiled_join

INTACT_SEGMENTS = 3

# The length difference between two texts, and the (index, shift) of each intact segment.
Alignment = tuple[int, tuple[tuple[int, int], ...]]


def edit_distance_join(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    on: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs that match on the ``on`` keys and whose texts are within ``max_distance`` edits.

    The right text is split into ``max_distance + 3`` near-equal segments. At least three are unaffected by the edits
    and appear in the left text at nearly the same positions. Only texts that share such a triple, which covers most
    of their length, become candidates, so even a huge ``on`` group avoids an all-pairs comparison. There are no false
    negatives. Adds a ``distance`` column.
    """
    alignments = _enumerate_alignments(max_distance)
    unshifted = [
        (length_delta, intact)
        for length_delta, intact in alignments
        if not length_delta and not any(shift for _, shift in intact)
    ]
    probes = _with_signatures(left, left_column, alignments, max_distance)
    index = _with_signatures(right, right_column, unshifted, max_distance)
    candidates = tiled_join(probes, index, ["_signature", *on]).drop("_signature")
    with_distance = candidates.distinct().withColumn(
        "distance", levenshtein(left_column, right_column, max_distance)
    )
    return with_distance.filter(col("distance") >= 0)


def single_edit_edges(texts: DataFrame, text_column: str) -> DataFrame:
    """Return edges (``a``, ``b``) whose connected components are the distinct texts linked by chains of single edits.

    Each text is expanded into variants with a wildcard replacing each character or inserted at each position. Texts
    that share a variant are all one edit apart, and their number is bounded by the alphabet size. Each is linked only
    to the smallest, which gives the same components as linking all pairs. Texts must not contain the NUL character.
    """
    positions = repartition_by_keys(texts, text_column).select(
        col(text_column).alias("a"),
        explode(sequence(lit(0), length(text_column))).alias("before"),
    )
    edits = positions.withColumn("hidden", explode(array(lit(0), lit(1))))
    suffix_start = col("before") + col("hidden") + 1
    variant = concat(F.left("a", "before"), lit("\0"), substr("a", suffix_start))
    variants = edits.filter(suffix_start <= length("a") + 1).select(
        "a", unhex(md5(variant)).alias("form")
    )
    buckets = (
        variants.repartition("form")
        .groupBy("form")
        .agg(collect_list("a").alias("texts"))
    )
    return buckets.filter(size("texts") > 1).select(
        explode("texts").alias("a"), array_min("texts").alias("b")
    )


def _enumerate_alignments(max_distance: int) -> list[Alignment]:
    """Return all alignments of the intact segments. If a segment has several edits, its neighbours count as edited."""
    segments = range(max_distance + INTACT_SEGMENTS)
    alignments = set()
    for edited in combinations(segments, max_distance):
        intact = [segment for segment in segments if segment not in edited]
        for length_deltas in product((-1, 0, 1), repeat=max_distance):
            shifts = [
                sum(
                    delta
                    for edited_segment, delta in zip(edited, length_deltas)
                    if edited_segment < segment
                )
                for segment in intact
            ]
            alignments.add((sum(length_deltas), tuple(zip(intact, shifts))))
    return sorted(alignments)


def _with_signatures(
    rows: DataFrame,
    text_column: str,
    alignments: Sequence[Alignment],
    max_distance: int,
) -> DataFrame:
    """Emit one row per alignment, with a ``_signature`` hash of the length and segments a matching text would have."""
    num_segments = max_distance + INTACT_SEGMENTS
    alignments_sql = ", ".join(
        f"struct({length_delta}, {', '.join(f'struct{pair}' for pair in intact)})"
        for length_delta, intact in alignments
    )
    segment_columns = [f"_kept{i}" for i in range(INTACT_SEGMENTS)]
    aligned = repartition_by_keys(rows, *rows.columns).select(
        "*",
        length(text_column).alias("_length"),
        inline(expr(f"array({alignments_sql})")).alias("_growth", *segment_columns),
    )
    target_length = col("_length") - col("_growth")
    hash_inputs = [target_length]
    for segment_column in segment_columns:
        segment, shift = col(f"{segment_column}.col1"), col(f"{segment_column}.col2")
        start, end = (
            (target_length * bound / num_segments).cast("int")
            for bound in (segment, segment + 1)
        )
        hash_inputs += [segment, substr(text_column, start + shift + 1, end - start)]
    return aligned.filter(target_length >= 0).select(
        *rows.columns, xxhash64(*hash_inputs).alias("_signature")
    )
