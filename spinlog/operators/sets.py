"""Operations on sets stored as one row per ``set_id`` and ``member``, so no set has to fit in a single row or task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spinlog.operators.joins import lookup, tiled_join, with_group_aggregates
from spinlog.operators.ranking import with_row_number
from spinlog.session import materialize


def set_fingerprint(member_col: str) -> Column:
    """Return an order-independent aggregate that fingerprints distinct members by ``size`` and a 128-bit hash."""
    hash_parts = [
        bit_xor(xxhash64(lit(part), member_col)).alias(part) for part in ("high", "low")
    ]
    return struct(count("*").alias("size"), *hash_parts)


def with_intersection_size(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size ``shared`` to distinct (``small``, ``large``) set pairs and drop disjoint pairs.

    Only the small set of each pair is expanded into its members, so a very large set adds no per-pair cost.
    """
    small_members = lookup(
        pairs, members.select(col("set_id").alias("small"), "member"), ["small"]
    )
    shared_members = lookup(
        small_members,
        members.select(col("set_id").alias("large"), "member"),
        ["large", "member"],
        "left_semi",
    )
    return shared_members.groupBy(*pairs.columns).agg(count("*").alias("shared"))


def sum_weights_over_union(
    members: DataFrame, member_elements: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """For each set, sum ``weight_cols`` over the distinct elements that its members contain.

    ``member_elements`` has one row per ``member`` and non-null ``element``, and an element must always have the same
    weights. Each set reuses the pre-aggregated sums of its largest member. Only the other members are expanded, and
    only once per group of identical sets. This avoids a row explosion when a large member belongs to many sets.
    """
    weight_sums = [F.sum(weight).alias(weight) for weight in weight_cols]
    member_totals = lookup(
        members,
        member_elements.groupBy("member").agg(count("*").alias("size"), *weight_sums),
        ["member"],
    )
    sets = materialize(
        member_totals.groupBy("set_id").agg(
            set_fingerprint("member").alias("kind"),
            F.max(struct("size", "member", *weight_cols)).alias("main"),
        )
    )
    by_fingerprint = sets.filter(col("kind.size") > 1).groupBy(
        "kind", col("main.member").alias("main_member")
    )
    representative_members = lookup(
        members, by_fingerprint.agg(F.min("set_id").alias("set_id")), ["set_id"]
    )
    other_elements = lookup(
        member_elements,
        representative_members.filter(col("member") != col("main_member")),
        ["member"],
    )
    main_elements = member_elements.select(
        col("member").alias("main_member"), "element"
    )
    extra_elements = lookup(
        other_elements, main_elements, ["main_member", "element"], "left_anti"
    )
    extra_sums = (
        extra_elements.select("kind", "element", *weight_cols)
        .distinct()
        .groupBy("kind")
        .agg(*weight_sums)
    )
    totals = [
        (col(f"main.{weight}") + coalesce(weight, lit(0))).alias(weight)
        for weight in weight_cols
    ]
    return lookup(sets, extra_sums, ["kind"], "left").select("set_id", *totals)


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return every pair of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must be materialized and distinct. The output has ``set_a`` < ``set_b``, ``size_a``, ``size_b`` and
    ``shared``. Identical sets are deduplicated before the search and expanded again at the end. The rest are joined
    only on their rarest members (prefix filtering, as in Xiao et al., "Efficient similarity joins for near duplicate
    detection"), so a member that appears in most sets generates no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    fingerprints = members.groupBy("set_id").agg(
        set_fingerprint("member").alias("kind")
    )
    duplicate_groups = materialize(
        with_group_aggregates(
            fingerprints,
            ["kind"],
            F.min("set_id").alias("head"),
            count("*").alias("twins"),
        )
    )
    representatives = duplicate_groups.filter(col("set_id") == col("head"))

    overlaps = with_intersection_size(
        _generate_candidate_pairs(
            members, representatives.select("set_id", "kind.size"), ratio
        ),
        members,
    )
    columns = ["small", "large", "small_size", "large_size", "shared"]
    similar_pairs = overlaps.filter(
        _meets_jaccard_threshold(col("shared"), ratio)
    ).select(*columns)
    identical_pairs = representatives.filter(col("twins") > 1).select(
        "head", "head", *["kind.size"] * 3
    )
    return _expand_duplicate_sets(
        materialize(similar_pairs.union(identical_pairs)), duplicate_groups
    )


def find_half_contained_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs of sets from opposite sides that share at least ``min_shared`` members and half of the smaller set.

    ``members`` must be materialized and distinct, and include each set's boolean ``side``. The output has ``small``,
    ``large``, ``small_size``, ``large_size`` and ``shared``, with no limit on the size difference. Any subset with
    more than half of the smaller set must contain a shared member, so only the prefix of members that are rarest on
    the other side is joined.
    """
    size, side = col("size"), col("side")
    sized_members = with_group_aggregates(members, ["set_id"], count("*").alias("size"))
    opposite_frequencies = members.groupBy("member", (~side).alias("side")).agg(
        count("*").alias("holders")
    )
    matchable_members = materialize(
        lookup(sized_members, opposite_frequencies, ["member", "side"])
    )

    # Members absent from the other side are the rarest, so they count toward the prefix length without being joined.
    with_counts = with_group_aggregates(
        matchable_members, ["set_id"], count("*").alias("shareable")
    )
    ranked = with_row_number(
        with_counts, "place", identity="member", groups=["set_id"], order=["holders"]
    )
    max_overlap = col("shareable") - col("place") + 1
    prefixes = materialize(
        ranked.filter((max_overlap >= min_shared) & (2 * max_overlap >= size))
    )
    prefix_matches = tiled_join(
        prefixes.select("member", ~side, "set_id", size).toDF(
            "member", "side", "small", "small_size"
        ),
        matchable_members.select("member", side, "set_id", size).toDF(
            "member", "side", "large", "large_size"
        ),
        ["member", "side"],
    )
    small_size = col("small_size")
    large_size = col("large_size")
    shared = col("shared")
    ordered_matches = prefix_matches.filter(
        (small_size < large_size)
        | ((small_size == large_size) & (col("small") < col("large")))
    )
    pairs = ordered_matches.select(
        "small", "large", "small_size", "large_size"
    ).distinct()
    return with_intersection_size(pairs, matchable_members).filter(
        (shared >= min_shared) & (2 * shared >= small_size)
    )


def _expand_duplicate_sets(pairs: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives into ordered pairs of all the sets in their duplicate groups."""
    small_expanded = lookup(
        duplicate_groups.select(col("head").alias("small"), col("set_id").alias("one")),
        pairs,
        ["small"],
    )
    expanded = tiled_join(
        small_expanded,
        duplicate_groups.select(col("head").alias("large"), col("set_id").alias("two")),
        ["large"],
    )
    set_structs = [
        struct(col(id_col).alias("id"), col(size_col).alias("size"))
        for id_col, size_col in (("one", "small_size"), ("two", "large_size"))
    ]
    first = least(*set_structs)
    second = greatest(*set_structs)
    unique_pairs = expanded.filter(
        (col("small") != col("large")) | (col("one") < col("two"))
    )
    return unique_pairs.select(
        first["id"], second["id"], first["size"], second["size"], "shared"
    ).toDF("set_a", "set_b", "size_a", "size_b", "shared")


def _generate_candidate_pairs(
    members: DataFrame, sizes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return pairs of different sets that share a prefix member and can still reach the Jaccard threshold ``ratio``.

    Members are sorted in one global order, rarest first. The first member that two similar sets share must be followed
    by enough members to complete the required overlap, so only that prefix of each set is joined.
    """
    with_frequencies = with_group_aggregates(
        lookup(members, sizes, ["set_id"]), ["member"], count("*").alias("holders")
    )
    ranked = with_row_number(
        with_frequencies,
        "place",
        identity="member",
        groups=["set_id"],
        order=["holders"],
    )
    with_suffix_length = ranked.withColumn("rest", col("size") - col("place"))

    def is_in_prefix(min_overlap_ratio: Fraction) -> Column:
        return (col("rest") + 1) * min_overlap_ratio.denominator >= col(
            "size"
        ) * min_overlap_ratio.numerator

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("member", "set_id", "size", "rest").toDF(
            "member", side, f"{side}_size", f"{side}_rest"
        )

    prefixes = materialize(
        with_suffix_length.filter(is_in_prefix(ratio) & (col("holders") > 1))
    )
    # The smaller set of a pair must share a larger fraction of its members, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(is_in_prefix(2 * ratio / (1 + ratio)))
    prefix_matches = tiled_join(
        select_join_side(short_prefixes, "small"),
        select_join_side(prefixes, "large"),
        ["member"],
    )
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    size_filtered = prefix_matches.filter(
        is_ordered & (small_size * ratio.denominator >= large_size * ratio.numerator)
    )
    # Positional filter: any other shared members must come after the last prefix match.
    max_overlap = count("*") + least(F.min("small_rest"), F.min("large_rest"))
    overlap_bounds = size_filtered.groupBy(
        "small", "large", "small_size", "large_size"
    ).agg(max_overlap.alias("at_most"))
    return overlap_bounds.filter(_meets_jaccard_threshold(col("at_most"), ratio)).drop(
        "at_most"
    )


def _meets_jaccard_threshold(overlap: Column, ratio: Fraction) -> Column:
    return (
        overlap * ratio.denominator
        >= (col("small_size") + col("large_size") - overlap) * ratio.numerator
    )
