"""Exact top-N item co-occurrence that scales to arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from spinlog.operators.bags import count_copies
from spinlog.operators.costly import repartition_by_keys
from spinlog.operators.joins import lookup, tiled_join, with_group_aggregates
from spinlog.operators.ranking import top_n_per_group
from spinlog.operators.sets import set_fingerprint, with_intersection_size
from spinlog.session import materialize

MAX_SMALL_GROUP_SIZE = 256
MAX_ENUMERATED_GROUPS = 14


def top_cooccurring_items(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the top ``limit`` co-occurring items for each ``item``, requiring at least ``min_shared`` shared groups.

    ``memberships`` must hold materialized, distinct (``group``, ``item``) pairs. The result has the columns ``item``,
    ``other``, ``shared`` and ``rank``, ranked by shared group count descending and then by ``other``.

    Pairs are only enumerated for groups of up to ``max_small_group_size`` items, which bounds the work per input row.
    Items that belong to the same set of large groups have the same signature (the ``kind`` column) and are
    interchangeable within those groups. Signatures are therefore compared instead of items, and only the first few
    items of each signature can reach the top N through large groups alone.

    Where it is cheaper, the subsets of a signature's large groups are enumerated instead of comparing signatures
    pairwise. An item's best match is among the first few items that belong to all the groups the two share, so only
    those are kept for each subset. This takes time linear in the group sizes. Only signatures with very many large
    groups need pairwise comparison.
    """
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_shared)
    )
    eligible = lookup(memberships, frequent_items, ["item"], "left_semi")
    with_group_size = materialize(
        with_group_aggregates(eligible, ["group"], count("*").alias("size"))
    )
    pairs = _count_small_group_pairs(
        with_group_size.filter(col("size") <= max_small_group_size)
    )
    large_group_memberships = with_group_size.filter(col("size") > max_small_group_size)
    if not large_group_memberships.isEmpty():
        pairs = _add_large_group_pairs(
            pairs, large_group_memberships, limit, min_shared
        )
    return top_n_per_group(
        pairs.filter(col("shared") >= min_shared),
        ["item"],
        [desc("shared"), "other"],
        limit,
    )


def _count_small_group_pairs(memberships: DataFrame) -> DataFrame:
    groups = (
        repartition_by_keys(memberships, "group")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    indexed_items = groups.select("items", posexplode("items").alias("before", "item"))
    pairs = indexed_items.select(
        "item", explode(F.slice("items", 1, "before")).alias("other")
    )
    counts = pairs.groupBy("item", "other").agg(count("*").alias("shared"))
    return counts.selectExpr(
        "stack(2, item, other, other, item) as (item, other)", "shared"
    )


def _add_large_group_pairs(
    pairs: DataFrame, memberships: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Add pairs that could reach the top N through large groups alone, and include large groups in all pair counts."""
    signatures = materialize(
        memberships.groupBy("item").agg(set_fingerprint("group").alias("kind"))
    )
    top_items = materialize(top_n_per_group(signatures, ["kind"], ["item"], limit + 1))
    representatives = lookup(memberships, top_items.filter(col("rank") == 1), ["item"])
    signature_groups = materialize(
        representatives.select("kind", "group", "size").toDF("set_id", "member", "size")
    )

    enumerated = materialize(_select_signatures_to_enumerate(signature_groups, limit))
    signature_pairs = _find_overlapping_signatures(
        signature_groups, enumerated, min_shared
    )
    pairwise_candidates = lookup(
        signature_pairs,
        top_items.select("kind", "item").toDF("other_kind", "other"),
        ["other_kind"],
    )
    signature_candidates = _candidates_by_subset(
        enumerated, top_items, limit, min_shared
    ).unionByName(pairwise_candidates.drop("other_kind"))
    top_candidates = top_n_per_group(
        signature_candidates, ["kind"], [desc("long_shared"), "other"], limit + 1
    ).select("kind", "other")
    large_group_pairs = lookup(signatures, top_candidates, ["kind"]).filter(
        col("item") != col("other")
    )
    all_pairs = pairs.union(large_group_pairs.select("item", "other", lit(0)))
    candidates = all_pairs.groupBy("item", "other").agg(
        F.max("shared").alias("short_shared")
    )

    with_item_signature = lookup(candidates, signatures, ["item"], "left")
    with_both_signatures = materialize(
        lookup(
            with_item_signature,
            signatures.toDF("other", "other_kind"),
            ["other"],
            "left",
        )
    )
    shared_count = col("short_shared") + col("long_shared")
    return _with_large_group_overlap(with_both_signatures, signature_groups).select(
        "item", "other", shared_count.alias("shared")
    )


def _select_signatures_to_enumerate(
    signature_groups: DataFrame, limit: int
) -> DataFrame:
    """Return the signatures, with their ``groups``, for which subset enumeration is cheaper than pairwise comparison."""
    with_signature_counts = with_group_aggregates(
        signature_groups, ["member"], count("*").alias("kinds")
    )
    costs = with_signature_counts.groupBy("set_id").agg(
        count("*").alias("groups"), F.sum("kinds").alias("pairs")
    )
    enumerable = costs.filter(
        (col("groups") <= MAX_ENUMERATED_GROUPS)
        & (F.pow(2, "groups") * limit <= col("pairs"))
    )
    by_signature = lookup(
        signature_groups, enumerable, ["set_id"], "left_semi"
    ).groupBy(col("set_id").alias("kind"))
    return by_signature.agg(sort_array(collect_list("member")).alias("groups"))


def _candidates_by_subset(
    enumerated: DataFrame, top_items: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Return the first items of each subset of a signature's groups. ``long_shared`` is exact for the top candidates."""
    bitmasks = explode(sequence(lit(1), expr("shiftleft(1, size(groups))") - 1))
    with_bitmasks = (
        repartition_by_keys(enumerated, "kind")
        .withColumn("choice", bitmasks)
        .filter(bit_count("choice") >= min_shared)
    )
    subset = F.filter("groups", lambda _, index: getbit("choice", index) == 1)
    subsets = materialize(with_bitmasks.select("kind", subset.alias("subset")))
    subset_items = lookup(
        subsets, top_items.select("kind", col("item").alias("other")), ["kind"]
    )
    top_subset_items = top_n_per_group(
        subset_items.select("subset", "other"), ["subset"], ["other"], limit + 1
    )
    candidates = lookup(subsets, top_subset_items, ["subset"])
    return candidates.groupBy("kind", "other").agg(
        F.max(size("subset")).alias("long_shared")
    )


def _find_overlapping_signatures(
    signature_groups: DataFrame, enumerated: DataFrame, min_shared: int
) -> DataFrame:
    """Return signature pairs that share at least ``min_shared`` large groups, unless both are in ``enumerated``.

    Uses prefix filtering: qualifying pairs still join if each signature skips its ``min_shared - 1`` largest groups,
    which would generate the most pairs. The skipped groups are checked afterwards, for the candidate pairs only.
    """
    largest_groups = top_n_per_group(
        signature_groups, ["set_id"], [desc("size"), "member"], min_shared - 1
    )
    skipped_groups = largest_groups.groupBy("set_id").agg(
        sort_array(collect_list("member")).alias("skipped")
    )
    prefixes = lookup(
        signature_groups.join(largest_groups, ["set_id", "member"], "left_anti"),
        skipped_groups,
        ["set_id"],
        "left",
    )
    prefixes = prefixes.select("member", col("set_id").alias("kind"), "skipped")
    prefixes = materialize(
        lookup(
            prefixes,
            enumerated.select("kind", lit(True).alias("is_listed")),
            ["kind"],
            "left",
        )
    )
    other_prefixes = prefixes.withColumnsRenamed(
        {"kind": "other_kind", "skipped": "other_skipped"}
    )
    matches = tiled_join(
        prefixes.filter(isnull("is_listed")).drop("is_listed"),
        other_prefixes,
        ["member"],
    )
    canonical_matches = matches.filter(
        col("is_listed") | (col("kind") <= col("other_kind"))
    )
    counts = count_copies(canonical_matches.drop("member", "is_listed"), "met_in")

    signature_to_check = when(
        array_contains("skipped", col("member")), col("other_kind")
    ).otherwise(col("kind"))
    probes = counts.withColumn(
        "member", explode_outer(array_union("skipped", "other_skipped"))
    )
    probe_results = lookup(
        probes.withColumn("set_id", signature_to_check),
        signature_groups,
        ["set_id", "member"],
        "left",
    )
    shared_count = (col("met_in") + count("size")).alias("long_shared")
    totals = (
        probe_results.groupBy("kind", "other_kind", "met_in")
        .agg(shared_count)
        .filter(col("long_shared") >= min_shared)
    )
    symmetric_pairs_expr = (
        "stack(2, kind, other_kind, other_kind, kind) as (kind, other_kind)"
    )
    return totals.selectExpr(symmetric_pairs_expr, "long_shared").distinct()


def _with_large_group_overlap(
    rows: DataFrame, signature_groups: DataFrame
) -> DataFrame:
    """Add the number of large groups shared by ``kind`` and ``other_kind``, computed once per signature pair."""
    has_both_signatures = col("kind").isNotNull() & col("other_kind").isNotNull()
    keyed = rows.withColumns(
        {
            "small": when(has_both_signatures, least("kind", "other_kind")),
            "large": greatest("kind", "other_kind"),
        }
    )
    overlaps = with_intersection_size(
        keyed.filter(has_both_signatures).select("small", "large").distinct(),
        signature_groups,
    )
    joined = lookup(
        keyed,
        overlaps.withColumnRenamed("shared", "long_shared"),
        ["small", "large"],
        "left",
    )
    return joined.select(
        *rows.columns, coalesce("long_shared", lit(0)).alias("long_shared")
    )
