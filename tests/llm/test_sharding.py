import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from spinlog.llm.corpus import read_documents
from spinlog.llm.sharding import (
    ShardBranch,
    ShardLeaf,
    build_balanced_tree,
    hash_tree_shards,
    place,
    with_shard,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_input_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset

KEYS = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)


def build_shard_tree(weights: list[list[list[float]]]) -> ShardBranch:
    """Build a region/rack/shard tree. The digits of each shard ID are its region, rack and shard indices."""

    def build_rack(region_idx: int, rack_idx: int) -> ShardBranch:
        shards = enumerate(
            weights[region_idx][rack_idx], start=100 * region_idx + 10 * rack_idx
        )
        return ShardBranch(
            f"rack{rack_idx}",
            tuple(ShardLeaf(f"s{n % 10}", n, weight) for n, weight in shards),
        )

    regions = [
        ShardBranch(f"region{n}", tuple(build_rack(n, k) for k in range(len(racks))))
        for n, racks in enumerate(weights)
    ]
    return ShardBranch("root", tuple(regions))


def slots_are_contiguous(rows) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_follows_weights_regardless_of_child_order():
    tree = build_shard_tree([[[1, 2], [3]], [[0.5, 0.5, 1], [2]]])
    shards = place(KEYS, tree)
    for leaf in tree.leaves():
        assert np.mean(shards == leaf.shard) == pytest.approx(
            leaf.weight / tree.weight, abs=0.01
        )
    assert (place(KEYS, replace(tree, children=tree.children[::-1])) == shards).all()


@pytest.mark.parametrize("count", range(1, 14))
def test_adding_shard_rebalances_keys_only_to_new_shard(count):
    before = place(KEYS, build_balanced_tree(count))
    after = place(KEYS, build_balanced_tree(count + 1))
    assert set(after[before != after]) == {count}
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        [1 / (count + 1)] * (count + 1), abs=0.01
    )


def test_increasing_shard_weight_moves_keys_only_into_ancestor_subtrees():
    before = place(KEYS, build_shard_tree([[[1, 1], [1, 1]]] * 3))
    after = place(
        KEYS, build_shard_tree([[[3, 1], [1, 1]], [[1, 1], [1, 1]], [[1, 1], [1, 1]]])
    )
    moved = before != after
    assert set(after[moved] // 100) == {0}
    assert set(after[moved & (before // 100 == 0)] // 10) == {0}
    assert set(after[moved & (before // 10 == 0)]) == {0}


def test_write_shards_preserves_edge_case_rows_and_assigns_contiguous_slots(
    cluster_like, tmp_path
):
    rows = EDGE_CASE_ROWS + [(7, f"a hot key, row {i}") for i in range(300)]
    docs_df = with_conflicting_columns(
        create_docs_df(cluster_like, rows), "Shard", "slot"
    )
    sharded_df = write_shards(docs_df, build_balanced_tree(5), str(tmp_path / "all"))
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(rows)
    assert slots_are_contiguous(sharded_df.collect()) and preserves_input_columns(
        sharded_df
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {id_ for id_, _ in rows}
    )
    assert (
        write_shards(
            create_docs_df(cluster_like, []),
            build_balanced_tree(5),
            str(tmp_path / "none"),
        ).collect()
        == []
    )


def test_rejects_invalid_trees(spark):
    with pytest.raises(ValueError):
        with_shard(create_docs_df(spark, []), build_balanced_tree(0))
    with pytest.raises(ValueError):
        ShardBranch("rack", (ShardLeaf("twin", 0), ShardLeaf("twin", 1)))
    with pytest.raises(ValueError):
        ShardBranch("rack", (ShardLeaf("weightless", 0, 0),))


def test_query_returns_every_document(spark, folders):
    rows = hash_tree_shards(spark, folders["small"]).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, folders["small"]).collect()
    }
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (id_, len(text) + 1, zlib.crc32(text)) for id_, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(8)) and slots_are_contiguous(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
