"""Assign documents to shards with weighted rendezvous hashing over a tree of regions, racks and shards."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, length, lit, xxhash64

from spinlog.functions.columns import unique_column_name
from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import mix64
from spinlog.llm.tasks import prepare_workers
from spinlog.operators.ranking import with_row_number
from spinlog.session import new_scratch_path

NUM_SHARDS = 8


@dataclass(frozen=True)
class ShardLeaf:
    """A leaf of the shard tree. If ``shard`` is None, the leaf is unassigned: it is reserved but receives no rows."""

    name: str
    shard: int | None
    weight: float = 1.0

    def leaves(self) -> Iterator[ShardLeaf]:
        yield self


@dataclass(frozen=True)
class ShardBranch:
    """An internal node of the shard tree: the root, a region or a rack.

    Placement depends on node names, which must be unique among siblings, and not on the order of the children.
    """

    name: str
    children: tuple[ShardBranch | ShardLeaf, ...]

    def __post_init__(self) -> None:
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"the children of {self.name!r} need different names")
        if any(not 0 < child.weight < math.inf for child in self.children):
            raise ValueError(f"the children of {self.name!r} need positive weights")

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)

    def leaves(self) -> Iterator[ShardLeaf]:
        return (leaf for child in self.children for leaf in child.leaves())


def build_balanced_tree(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> ShardBranch:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    Spare leaves in the last region are unassigned. For any shard count, adding one shard moves rows only into the new
    shard.
    """

    def build_rack(rack_id: int) -> ShardBranch:
        ids = range(rack_id * shards_per_rack, (rack_id + 1) * shards_per_rack)
        return ShardBranch(
            f"rack-{rack_id}",
            tuple(ShardLeaf(f"shard-{n}", n if n < num_shards else None) for n in ids),
        )

    def build_region(region_id: int) -> ShardBranch:
        rack_ids = range(
            region_id * racks_per_region, (region_id + 1) * racks_per_region
        )
        return ShardBranch(f"region-{region_id}", tuple(map(build_rack, rack_ids)))

    return ShardBranch(
        "root",
        tuple(
            map(
                build_region,
                range(math.ceil(num_shards / (racks_per_region * shards_per_rack))),
            )
        ),
    )


def place(keys: np.ndarray, tree: ShardBranch) -> np.ndarray:
    """Return the shard number for each 64-bit key hash.

    At every level, each child gets an exponentially distributed score, derived from the key's hash with the child's
    weight as the rate, and the lowest score is selected. Scores are independent of siblings, so changing a weight moves
    rows only into or out of the subtrees that contain that node. If a key reaches an unassigned leaf, a new sample is
    added to that region's score and selection is retried. This keeps each shard's share of rows proportional to its
    weight, and assigning the leaf later moves rows only into the new shard.
    """
    shards = np.zeros(len(keys), np.int32)
    pending = np.arange(len(keys))
    scores = np.stack(
        [_weighted_rendezvous_score(keys, region) for region in tree.children]
    )
    retries = np.zeros(scores.shape, np.uint64)
    while len(pending):
        selected_regions = scores[:, pending].argmin(axis=0)
        for region_idx in np.unique(selected_regions):
            region, rows = (
                tree.children[region_idx],
                pending[selected_regions == region_idx],
            )
            shards[rows] = _route_to_shard(
                keys[rows] + mix64(retries[region_idx, rows]), region
            )
            rows = rows[shards[rows] < 0]
            retries[region_idx, rows] += 1
            scores[region_idx, rows] += _weighted_rendezvous_score(
                keys[rows] + mix64(retries[region_idx, rows]), region
            )
        pending = pending[shards[pending] < 0]
    return shards


def with_shard(
    docs: DataFrame, tree: ShardBranch, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a shard column determined only by ``key`` and the tree, without a shuffle. Null is a valid key."""
    shard_ids = [leaf.shard for leaf in tree.leaves() if leaf.shard is not None]
    if not shard_ids or min(shard_ids) < 0 or len(set(shard_ids)) < len(shard_ids):
        raise ValueError(
            "a tree needs at least one shard, and different numbers from 0 up for its shards"
        )
    prepare_workers(docs.sparkSession)

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(place(hashes.to_numpy().view(np.uint64), tree))

    return docs.withColumn(
        name, arrow_udf(assign_shards, "int")(xxhash64(col(key).cast("string")))
    )


def write_shards(
    docs: DataFrame, tree: ShardBranch, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write all rows to a new Parquet directory at ``path``, partitioned by ``shard``, and return the written data.

    ``slot`` is a contiguous, zero-based row number within each shard, ordered by a deterministic hash of the key,
    ``doc_id`` and text, so reading by slot gives a reproducible pseudorandom order. Duplicate rows and keys go to the
    same shard and each get their own slot; null texts stay null. Each shard is numbered and written by multiple tasks,
    even with large shards, skewed keys or many duplicates.
    """
    row_hash_col = unique_column_name(docs, "identity")
    hash_cols = [
        name for name in dict.fromkeys([key, "doc_id", "text"]) if name in docs.columns
    ]
    sharded_df = with_shard(docs.drop("slot"), tree, key).withColumn(
        row_hash_col, xxhash64(*hash_cols)
    )
    numbered_df = (
        with_row_number(sharded_df, "slot", row_hash_col, ["shard"])
        .withColumn("slot", col("slot") - 1)
        .drop(row_hash_col)
    )
    numbered_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(numbered_df.schema).parquet(path)


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards and return each one's placement, plus its shard after scaling to nine."""
    stored_df = write_shards(
        read_documents(spark, data_dir),
        build_balanced_tree(NUM_SHARDS),
        new_scratch_path(spark, "shards"),
    )
    content = coalesce("text", lit("")).cast("binary")
    return with_shard(
        stored_df.select(
            "doc_id",
            (length(content).cast("long") + 1).alias("size"),
            crc32(content).alias("text_crc32"),
            lit("key").alias("law"),
            "shard",
            "slot",
        ),
        build_balanced_tree(NUM_SHARDS + 1),
        name="grown_shard",
    )


def _hash_for_node(keys: np.ndarray, node: ShardBranch | ShardLeaf) -> np.ndarray:
    return mix64(keys ^ np.uint64(xxhash.xxh3_64_intdigest(node.name.encode())))


def _weighted_rendezvous_score(
    keys: np.ndarray, node: ShardBranch | ShardLeaf
) -> np.ndarray:
    return -np.log(((_hash_for_node(keys, node) >> 12) + 0.5) / 2**52) / node.weight


def _route_to_shard(keys: np.ndarray, node: ShardBranch | ShardLeaf) -> np.ndarray:
    """Return the shard under ``node`` that each key maps to, or -1 for an unassigned leaf."""
    if isinstance(node, ShardLeaf):
        return np.full(len(keys), -1 if node.shard is None else node.shard, np.int32)
    keys, shards = _hash_for_node(keys, node), np.zeros(len(keys), np.int32)
    selected = np.argmin(
        [_weighted_rendezvous_score(keys, child) for child in node.children], axis=0
    )
    for child_idx in np.unique(selected):
        shards[selected == child_idx] = _route_to_shard(
            keys[selected == child_idx], node.children[child_idx]
        )
    return shards
