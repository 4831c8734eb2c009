"""Cluster near-duplicate documents with an exact, prefix-tree-based Jaccard join on their word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spinlog.llm.chunks import ChunkedRows, ChunkConfig
from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import (
    RollingHash,
    to_binary_array,
    distinct,
    find_sorted,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from spinlog.llm.kernels.set_trie import OrderedSets
from spinlog.llm.kernels.words import WordSpans
from spinlog.llm.tally import KeyValueEntries
from spinlog.llm.tasks import ColumnBatch, map_groups, shuffles_released
from spinlog.operators.components import with_component
from spinlog.operators.joins import lookup, with_group_aggregates
from spinlog.session import materialize, materialize_job

_STEPS_PER_DOUBLING = 4
_DOCUMENT_SCHEMA = "chunk long, row int, doc_id long, n_shingles long, digest binary, tokens binary, prefix array<long>"
_LINK_SCHEMA = "leader long, set long, root long, links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that links documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle is a hash of ``shingle_words`` consecutive
    words. A shorter text yields one shingle. Null texts and texts without words have no shingles and never link.
    Duplicate rows link to each other, and rows with duplicate or null ids are each compared by their own text.

    1. Order shingles by ascending corpus frequency. Documents with too many unique shingles cannot link and are pruned,
       which eliminates most of a corpus. Identical sets are deduplicated.
    2. Apply prefix filtering: similar sets must share a prefix token. The leader of a token is the lowest id among the
       sets with that token in their prefix. Each set is sent once to each of its leaders, however many tokens they share.
    3. Join the sets in each leader's group using a trie. Tasks return a spanning forest rather than all matching pairs.

    To handle skew, large groups are hash-partitioned into tiles of ``tile_sets`` sets or ``tile_tokens`` tokens. The
    set with the most links within its tile becomes the pivot and is replicated to every tile. Sets connected to the
    pivot need not be compared with each other, so a large cluster of near-duplicates takes linear time. The same holds
    for non-core sets, which have too many unshared shingles to link with a set of their own size (such as pages built
    from one template). The filter that prunes more sets is applied, and only the remaining sets are compared against
    all tiles. Tiling and layout never affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 512
    tile_tokens: int = 2**18
    layout: ChunkConfig = ChunkConfig()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent is from 1 to 100"
            )

    def components(self, docs_df: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

        ``count_links`` adds ``n_links``, the number of other rows that each row links to. This requires comparing all
        tiles of a near-duplicate cluster, which is quadratic in its number of distinct sets.
        """
        chunks = ChunkedRows(docs_df.select("doc_id", "text"), self.layout)
        components_df = self._grouped(docs_df.sparkSession, chunks, count_links)
        return components_df.select(
            "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
        )

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each component, unchanged. If several rows have that id, keep one."""
        chunks = ChunkedRows(docs_df, self.layout)
        duplicates_df = self._grouped(
            docs_df.sparkSession, chunks, count_links=False
        ).filter(~col("is_first"))
        return chunks.without(duplicates_df)

    def _grouped(
        self, spark: SparkSession, chunks: ChunkedRows, count_links: bool
    ) -> DataFrame:
        with shuffles_released(spark):
            return materialize_job(spark, lambda: self._group(chunks, count_links))

    def _group(self, chunks: ChunkedRows, count_links: bool) -> DataFrame:
        frequencies = chunks.poll(self._ask_frequencies, _sum_log_frequencies)
        docs_df = materialize(chunks.map(self._describe, _DOCUMENT_SCHEMA, frequencies))
        linkable_df = docs_df.filter(isnotnull("digest"))
        set_aggs = [
            first(name, ignorenulls=True).alias(name)
            for name in ("n_shingles", "tokens", "prefix")
        ]
        sets_df = linkable_df.groupBy("digest").agg(
            *set_aggs, count("*").alias("copies")
        )
        sets_df = materialize(sets_df.withColumn("set", monotonically_increasing_id()))

        members_df = materialize(self._members(sets_df))
        labelled_df = sets_df.select("digest", "set", "copies")
        if count_links:
            links_df = self._across_tiles(
                members_df.withColumn("settled", ~col("is_core")), sets_df, count_links
            )
            link_counts_df = links_df.groupBy("set").agg(F.sum("links").alias("links"))
            labelled_df = labelled_df.join(link_counts_df, "set", "left")
            labelled_df = labelled_df.withColumn(
                "n_links", coalesce("links", lit(0)) + col("copies") - 1
            )
        else:
            links_df = self._spanning_links(members_df, sets_df)
        labelled_df = with_component(
            labelled_df,
            "set",
            links_df.select(col("set").alias("a"), col("root").alias("b")),
        )

        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "chunk", "row")
        doc_cols = ["chunk", "row", "doc_id", "n_shingles"]
        linked_df = materialize(
            lookup(
                linkable_df.select(*doc_cols, "digest"), labelled_df, ["digest"]
            ).drop("digest")
        )
        linked_df = with_group_aggregates(
            linked_df, ["component"], F.min(sort_key).alias("first")
        )
        singletons_df = docs_df.filter(isnull("digest")).select(
            *doc_cols, sort_key.alias("first"), lit(0).alias("n_links")
        )
        result_df = linked_df.unionByName(singletons_df, allowMissingColumns=True)
        is_first = (col("first") == sort_key).alias("is_first")
        return result_df.select(
            *doc_cols, col("first.doc_id").alias("component_id"), is_first, "n_links"
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct shingle hashes, plus the text index and hash index of every set element."""
        words = WordSpans.between_spaces(pc.ascii_lower(texts))
        widths = np.minimum(words.remaining(), self.shingle_words)
        is_start = widths == self.shingle_words
        is_start[words.bounds[:-1][words.per_text > 0]] = True
        starts = np.flatnonzero(is_start)
        hashes, codes = np.unique(
            RollingHash(words.hashes).of(starts, widths[starts]), return_inverse=True
        )
        elements = distinct(words.text_of[starts] << 32 | codes)
        return hashes, elements >> 32, elements & 0xFFFFFFFF

    def _ask_frequencies(self, rows: pa.RecordBatch) -> KeyValueEntries:
        hashes, _, codes = self._shingles(rows["text"])
        # Key collisions inflate a shingle's frequency equally for all chunks, and any consistent order is correct.
        return KeyValueEntries(
            hashes >> 32,
            hashes.astype(np.uint32),
            _quantize_log_frequency(np.bincount(codes)),
        )

    def _describe(
        self, chunk: int, rows: pa.RecordBatch, log_frequency: np.ndarray
    ) -> ColumnBatch:
        """Compute each document's shingle count and, if it can link, the digest of its shingle set.

        Tokens and prefix are emitted only for the first document in the batch with each digest.
        """
        hashes, text_idx, codes = self._shingles(rows["text"])
        frequency = (
            log_frequency // _STEPS_PER_DOUBLING
        )  # 0 if the shingle is in one document, plus 1 per doubling.
        sizes = np.bincount(text_idx, minlength=len(rows))
        is_shared = frequency[codes] > 0
        shared_counts = np.bincount(text_idx[is_shared], minlength=len(rows))
        min_overlap = np.maximum(-(-self.percent * sizes // 100), 1)
        can_link = shared_counts >= min_overlap

        elements = hashes[codes[can_link[text_idx]]]
        element_offsets = lengths_to_offsets(sizes * can_link)
        digests = np.column_stack(
            [
                segment_sums(values, element_offsets, np.uint64)
                for values in (elements, mix64(elements))
            ]
        )
        emit_tokens = np.zeros(len(rows), bool)
        emit_tokens[np.unique(digests, axis=0, return_index=True)[1]] = True
        emit_tokens &= can_link

        emitted_idx = np.flatnonzero(is_shared & emit_tokens[text_idx])
        codes = codes[
            emitted_idx[
                np.argsort(
                    text_idx[emitted_idx] << 8 | frequency[codes[emitted_idx]],
                    kind="stable",
                )
            ]
        ]
        tokens = (frequency[codes].astype(np.uint64) << 57 | hashes[codes] >> 7).view(
            np.int64
        )
        offsets = lengths_to_offsets(shared_counts * emit_tokens)
        prefix_lengths = (shared_counts - min_overlap + 1) * emit_tokens
        return {
            "chunk": np.full(len(rows), chunk),
            "row": np.arange(len(rows)),
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": pc.if_else(
                can_link, to_binary_array(digests, np.arange(len(rows) + 1)), None
            ),
            "tokens": pc.if_else(emit_tokens, to_binary_array(tokens, offsets), None),
            "prefix": pc.if_else(
                emit_tokens,
                to_list_array(
                    tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                    lengths_to_offsets(prefix_lengths),
                ),
                None,
            ),
        }

    def _members(self, sets_df: DataFrame) -> DataFrame:
        """Return one row per set and leader, with the prefix tokens that map to that leader and its tile count."""
        size = col("n_shingles")
        unshared_count = (size - (length("tokens") / 8).cast("long")).alias("unshared")
        postings_df = sets_df.select(
            "set", posexplode("prefix").alias("place", "token")
        )
        leaders_df = postings_df.groupBy("token").agg(
            F.min("set").alias("leader"), count("*").alias("holders")
        )
        assigned_df = lookup(
            postings_df, leaders_df.filter("holders > 1").drop("holders"), ["token"]
        )
        members_df = assigned_df.groupBy("set", "leader").agg(
            F.min("place").alias("place"), collect_list("token").alias("led")
        )
        members_df = materialize(
            members_df.join(sets_df.select("set", size, unshared_count), "set")
        )

        def passes_positional_filter(other_size: Column) -> Column:
            # A pair is assigned to the leader of its first common token, so all earlier tokens are unmatched.
            unmatched_count = col("unshared") + col("place")
            return 100 * (size - unmatched_count) >= self.percent * (
                other_size + unmatched_count
            )

        # The smaller set in a link also passes the filter at its own size, so every link includes a core set.
        members_df = members_df.withColumn("is_core", passes_positional_filter(size))
        leader_aggs = (
            self._tiles(),
            F.min(when(col("is_core"), size)).alias("smallest"),
        )
        members_df = with_group_aggregates(members_df, ["leader"], *leader_aggs).filter(
            passes_positional_filter(col("smallest"))
        )
        return members_df.select(
            "leader",
            "set",
            size,
            "led",
            "tiles",
            "is_core",
            lit(None).cast("long").alias("pivot"),
        )

    def _tiles(self, name: str = "tiles") -> Column:
        tiles_by_tokens = least(F.sum("n_shingles") / self.tile_tokens, count("*") / 2)
        return ceil(greatest(count("*") / self.tile_sets, tiles_by_tokens)).alias(name)

    def _spanning_links(self, members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        tile_links_df = self._within_tiles(members_df, sets_df)
        skewed_df = members_df.filter("tiles > 1")
        if skewed_df.isEmpty():
            return tile_links_df
        pivots_df = tile_links_df.groupBy("leader").agg(
            F.max(struct("links", "set"))["set"].alias("pivot")
        )
        skewed_df = materialize(
            lookup(skewed_df.drop("pivot"), pivots_df, ["leader"], "left")
        )
        pivot_links_df = self._within_tiles(skewed_df, sets_df)
        roots_df = skewed_df.join(pivot_links_df, ["leader", "set"], "left")
        is_disconnected = ~coalesce("root", "set").eqNullSafe(col("pivot"))
        roots_df = with_group_aggregates(
            roots_df,
            ["leader"],
            (count_if("is_core") < count_if(is_disconnected)).alias("by_core"),
        )
        is_settled = ~when(col("by_core"), col("is_core")).otherwise(is_disconnected)
        flagged_df = materialize(
            roots_df.select(*skewed_df.columns, is_settled.alias("settled")).drop("led")
        )
        return tile_links_df.union(pivot_links_df).union(
            self._across_tiles(flagged_df, sets_df, False)
        )

    def _within_tiles(self, members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Self-join the sets in each tile, replicating the leader's pivot (if any) to all of its tiles."""
        tiles = when(col("set") == col("pivot"), _all_tiles("tiles")).otherwise(
            array(_assigned_tile("tiles"))
        )
        role_cols = {
            "row": lit(0),
            "stored": lit(True),
            "probing": lit(True),
            "settled": lit(False),
        }
        return self._join_tiles(
            members_df.withColumn("column", explode(tiles)).withColumns(role_cols),
            sets_df,
            False,
        )

    def _across_tiles(
        self, members_df: DataFrame, sets_df: DataFrame, count_links: bool
    ) -> DataFrame:
        """Join each leader's non-``settled`` sets (build side) with all its sets (probe side) over a grid of tiles."""
        grid_df = (
            members_df.filter(~col("settled"))
            .groupBy("leader")
            .agg(self._tiles("rows"))
        )

        def make_cell(row: Column, column: Column, is_stored: bool) -> Column:
            role_cols = (
                lit(is_stored).alias("stored"),
                lit(not is_stored).alias("probing"),
            )
            return struct(row.alias("row"), column.alias("column"), *role_cols)

        probe_cells = transform(
            _all_tiles("rows"),
            lambda row: make_cell(row, _assigned_tile("tiles"), False),
        )
        stored_cells = transform(
            _all_tiles("tiles"),
            lambda column: make_cell(_assigned_tile("rows"), column, True),
        )
        cells = when(col("settled"), probe_cells).otherwise(
            concat(probe_cells, stored_cells)
        )
        return self._join_tiles(
            lookup(members_df, grid_df, ["leader"]).select("*", inline(cells)),
            sets_df,
            count_links,
        )

    def _join_tiles(
        self, tiled_df: DataFrame, sets_df: DataFrame, count_links: bool
    ) -> DataFrame:
        with_tokens_df = lookup(
            tiled_df if count_links else tiled_df.drop("led"),
            sets_df.select("set", "tokens", "copies"),
            ["set"],
        )
        join_fn = partial(_join_tile, percent=self.percent, count_links=count_links)
        return materialize(
            map_groups(
                with_tokens_df, ["leader", "row", "column"], join_fn, _LINK_SCHEMA
            )
        )


def prefix_tree_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its connected component at 85% Jaccard similarity."""
    return JaccardJoin(shingle_words=4, percent=85).components(
        read_documents(spark, data_dir)
    )


def _quantize_log_frequency(doc_counts: np.ndarray) -> np.ndarray:
    return np.round(_STEPS_PER_DOUBLING * np.log2(doc_counts))


def _sum_log_frequencies(codes: np.ndarray, log_frequencies: np.ndarray) -> np.ndarray:
    doc_counts = np.exp2(np.arange(256) / _STEPS_PER_DOUBLING)[log_frequencies]
    return _quantize_log_frequency(np.bincount(codes, doc_counts))


def _assigned_tile(tiles: str) -> Column:
    return pmod(xxhash64("set"), col(tiles))


def _all_tiles(tiles: str) -> Column:
    return sequence(lit(0), col(tiles) - 1)


def _join_tile(tile: pa.Table, percent: int, count_links: bool) -> ColumnBatch:
    """Return the link count (``links``) and component ``root`` of each set that links within a tile.

    The root is the pivot if the component contains it, otherwise the lowest set id. With ``count_links``, links are
    weighted by the number of copies and counted only under the leader of the pair's first common token.
    """
    ids = tile["set"].to_numpy()
    copies = tile["copies"].to_numpy()
    data, offsets = flatten_bytes(tile["tokens"])
    sets = OrderedSets(data.view(np.int64), offsets // 8, tile["n_shingles"].to_numpy())
    stored, probes = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("stored", "probing")
    )
    order_keys = np.where(tile["settled"].to_numpy(), np.iinfo(np.int64).max, ids)
    leader_tokens = (
        distinct(pc.list_flatten(tile["led"]).to_numpy()) if count_links else None
    )

    pivot = tile["pivot"][0].as_py()
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for set_idx, matches in sets.join(stored, probes, order_keys, percent):
        if (
            len(merged_roots := distinct(roots[np.append(matches, set_idx)]).tolist())
            > 1
        ):
            roots[np.isin(roots, merged_roots)] = (
                pivot if pivot in merged_roots else merged_roots[0]
            )
        if count_links:
            matches = matches[
                find_sorted(leader_tokens, sets.first_shared(set_idx, matches)) >= 0
            ]
        link_counts[matches] += copies[set_idx] if count_links else 1
        link_counts[set_idx] += copies[matches].sum() if count_links else len(matches)
    is_linked = (roots != ids) | (link_counts > 0)
    columns = {
        "leader": tile["leader"].to_numpy(),
        "set": ids,
        "root": roots,
        "links": link_counts,
    }
    return {name: values[is_linked] for name, values in columns.items()}
