"""Detect documents that contain benchmark items, even reordered or lightly edited, using greedy string tiling."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spinlog.functions.columns import quoted_columns, unique_column_name
from spinlog.llm.corpus import read_benchmark, read_documents
from spinlog.llm.kernels.tiling import SeedIndex
from spinlog.llm.kernels.words import WordSpans, word_characters
from spinlog.llm.tasks import (
    ColumnBatch,
    apply_text_udf,
    map_text_batches,
    valid_utf8_text,
)
from spinlog.operators.costly import ensure_parallelism
from spinlog.session import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 * 2**20

_OVERLAP_SCHEMA = (
    "doc_id long, text_hash long, item_id long, coverage double, "
    "tiles array<struct<doc_start: long, item_start: long, length: long>>"
)
_CONTAMINATION_SCHEMA = "matched_items long, coverage double"


class Decontaminator:
    """Flag or drop documents whose tiles cover at least ``min_coverage`` of a benchmark item's tokens.

    Tokens are lowercase alphanumeric sequences, so matching ignores case, spacing and punctuation. Each Han character
    is its own token, since that script has no word delimiters. A tile is a span of at least ``min_match`` tokens that
    occurs in both texts. Tiles do not overlap and may appear in any order.

    Documents and items that are null, empty or shorter than ``min_match`` tokens never match. Identical items are
    deduplicated, keeping the smallest id. Rows with duplicate or null ids are each evaluated on their own text.

    The benchmark is split into blocks of about ``block_bytes``. For each block in turn, its seed index is broadcast and
    joined to a scan of the corpus. With a single block, that scan also flags or drops the rows, avoiding a shuffle.
    With multiple blocks, the matches are joined back to the input rows. Both paths give the same result.
    """

    def __init__(
        self,
        benchmark_df: DataFrame,
        min_match: int = MIN_MATCH,
        min_coverage: float = MIN_COVERAGE,
        block_bytes: int = BLOCK_BYTES,
    ):
        if min_match < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage above 0 and at most 1"
            )
        self._min_match = min_match
        self._min_coverage = min_coverage
        items_df = (
            benchmark_df.filter(isnotnull("text"))
            .groupBy(valid_utf8_text())
            .agg(F.min("item_id").alias("item_id"))
        )
        self._items = materialize(items_df)
        total_bytes = self._items.agg(F.sum(octet_length("text"))).first()[0] or 0
        self._blocks = max(math.ceil(total_bytes / block_bytes), 1)

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``tiles`` for each document-item match.

        Tile positions are 0-based token offsets.
        """
        corpus_df = ensure_parallelism(docs.select("doc_id", "text")).withColumn(
            "text_hash", xxhash64("text")
        )

        def search_block(block_id: int) -> DataFrame:
            broadcast_index = self._broadcast(block_id)
            matches_df = materialize(
                map_text_batches(
                    corpus_df,
                    lambda batches: _search(batches, *broadcast_index.value),
                    _OVERLAP_SCHEMA,
                )
            )
            broadcast_index.unpersist()
            return matches_df

        return reduce(DataFrame.union, map(search_block, range(self._blocks)))

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``matched_items`` (distinct item id count) and the max ``coverage`` (0 if no match)."""
        result_col = unique_column_name(docs, "verdict")
        matched_items = col(result_col)["matched_items"]
        coverage = col(result_col)["coverage"]
        new_columns = {
            "contaminated": matched_items > 0,
            "matched_items": matched_items,
            "coverage": coverage,
        }
        return (
            self._with_verdict(docs, result_col)
            .withColumns(new_columns)
            .drop(result_col)
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        result_col = unique_column_name(docs, "verdict")
        return (
            self._with_verdict(docs, result_col)
            .filter(col(result_col)["matched_items"] == 0)
            .drop(result_col)
        )

    def _with_verdict(self, docs: DataFrame, result_col: str) -> DataFrame:
        if self._blocks == 1:
            broadcast_index = self._broadcast(0)
            contamination = apply_text_udf(
                docs,
                lambda texts: _score_contamination(texts, *broadcast_index.value),
                _CONTAMINATION_SCHEMA,
            )
            return ensure_parallelism(docs).withColumn(result_col, contamination)
        join_key = unique_column_name(docs, "row_key")
        grouped_overlaps = self.overlaps(docs).groupBy(
            _row_key(col("text_hash")).alias(join_key)
        )
        contamination_df = grouped_overlaps.agg(
            _contamination_struct(
                count_distinct(struct("item_id")), F.max("coverage")
            ).alias(result_col)
        )
        joined_df = docs.withColumn(join_key, _row_key(xxhash64("text"))).join(
            contamination_df, join_key, "left"
        )
        return joined_df.select(
            *quoted_columns(docs),
            coalesce(result_col, _contamination_struct(lit(0), lit(0.0))).alias(
                result_col
            ),
        )

    def _broadcast(self, block_id: int) -> Broadcast:
        """Broadcast the item ids and seed index for one benchmark block."""
        block_items = self._items.filter(
            pmod(xxhash64("text"), lit(self._blocks)) == block_id
        ).toArrow()
        index = SeedIndex(
            _tokens(block_items["text"]), self._min_match, self._min_coverage
        )
        return self._items.sparkSession.sparkContext.broadcast(
            (block_items["item_id"].combine_chunks(), index)
        )


def tiling_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains at least half of a benchmark item."""
    flagged_df = Decontaminator(read_benchmark(spark, data_dir)).mark(
        read_documents(spark, data_dir)
    )
    return flagged_df.select("doc_id", "contaminated", "matched_items", "coverage")


def _tokens(texts: pa.Array) -> WordSpans:
    return WordSpans.of_kinds(
        pc.replace_substring_regex(texts, r"\p{Han}", r" \0 "), word_characters()
    )


def _row_key(text_hash: Column) -> Column:
    # A struct makes the join key null-safe: null fields compare equal.
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def _contamination_struct(matched_items: Column, coverage: Column) -> Column:
    return struct(
        matched_items.cast("long").alias("matched_items"), coverage.alias("coverage")
    )


def _score_contamination(
    texts: pa.Array, item_ids: pa.Array, index: SeedIndex
) -> ColumnBatch:
    matches = set()
    max_coverage = np.zeros(len(texts))
    for doc_idx, item_idx, coverage, _ in index.overlaps(_tokens(texts)):
        matches.add((doc_idx, item_ids[item_idx].as_py()))
        max_coverage[doc_idx] = max(max_coverage[doc_idx], coverage)
    match_counts = np.bincount(
        np.array([doc_idx for doc_idx, _ in matches], np.int64), minlength=len(texts)
    )
    return {"matched_items": match_counts, "coverage": max_coverage}


def _search(
    batches: Iterator[pa.RecordBatch], item_ids: pa.Array, index: SeedIndex
) -> Iterator[ColumnBatch]:
    for batch in batches:
        if matches := list(index.overlaps(_tokens(batch["text"]))):
            doc_indices, item_indices, coverages, tiles = map(list, zip(*matches))
            key_columns = {
                name: batch[name].take(doc_indices) for name in ("doc_id", "text_hash")
            }
            yield {
                **key_columns,
                "item_id": item_ids.take(item_indices),
                "coverage": coverages,
                "tiles": tiles,
            }
