"""Pack documents into fixed-length training sequences with an island-model grouping genetic algorithm."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from spinlog.functions.columns import unique_column_name
from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import to_binary_array, segment_ids, concat_ranges
from spinlog.llm.kernels.bin_packing import Island
from spinlog.llm.tasks import ColumnBatch, map_groups, map_text_batches
from spinlog.llm.tokenizer import Tokenizer
from spinlog.operators.costly import ensure_parallelism
from spinlog.session import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

_PACKING_SCHEMA = (
    "cohort long, island int, lengths array<int>, bins array<int>, cost double"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces if it exceeds ``capacity``.

    The first piece of a long document holds the remainder and the rest are full. The output columns are ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece with only
    ``eos_id``. Null document ids and duplicate rows are processed normally, and other input columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            ids, offsets = tokenizer.encode(batch["text"], eos_id)
            doc_lengths = np.diff(offsets)
            num_pieces = -(-doc_lengths // capacity)
            doc_idx = segment_ids(num_pieces)
            piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            starts = np.maximum(
                doc_lengths[doc_idx] - (num_pieces[doc_idx] - piece_idx) * capacity, 0
            )
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            piece_columns = {
                "piece": piece_idx,
                "start": starts,
                "length": np.diff(bounds),
            }
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                **piece_columns,
                "ids": to_binary_array(ids, bounds),
            }

    texts_df = ensure_parallelism(docs.select("doc_id", "text"))
    return map_text_batches(
        texts_df,
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@dataclass(frozen=True)
class GeneticPacker:
    """Genetic bin packer that searches for the fewest sequences of at most ``capacity`` tokens.

    Each full piece becomes its own sequence. Shorter pieces are hash-partitioned into cohorts of about
    ``cohort_pieces``, each a representative sample of lengths that is packed independently. A cohort has ``islands``
    populations, one per task. In each of the ``epochs``, an island evolves for ``generations`` and its best packing then
    migrates to the next island in a ring. An island ends an epoch early once it reaches the cohort's lower bound.
    """

    capacity: int = SEQUENCE_TOKENS
    cohort_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    generations: int = 15
    seed: int = 0

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece a ``sequence_id`` and an ``offset`` (contiguous from 0 within each sequence).

        Every row is assigned exactly once, including duplicates. The result is deterministic for a given seed and
        input partitioning. Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
        """
        id_col = unique_column_name(pieces, "number")
        indexed_df = materialize(
            pieces.drop("sequence_id", "offset").withColumn(
                id_col, monotonically_increasing_id()
            )
        )
        lengths_df = indexed_df.select(col(id_col).alias("number"), "length")
        is_short = col("length") < self.capacity
        is_valid = col("length").between(1, self.capacity)
        num_short, num_invalid = lengths_df.agg(
            count_if(is_short), count("*") - count_if(is_valid)
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces have no length from 1 to {self.capacity}"
            )

        cohort = pmod(
            xxhash64("number"), lit(max(math.ceil(num_short / self.cohort_pieces), 1))
        ).alias("cohort")
        sorted_members = sort_array(
            collect_list(struct("length", "number")), asc=False
        ).alias("members")
        cohorts_df = lengths_df.filter(is_short).groupBy(cohort).agg(sorted_members)
        solutions_df = cohorts_df.join(self._search(cohorts_df), "cohort")
        binned_df = solutions_df.select("cohort", inline(arrays_zip("members", "bins")))
        bin_window = Window.partitionBy("cohort", "bins").orderBy("members.number")
        assignments_df = binned_df.select(
            col("members.number").alias(id_col),
            first("members.number").over(bin_window).alias("sequence_id"),
            (F.sum("members.length").over(bin_window) - col("members.length")).alias(
                "offset"
            ),
        )
        full_piece_defaults = {
            "sequence_id": coalesce("sequence_id", id_col),
            "offset": coalesce("offset", lit(0)),
        }
        return (
            indexed_df.join(assignments_df, id_col, "left")
            .withColumns(full_piece_defaults)
            .drop(id_col)
        )

    def _search(self, cohorts_df: DataFrame) -> DataFrame:
        """Return each cohort's lowest-cost packing as ``bins``, the bin assignment of each member."""
        packings_df = cohorts_df.select(
            "cohort",
            explode(sequence(lit(0), lit(self.islands - 1))).alias("island"),
            col("members.length").alias("lengths"),
        )
        for epoch in range(self.epochs):
            packings_df = map_groups(
                packings_df,
                ["cohort", "island"],
                partial(self._epoch, epoch),
                _PACKING_SCHEMA,
            )
        return packings_df.groupBy("cohort").agg(
            F.min(struct("cost", "bins"))["bins"].alias("bins")
        )

    def _epoch(self, epoch: int, group: pa.Table) -> ColumnBatch:
        """Evolve one island for an epoch. Seeding the RNG and sorting the packings keeps task retries deterministic."""
        cohort, island_id, lengths = (
            group[name][0].as_py() for name in ("cohort", "island", "lengths")
        )
        island = Island(
            np.array(lengths),
            self.capacity,
            np.random.default_rng([self.seed, cohort, island_id, epoch]),
        )
        if epoch:
            population = sorted(
                (bins.values.to_numpy().astype(np.int64) for bins in group["bins"]),
                key=bytes,
            )
        else:
            population = island.founders(self.population)
        population = island.evolve(population, self.generations, self.population)
        output_packings = [*population, population[0]]
        return {
            "cohort": [cohort] * len(output_packings),
            "island": [island_id] * len(population) + [(island_id + 1) % self.islands],
            "lengths": [island.lengths.astype(np.int32)] * len(output_packings),
            "bins": [packing.astype(np.int32) for packing in output_packings],
            "cost": [island.cost(packing) for packing in output_packings],
        }


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, ``n_tokens``, and per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def genetic_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence id and offset."""
    pieces = tokenize_and_split(read_documents(spark, data_dir), Tokenizer.load(spark))
    return GeneticPacker().pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
