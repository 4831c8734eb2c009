"""Store a corpus as token ids in wavelet-matrix shards that support full scans, random access, counts and search."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import to_binary_array, lengths_to_offsets
from spinlog.llm.kernels.wavelet import ShardFile, WaveletMatrix
from spinlog.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_text_batches,
    slice_by_bytes,
    valid_utf8_text,
)
from spinlog.llm.tokenizer import Tokenizer
from spinlog.operators.costly import repartition_by_keys
from spinlog.session import new_scratch_path
from spinlog.sources.files import Folder

SHARD_TOKENS = 2**22
EOS_TOKEN_ID = 0

_MANIFEST_SCHEMA = (
    "file string, part int, start_in_part long, n_tokens long, n_docs long"
)
_POSITIONS_PER_BATCH = 2**16


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    eos_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text, append ``eos_id``, and write the token ids in ``doc_id`` order to the new folder ``path``.

    Each task handles a ``doc_id`` range and flushes a shard once it reaches ``shard_tokens`` tokens. Documents never
    span shards. A null or empty text is encoded as just ``eos_id``. Null document ids sort first, duplicate ids are
    ordered by text hash, and other columns are not stored.

    Readers only see shards listed in the manifest, which Spark commits last and only from successful tasks, so losing
    an executor cannot expose partial or duplicate shards. ``path`` must be accessible to both Spark and PyArrow.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(path)
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        fs, directory = FileSystem.from_uri(uri)
        fs.create_dir(directory)
        encoded_batches = (
            (batch["doc_id"], *tokenizer.encode(batch["text"], eos_id))
            for batch in batches
        )
        for shard_index, shard in enumerate(
            _build_shards(encoded_batches, shard_tokens)
        ):
            filename = (
                f"tokens-{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex[:8]}.wm"
            )
            with fs.open_output_stream(f"{directory}/{filename}") as stream:
                stream.write(shard.to_bytes())
            sizes = {"n_tokens": [shard.tokens.size], "n_docs": [len(shard.doc_ids)]}
            yield {
                "file": [filename],
                "part": [partition_id],
                "start_in_part": [start],
                **sizes,
            }
            start += shard.tokens.size

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text()
    )
    manifest_df = map_text_batches(
        texts_df.orderBy("doc_id", xxhash64("text")), write_partition, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(folder.path_of("manifest"))
    return TokenShards(docs.sparkSession, path)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a folder of token shards. ``position`` and ``start`` are zero-based, corpus-wide token offsets."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return the ``file``, ``start``, ``n_tokens`` and ``n_docs`` of each shard."""
        shards = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            Folder(self.spark, self.path).path_of("manifest")
        )
        parts = shards.groupBy("part").agg(
            F.sum("n_tokens").alias("size")
        )  # One row per non-empty partition.
        parts = parts.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
        )
        start = col("before") + col("start_in_part")
        return shards.join(parts, "part").select(
            "file", start.alias("start"), "n_tokens", "n_docs"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(
            shard: ShardFile, shard_start: int
        ) -> Iterator[ColumnBatch]:
            ids = to_binary_array(shard.tokens.decode(), shard.offsets)
            spans = {
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
            }
            for chunk in slice_by_bytes(ids):
                yield {
                    name: values[chunk]
                    for name, values in {
                        "doc_id": shard.doc_ids,
                        **spans,
                        "ids": ids,
                    }.items()
                }

        return self._visit(
            self.manifest(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_range(shard: ShardFile, shard_start: int) -> Iterator[ColumnBatch]:
            for positions in _batch_positions(
                max(start - shard_start, 0), min(end - shard_start, shard.tokens.size)
            ):
                yield {
                    "position": shard_start + positions,
                    "token_id": shard.tokens.access(positions),
                }

        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._visit(
            self.manifest().filter(overlaps_range),
            read_range,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each given ``token_id``, using only wavelet-matrix rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: ShardFile, _: int) -> Iterator[ColumnBatch]:
            yield {
                "token_id": unique_ids,
                "count": [shard.tokens.count(token_id) for token_id in unique_ids],
            }

        shard_counts = self._visit(
            self.manifest(), count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each occurrence's ``position``, ``doc_id`` and in-document ``offset``, using select queries."""

        def find_occurrences(
            shard: ShardFile, shard_start: int
        ) -> Iterator[ColumnBatch]:
            for ranks in _batch_positions(0, shard.tokens.count(token_id)):
                positions = shard.tokens.select(token_id, ranks)
                doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
                offsets = positions - shard.offsets[doc_idx]
                yield {
                    "position": shard_start + positions,
                    "doc_id": shard.doc_ids.take(doc_idx),
                    "offset": offsets,
                }

        return self._visit(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _visit(
        self,
        shards: DataFrame,
        read_fn: Callable[[ShardFile, int], Iterator[ColumnBatch]],
        schema: str,
    ) -> DataFrame:
        uri = Folder(self.spark, self.path).uri()

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            fs, directory = FileSystem.from_uri(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(f"{directory}/{entry['file']}") as stream:
                    shard = ShardFile.from_bytes(stream.readall())
                yield from read_fn(shard, entry["start"])

        return map_batches(
            repartition_by_keys(shards.select("file", "start"), "start"),
            read_partition,
            schema,
        )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's start offset, token count and checksum."""
    shards = write_token_shards(
        read_documents(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        Tokenizer.load(spark),
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _build_shards(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    shard_tokens: int,
) -> Iterator[ShardFile]:
    doc_ids = []
    lengths = []
    token_chunks = []
    remaining = shard_tokens

    def flush_shard() -> ShardFile:
        shard_doc_ids = pa.array(doc_ids, pa.int64())
        offsets = lengths_to_offsets(np.concatenate(lengths))
        tokens = np.concatenate(token_chunks)
        for buffer in (doc_ids, lengths, token_chunks):
            buffer.clear()
        return ShardFile(shard_doc_ids, offsets, WaveletMatrix.of(tokens))

    for batch_doc_ids, batch_tokens, batch_offsets in encoded_batches:
        start = 0
        while start < len(batch_doc_ids):
            end = min(
                max(
                    int(
                        np.searchsorted(batch_offsets, batch_offsets[start] + remaining)
                    ),
                    start + 1,
                ),
                len(batch_doc_ids),
            )
            doc_ids.extend(batch_doc_ids[start:end].to_pylist())
            lengths.append(np.diff(batch_offsets[start : end + 1]))
            token_chunks.append(batch_tokens[batch_offsets[start] : batch_offsets[end]])
            start = end
            remaining = remaining - len(token_chunks[-1])
            if remaining <= 0:
                remaining = shard_tokens
                yield flush_shard()
    if token_chunks:
        yield flush_shard()


def _batch_positions(start: int, end: int) -> Iterator[np.ndarray]:
    return (
        np.arange(offset, min(offset + _POSITIONS_PER_BATCH, end))
        for offset in range(start, end, _POSITIONS_PER_BATCH)
    )
