"""Store a corpus in size-bounded chunks that can look up corpus-wide counts for their n-grams.

Chunks follow input order rather than a key, so a hot text or id cannot cause skew. Each chunk generates its n-grams in
the same order on every pass, so positions need not be shuffled: a one-byte reply per n-gram is enough to recover them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from spinlog.llm.tally import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Combiner,
    KeyValueEntries,
    BucketAggregator,
    merge_replies,
)
from spinlog.llm.tasks import (
    BATCH_BYTES,
    ColumnBatch,
    batch_to_columns,
    map_batches,
    map_cogroups,
    map_text_batches,
    shuffles_released,
    slice_by_bytes,
)
from spinlog.operators.costly import ensure_parallelism
from spinlog.session import checkpoint, materialize


@dataclass(frozen=True)
class ChunkConfig:
    """Target chunk size and fan-out (the number of buckets or relays per chunk). Neither affects the results."""

    chunk_bytes: int = BATCH_BYTES
    fan_out: int = FAN_OUT


class ChunkedRows:
    """Rows stored in compressed chunks, checkpointed so that every pass and task retry sees identical chunks."""

    def __init__(self, rows: DataFrame, layout: ChunkConfig):
        spark = rows.sparkSession
        names = rows.columns
        self._schema = rows.schema
        # Spark cannot pass columns with dots in their names to Python, so all but ``text`` get positional aliases.
        aliased_df = ensure_parallelism(rows).toDF(
            *[name if name == "text" else f"_{i}" for i, name in enumerate(names)]
        )
        chunks_df = map_text_batches(
            aliased_df,
            partial(_serialize_chunks, names, layout.chunk_bytes),
            "size long, rows binary",
        )
        self._table = checkpoint(
            chunks_df.withColumn("chunk", monotonically_increasing_id())
        )
        num_batches = math.ceil(
            (self._table.agg(F.sum("size")).first()[0] or 0) / BATCH_BYTES
        )
        self._tally = BucketAggregator(
            max(num_batches, 2 * spark.sparkContext.defaultParallelism), layout.fan_out
        )

    def map(
        self,
        func: Callable[..., ColumnBatch],
        schema: str | StructType,
        *poll_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func(chunk_id, rows, *totals)`` to each chunk, with one array of totals from each of ``poll_dfs``."""
        poll_indices = range(len(poll_dfs))

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                yield from map(
                    func,
                    batch["chunk"].to_pylist(),
                    map(_deserialize_chunk, batch["rows"]),
                )

        def process_cogroup(chunk: pa.Table, replies: pa.Table) -> ColumnBatch:
            totals = [
                merge_replies(replies.filter(pc.equal(replies["poll"], i)))
                for i in poll_indices
            ]
            return func(
                chunk["chunk"][0].as_py(), _deserialize_chunk(chunk["rows"][0]), *totals
            )

        if not poll_dfs:
            return map_batches(self._table, process_batches, schema)
        replies_df = reduce(
            DataFrame.union,
            (poll_dfs[i].withColumn("poll", lit(i)) for i in poll_indices),
        )
        return map_cogroups(
            self._table,
            replies_df.withColumnRenamed("sender", "chunk"),
            "chunk",
            process_cogroup,
            schema,
        )

    def poll(
        self,
        emit_entries: Callable[..., KeyValueEntries],
        combiner: Combiner,
        *poll_dfs: DataFrame,
    ) -> DataFrame:
        """Materialize corpus-wide totals for the entries that ``emit_entries(rows, *totals)`` returns per chunk."""
        aggregator = self._tally
        messages_df = self.map(
            lambda chunk_id, *args: aggregator.messages(chunk_id, emit_entries(*args)),
            MESSAGE_SCHEMA,
            *poll_dfs,
        )
        with shuffles_released(messages_df.sparkSession):
            return materialize(aggregator.replies(messages_df, combiner))

    def without(self, dropped_df: DataFrame) -> DataFrame:
        """Return the original rows, excluding those at the ``chunk`` and ``row`` positions in ``dropped_df``."""

        def drop_rows(chunk: pa.Table, positions: pa.Table) -> ColumnBatch:
            rows = _deserialize_chunk(chunk["rows"][0])
            return batch_to_columns(
                rows.take(np.delete(np.arange(len(rows)), positions["row"].to_numpy()))
            )

        return map_cogroups(
            self._table,
            dropped_df.select("chunk", "row"),
            "chunk",
            drop_rows,
            self._schema,
        )


def _deserialize_chunk(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _serialize_chunks(
    names: list[str], chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    def serialize_buffer() -> ColumnBatch:
        rows = pa.concat_batches(buffered_batches).rename_columns(names)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        return {"size": [rows["text"].nbytes], "rows": [sink.getvalue().to_pybytes()]}

    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], chunk_bytes):
            buffered_batches.append(batch[row_slice])
            buffered_bytes += buffered_batches[-1].nbytes
            if 3 * buffered_bytes >= 2 * chunk_bytes:
                yield serialize_buffer()
                buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield serialize_buffer()
