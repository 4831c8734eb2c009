"""Streaming sink that applies each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter

from spinlog.session import scratch_scope
from spinlog.sources.store import TableStore, Transaction


def into_store(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    merge_fn: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that runs ``merge_fn`` on each micro-batch in a transaction that also records the batch ID.

    On restart, Spark redelivers the last batch. If it was committed it is skipped; otherwise none of its writes were
    visible. The checkpoint is kept in the store under the job name. Batch IDs are only valid for that checkpoint, so
    the job fails if the checkpoint was lost. Scratch tables created by ``merge_fn`` are dropped after each batch.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession), TableStore(
            batch_df.sparkSession, store.root
        ).transaction() as txn:
            last_query_id, last_batch_id = txn.marks.get(job_name, (query_id, -1))
            if last_query_id != query_id:
                raise ValueError(
                    f"{job_name} wrote {store.root} under another checkpoint; replay into a new store"
                )
            if batch_id > last_batch_id:
                merge_fn(txn, batch_df)
                txn.marks[job_name] = (query_id, batch_id)
            else:
                # Upstream stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/checkpoints/{job_name}"
    )


def get_batch_days(batch_df: DataFrame, time_col: Column | str) -> list[date]:
    """Return the sorted distinct dates in a batch. ``time_col`` must not contain nulls."""
    return sorted(
        day for (day,) in batch_df.select(to_date(time_col)).distinct().collect()
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all currently available source data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
