"""Replay an existing table through a streaming job to backfill the job's tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spinlog.model import REQUIRED_FEED_FIELDS, Table
from spinlog.session import new_scratch_path
from spinlog.sources.dataset import PLAYLIST_FEED, read_table, get_table_path
from spinlog.sources.files import Folder
from spinlog.sources.store import Snapshot, TableStore
from spinlog.streaming.sink import run_until_caught_up

NUM_BATCHES = 3
ROWS_PER_FILE = 25_000

Job = Callable[[DataFrame, TableStore], DataStreamWriter]


def read_as_stream(
    spark: SparkSession, data_dir: str, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Stream the given columns of a table in about ``NUM_BATCHES`` micro-batches, oldest files first.

    A table with fewer than ``NUM_BATCHES`` files is first copied into more files, range-partitioned by ``received_at``.
    """
    df = read_table(spark, data_dir, table)
    path = get_table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < NUM_BATCHES:
        num_files = NUM_BATCHES * (df.count() // (NUM_BATCHES * ROWS_PER_FILE) + 1)
        path = new_scratch_path(spark, "deliveries")
        df.repartitionByRange(num_files, "received_at").select(*columns).write.parquet(
            path
        )
        Folder(spark, path).date_in_name_order()
    reader = spark.readStream.schema(df.select(*columns).schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / NUM_BATCHES)
    ).parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Job,
    columns: Sequence[str] = ("*",),
) -> Snapshot:
    """Stream the given columns of a table through a job into a scratch store, and return the final snapshot."""
    store = TableStore(spark, new_scratch_path(spark, "stream"))
    run_until_caught_up(job(read_as_stream(spark, data_dir, table, columns), store))
    return store.snapshot()


def replay_feed(
    spark: SparkSession, data_dir: str, job: Job, *optional_columns: str
) -> Snapshot:
    """Replay the feed's required fields and the given optional columns through a job."""
    return replay(
        spark, data_dir, PLAYLIST_FEED, job, [*REQUIRED_FEED_FIELDS, *optional_columns]
    )
