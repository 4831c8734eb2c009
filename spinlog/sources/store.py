"""Parquet tables with atomic multi-table commits.

Spark's writers cannot update several tables atomically, and a failed overwrite loses the existing rows. So every write
goes to a new folder, and a small versioned manifest, written last, lists the folders that make up each table. If a job
fails midway, the previous manifest remains current. Files are never deleted or modified in place.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, to_date, xxhash64

from spinlog.functions.periods import period_start
from spinlog.model import Table
from spinlog.operators.costly import repartition_by_keys
from spinlog.session import is_single_process
from spinlog.sources.files import Folder

_PERIOD_COLUMN = "stored_period"
_BUCKET_COLUMN = "stored_bucket"
_COMPRESSION = "zstd"
_CORES_PER_BUCKET = 4
_MAX_DEFAULT_BUCKETS = 64


class TablePartition(NamedTuple):
    """One partition of a table. A field is ``None`` if the table is not partitioned by it."""

    period: date | None
    bucket: int | None


class WriteConflict(RuntimeError):
    """Another writer committed first. None of the failed transaction's changes are visible, so it is safe to retry."""


class Snapshot:
    """A view of a store's tables at one manifest version, isolated from later commits.

    ``marks`` holds small metadata values that are committed with the tables, such as the last merged batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        folders: dict[str, list[str]],
        marks: dict,
        buckets: int,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.folders = folders
        self.marks = marks
        self.buckets = buckets

    def periods(
        self, table: Table, since: date = date.min, before: date = date.max
    ) -> list[date]:
        """Return the sorted start dates of a time-partitioned table's stored periods in ``[since, before)``."""
        stored_periods = {cell_of(folder).period for folder in self.folders_of(table)}
        return sorted(period for period in stored_periods if since <= period < before)

    def cells(self, table: Table, rows: DataFrame) -> set[TablePartition]:
        """Return the partitions that the rows map to. The result size is bounded by periods times buckets."""
        keys = (
            rows.select(*self._partition_columns(table).values()).distinct().collect()
        )
        return {
            TablePartition(
                row[0] if table.time else None, row[-1] if table.bucket_by else None
            )
            for row in keys
        }

    def folders_of(
        self,
        table: Table,
        periods: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> list[str]:
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if (periods is None or cell_of(folder).period in periods)
            and (buckets is None or cell_of(folder).bucket in buckets)
        ]

    def read(
        self,
        table: Table,
        periods: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the given periods and buckets. A table that was never written is empty."""
        return self.scan(table, self.folders_of(table, periods, buckets))

    def folders_beyond(self, other: Snapshot, table: Table) -> list[str]:
        """Return the table's folders that are in this snapshot but not in ``other``."""
        other_folders = set(other.folders_of(table))
        return [
            folder for folder in self.folders_of(table) if folder not in other_folders
        ]

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            null_columns = [
                f"cast(null as {data_type}) as {name}"
                for name, data_type in table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_columns).filter("false")
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _partition_columns(self, table: Table) -> dict[str, Column]:
        columns = {}
        if table.time:
            columns[_PERIOD_COLUMN] = to_date(period_start(table.time, table.period))
        if table.bucket_by:
            key = col(table.bucket_by).cast(table.columns[table.bucket_by])
            columns[_BUCKET_COLUMN] = pmod(xxhash64(key), lit(self.buckets))
        return columns


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, and threads may write to different tables concurrently."""

    def append(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> list[date]:
        """Append rows to a table. If it is partitioned by time, return the sorted periods that were written.

        Set ``arranged`` to skip the shuffle when the rows are already clustered so that each task holds few partitions.
        """
        new_folders = self._write(table, rows, arranged)
        self.folders[table.name] = self.folders_of(table) + new_folders
        return (
            sorted({cell_of(folder).period for folder in new_folders})
            if table.time
            else []
        )

    def replace(
        self, table: Table, rows: DataFrame, periods: Collection[date] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given periods."""
        new_folders = self._write(table, rows)
        self.forget(table, periods)
        self.folders[table.name] += new_folders

    def upsert(
        self, table: Table, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``rows`` map to, applying ``combine`` to the union of existing and new rows."""
        self._rewrite(
            table,
            self._folders_holding(table, rows),
            lambda existing: combine(existing.unionByName(rows)),
        )

    def exchange(
        self, table: Table, deleted_keys: DataFrame, inserted_rows: DataFrame
    ) -> None:
        """Delete rows by key and insert new rows. Only the partitions that the deleted keys map to are rewritten."""

        def apply_changes(existing: DataFrame) -> DataFrame:
            return existing.join(
                deleted_keys, deleted_keys.columns, "left_anti"
            ).unionByName(inserted_rows)

        self._rewrite(table, self._folders_holding(table, deleted_keys), apply_changes)
        self.consolidate(table)

    def forget(self, table: Table, periods: Collection[date] | None = None) -> None:
        """Remove the whole table, or only the given periods, from the manifest."""
        self._unlist(table, self.folders_of(table, periods))

    def consolidate(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_folders: int = 32,
    ) -> None:
        """Compact data that appends have fragmented across more than ``max_folders`` folders, applying ``combine``.

        For a partitioned table, the limit applies per partition. For an unpartitioned table, older folders are skipped
        as long as each is larger than all newer ones combined, so a large table is not rewritten for small appends.
        """
        folders = self.folders_of(table)
        if table.time or table.bucket_by:
            folder_counts = Counter(map(cell_of, folders))
            to_compact = [
                folder
                for folder in folders
                if folder_counts[cell_of(folder)] > max_folders
            ]
        else:
            to_compact = (
                self._without_large_old(folders) if len(folders) > max_folders else []
            )
        if to_compact:
            self._rewrite(table, to_compact, combine)

    def _folders_holding(self, table: Table, rows: DataFrame) -> list[str]:
        folders = self.folders_of(table)
        partitions = self.cells(table, rows) if folders else set()
        return [folder for folder in folders if cell_of(folder) in partitions]

    def _rewrite(
        self,
        table: Table,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.append(table, transform(self.scan(table, folders)))
        self._unlist(table, folders)

    def _without_large_old(self, folders: list[str]) -> list[str]:
        sizes = [
            Folder(self.spark, f"{self.root}/{folder}").size() for folder in folders
        ]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[next(candidate_indices, len(folders)) :]

    def _unlist(self, table: Table, folders: list[str]) -> None:
        removed = set(folders)
        self.folders[table.name] = [
            folder for folder in self.folders_of(table) if folder not in removed
        ]

    def _write(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> list[str]:
        folder = f"{table.name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        rows = rows.selectExpr(
            *[
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in table.columns.items()
            ]
        )
        partitions = self._partition_columns(table)
        if not partitions:
            rows.write.parquet(path, compression=_COMPRESSION)
            return [folder]
        rows = rows.withColumns(partitions)
        if not arranged:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks. On a
            # single machine, it is faster to repartition so that all cores write files.
            rows = (
                repartition_by_keys(rows, *partitions)
                if is_single_process(self.spark)
                else rows.hint("rebalance", *partitions)
            )
        rows.write.partitionBy(*partitions).parquet(path, compression=_COMPRESSION)
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, path).glob(
                *(f"{name}=*" for name in partitions)
            )
        ]


class TableStore:
    """A folder of versioned tables. Requires a file system with atomic renames.

    The number of hash ``buckets`` is fixed by the first commit. By default, it scales with the cluster size.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/manifests")
        default_buckets = spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
        self._buckets = buckets or min(max(default_buckets, 2), _MAX_DEFAULT_BUCKETS)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_unused(version: int) -> bool:
            return not self._manifests.has(_get_manifest_name(version))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return self.as_of(bisect_left(range(1, upper_bound), True, key=is_unused))

    def as_of(self, version: int) -> Snapshot:
        """Return the snapshot at the given version. Version 0 is the empty store."""
        if not version:
            return Snapshot(
                self.spark,
                self.root,
                version=0,
                folders={},
                marks={},
                buckets=self._buckets,
            )
        manifest = json.loads(self._manifests.read_text(_get_manifest_name(version)))
        if "buckets" not in manifest:
            raise ValueError(
                f"{self.root} has the weekly layout of spinlog 0.1; merge its feed into a new store"
            )
        return Snapshot(self.spark, self.root, **manifest)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the ``with`` block exits, or not at all if it raises."""
        base = self.snapshot()
        folders = dict(base.folders)
        marks = dict(base.marks)
        txn = Transaction(
            self.spark, self.root, base.version + 1, folders, marks, base.buckets
        )
        yield txn
        if (folders, marks) == (base.folders, base.marks):
            return
        manifest = json.dumps(
            {
                "version": txn.version,
                "folders": folders,
                "marks": marks,
                "buckets": base.buckets,
            }
        )
        try:
            self._manifests.create_text(_get_manifest_name(txn.version), manifest)
        except FileExistsError as exc:
            raise WriteConflict(
                f"version {txn.version} of {self.root} was written by another job"
            ) from exc

    def superseded_paths(self) -> list[str]:
        """Return the folders of past writes that the latest snapshot does not use, for a retention policy to expire."""
        latest = self.snapshot()
        unused = []
        for table, folders in latest.folders.items():
            used = {folder.split("/")[1] for folder in folders}
            table_dir = Folder(self.spark, f"{self.root}/{table}")
            past_writes = [
                name
                for name in table_dir.names()
                if int(name.partition("-")[0]) <= latest.version
            ]
            unused += [
                table_dir.path_of(name) for name in past_writes if name not in used
            ]
        return unused


def _get_manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def cell_of(folder: str) -> TablePartition:
    """Parse the partition values from a folder path listed in the manifest."""
    values = dict(part.split("=") for part in folder.split("/")[2:])
    period = values.get(_PERIOD_COLUMN)
    bucket = values.get(_BUCKET_COLUMN)
    return TablePartition(period and date.fromisoformat(period), bucket and int(bucket))
