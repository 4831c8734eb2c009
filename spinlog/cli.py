"""Command-line interface. See ``python -m spinlog --help``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinlog.functions.periods import GRANULARITIES
from spinlog.model import ISRC_LOOKUP, TABLES
from spinlog.plans.ingest.crawls import ingest, read_typed_records
from spinlog.plans.ingest.incremental import backfill, merge_playlist_range
from spinlog.plans.ingest.normalize import convert
from spinlog.plans.ingest.publish import load_catalog, publish
from spinlog.plans.ingest.recovery import recover_truncated_files
from spinlog.plans.ingest.sync import publish_store
from spinlog.plans.matching.by_pattern import match_database, match_files
from spinlog.plans.matching.workflow import ingest_and_match
from spinlog.queries import get_named_queries
from spinlog.session import build_session
from spinlog.sources.crawl_files import stream_crawl_files
from spinlog.sources.database import JdbcDatabase
from spinlog.sources.files import require_path
from spinlog.sources.store import TableStore
from spinlog.streaming.ingest import keep_logs_from_files
from spinlog.streaming.sink import run_until_caught_up

_HELP = {
    "source": "JSON array files (a file, folder or glob), a .jsonl file, or a .parquet table of file contents",
    "ingestor_type": "the kind of crawl: PLAYLIST_YOUTUBE",
    "export": "the folder of the eight CSV tables",
    "database": "a JDBC URL, postgresql://user:password@host:port/name, or parquet:<folder>",
    "feed": "a Parquet table with the feed's columns",
    "store": "the folder of the stored tables",
    "rejects": "the folder for the rows that are held back",
    "catalog": "a CSV file whose header has track, artist and isrc",
    "inbox": "the folder in which JSON array files arrive",
    "start": "the first day or time, in ISO form",
    "end": "the day or time that ends the range and is not part of it",
    "query": "a name that the list command shows",
    "data_dir": "the folder of Parquet tables that the named queries read",
    "--from-playlist": "merge only playlist ids from this one on",
    "--before-playlist": "merge only playlist ids before this one",
    "--output": "write the whole result to this new Parquet folder instead of showing its first rows",
}


def _create_tables(spark: SparkSession, given: Namespace) -> None:
    """Create the nine database tables with their constraints."""
    JdbcDatabase(spark, given.database).create_tables([*TABLES, ISRC_LOOKUP])


def _ingest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Normalize crawl files, write the eight tables as CSV and load the database."""
    return ingest(
        spark,
        given.source,
        given.ingestor_type,
        given.export,
        given.database,
        given.granularity,
    )


def _parse(spark: SparkSession, given: Namespace) -> DataFrame:
    """Read crawl files into a typed feed."""
    return read_typed_records(spark, given.source)


def _convert(spark: SparkSession, given: Namespace) -> None:
    """Normalize a typed feed and write the eight tables as CSV."""
    convert(_read_feed_table(spark, given), given.export, given.granularity)


def _publish(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load the eight CSV tables into the database, quarantining rows that it would reject."""
    return publish(
        spark, given.export, given.database, TableStore(spark, given.rejects)
    )


def _load_catalog(spark: SparkSession, given: Namespace) -> None:
    """Append a catalog file to the database's isrc_lookup."""
    load_catalog(spark, given.catalog, given.database)


def _match(spark: SparkSession, given: Namespace) -> DataFrame:
    """Match the database's titles and artists to its catalog."""
    return match_database(spark, given.database)


def _match_files(spark: SparkSession, given: Namespace) -> DataFrame:
    """Match an export's titles and artists to a catalog file."""
    return match_files(spark, given.export, given.catalog)


def _ingest_and_match(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load crawl files and a catalog file into an empty database, then run matching on its tables."""
    return ingest_and_match(
        spark, given.source, given.catalog, given.export, given.database
    )


def _merge(spark: SparkSession, given: Namespace) -> None:
    """Merge a typed feed, or one playlist range of it, into stored tables. Idempotent."""
    store = TableStore(spark, given.store)
    merge_playlist_range(
        store,
        _read_feed_table(spark, given),
        given.from_playlist,
        given.before_playlist,
    )


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Merge one time range of a typed feed into stored tables. Idempotent."""
    start = datetime.fromisoformat(given.start)
    end = datetime.fromisoformat(given.end)
    backfill(TableStore(spark, given.store), _read_feed_table(spark, given), start, end)


def _publish_changes(spark: SparkSession, given: Namespace) -> None:
    """Sync the database with rows added to or removed from stored tables since the last publish. Idempotent."""
    publish_store(TableStore(spark, given.store), given.database)


def _recover(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge the complete records from truncated files in a store's dead-letter table. Idempotent."""
    return recover_truncated_files(TableStore(spark, given.store))


def _watch(spark: SparkSession, given: Namespace) -> None:
    """Stream crawl files into stored tables as they arrive."""
    writer = keep_logs_from_files(
        stream_crawl_files(spark, given.inbox), TableStore(spark, given.store)
    )
    if given.once:
        run_until_caught_up(writer)
    else:
        writer.start().awaitTermination()


def _run(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    queries = get_named_queries()
    if given.query not in queries:
        raise ValueError(
            f"unknown query {given.query!r}; the list command shows them all"
        )
    return queries[given.query](spark, given.data_dir)


def _read_feed_table(spark: SparkSession, given: Namespace) -> DataFrame:
    require_path(spark, given.feed)
    return spark.read.parquet(given.feed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinlog", description="Playlist history on Apache Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable[[SparkSession, Namespace], DataFrame | None],
        *arg_names: str,
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, output=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_HELP[arg_name])
        return subparser

    add_command("create-tables", _create_tables, "database")
    add_command(
        "ingest", _ingest, "source", "ingestor_type", "export", "database"
    ).add_argument("--granularity", default="day")
    add_command("parse", _parse, "source", "--output")
    add_command("convert", _convert, "feed", "export").add_argument(
        "--granularity", default="day", choices=GRANULARITIES
    )
    add_command("publish", _publish, "export", "database", "rejects")
    add_command("load-catalog", _load_catalog, "catalog", "database")
    add_command("match", _match, "database", "--output")
    add_command("match-files", _match_files, "export", "catalog", "--output")
    add_command(
        "ingest-and-match",
        _ingest_and_match,
        "source",
        "catalog",
        "export",
        "database",
        "--output",
    )
    add_command(
        "merge", _merge, "feed", "store", "--from-playlist", "--before-playlist"
    )
    add_command("backfill", _backfill, "feed", "store", "start", "end")
    add_command("publish-changes", _publish_changes, "store", "database")
    add_command("recover", _recover, "store", "--output")
    add_command("watch", _watch, "inbox", "store").add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    add_command("run", _run, "query", "data_dir", "--output")
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<28}{query.__doc__}"
                for name, query in sorted(get_named_queries().items())
            )
        )
        return
    logging.basicConfig()
    logging.getLogger("spinlog").setLevel(args.log_level)
    try:
        result_df = args.job(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as error:
        parser.exit(2, f"spinlog: {error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=60)
