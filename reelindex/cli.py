"""Command-line interface for batch jobs, index sync services and streaming jobs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelindex.plans.registry import discover_jobs
from reelindex.plans.search import saved_searches
from reelindex.reconcile import Reconciler
from reelindex.runtime import build_session
from reelindex.sinks.bulk_endpoint import BulkLoader, HttpTransport, ResendingLoader
from reelindex.sinks.live_filters import LiveFilters
from reelindex.sinks.live_postings import LivePostings
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.database import Database
from reelindex.sources.marks import read_marks
from reelindex.sources.mirror import KeyedMirror
from reelindex.sources.tables import read_analyzer, read_table
from reelindex.streaming.follower import CatalogueFollower
from reelindex.streaming.indexing import DocumentIngest, LiveIndex, SearchAlerts
from reelindex.streaming.job import TRIGGER_INTERVAL, StreamJob
from reelindex.streaming.monitoring import (
    ChangeRates,
    EditBursts,
    IndexLag,
    RebuildQueue,
)
from reelindex.streaming.repeats import RepeatFilter
from reelindex.streaming.replay import file_stream
from reelindex.sync import PAUSE, IndexSync, Publisher, first_marks, repeat

# JDBC properties that are read from the environment, to keep them out of process listings.
LOGIN_VARIABLES = {"user": "REELINDEX_DB_USER", "password": "REELINDEX_DB_PASSWORD"}
_STANDALONE_STREAMS = {
    "ingest": DocumentIngest,
    "rates": ChangeRates,
    "bursts": EditBursts,
    "lag": IndexLag,
    "repeats": RepeatFilter,
}
STREAMS = ("index", "queue", "alerts", *_STANDALONE_STREAMS)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = {
        "output_dir": args.output,
        "text_index_dir": args.text_index,
        "filter_index_dir": args.filter_index,
    }
    if args.add_fields:
        options["added_fields"] = args.add_fields
    if args.output:
        options |= {
            "index_dir": f"{args.output}/index",
            "state_dir": f"{args.output}/state",
        }
    if args.endpoint:
        options["loader"] = BulkLoader(HttpTransport(args.endpoint))
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        args.source,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


def _create_publisher(endpoint: str | None, folder: str) -> Publisher | None:
    """Return a publisher that loads documents into ``endpoint``, if set, and records the results under ``folder``."""
    return (
        partial(ResendingLoader(HttpTransport(endpoint)).publish, folder=folder)
        if endpoint
        else None
    )


def _sync_search_indexes(
    spark: SparkSession, args: argparse.Namespace, documents: DataFrame
) -> list[LivePostings | LiveFilters]:
    """Sync the text and filter indexes, if configured, with ``documents`` and return the indexes."""
    indexes = []
    if args.text_index:
        indexes.append(
            LivePostings(
                spark,
                args.text_index,
                read_analyzer(spark, args.stop_words or args.source),
            )
        )
    if args.filter_index:
        indexes.append(LiveFilters(spark, args.filter_index))
    for index in indexes:
        index.catch_up(documents)
    return indexes


def _attach_search_indexes(
    spark: SparkSession, args: argparse.Namespace, service: IndexSync | LiveIndex
) -> None:
    """Sync the configured indexes with the service's documents, then update them before each batch is published."""
    if not (args.text_index or args.filter_index):
        return
    indexes = _sync_search_indexes(spark, args, service.index.read())
    original_publish = service.publish

    def publish(documents: DataFrame) -> None:
        for index in indexes:
            index.update(documents)
        if original_publish:
            original_publish(documents)

    service.publish = publish


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in LOGIN_VARIABLES.items()
        if name in os.environ
    }
    return Database(spark, args.jdbc_url, credentials, slices=args.slices)


def _with_catalogue(
    spark: SparkSession, args: argparse.Namespace, action: Callable[[Catalogue], object]
) -> None:
    if args.jdbc_url:
        _open_database(spark, args).with_catalogue(action)
    else:
        action(Catalogue.from_parquet(spark, args.source, verify=True))


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _open_database(spark, args) if args.jdbc_url else args.source
    follower = CatalogueFollower(
        spark, args.output, source, _create_publisher(args.endpoint, args.output)
    )
    if args.seed_from:
        follower.seed(read_table(spark, args.seed_from, "movie_index"))
        follower.start_from(read_marks(spark, args.seed_from))
    _attach_search_indexes(spark, args, follower)
    follower.follow(None if args.drain else args.every)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    reconciler = Reconciler(spark, args.index, args.state)
    _with_catalogue(spark, args, reconciler.run)
    _sync_search_indexes(spark, args, reconciler.index.read())


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    with_catalogue = partial(_with_catalogue, spark, args)
    sync = IndexSync(
        spark,
        args.index,
        args.state,
        _create_publisher(args.endpoint, args.state),
        args.look_back,
    )
    if args.full_load:
        with_catalogue(sync.full_load)
    elif not sync.is_deployed():
        sync.deploy(first_marks())
    _attach_search_indexes(spark, args, sync)
    repeat(lambda: with_catalogue(sync.run_cycle), args.cycles, args.pause)


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    open_catalogue = partial(Catalogue.from_parquet, spark, args.source, verify=True)
    if args.mirror:
        open_catalogue = KeyedMirror(
            spark, args.source, f"{args.output}/mirror"
        ).catalogue
    match args.stream:
        case "index":
            source = _open_database(spark, args) if args.jdbc_url else open_catalogue
            publish = _create_publisher(args.endpoint, args.output)
            return LiveIndex(
                spark, args.output, source, publish, skip_repeats=args.skip_repeats
            )
        case "queue":
            return RebuildQueue(spark, args.output, open_catalogue)
        case "alerts":
            searches = saved_searches(spark, args.source, "text")
            return SearchAlerts(
                spark, args.output, searches, read_analyzer(spark, args.source)
            )
        case name:
            return _STANDALONE_STREAMS[name](spark, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_stream_job(spark, args)
    if args.seed:
        job.seed(read_table(spark, args.source, "movie_index"))
    _attach_search_indexes(spark, args, job)
    streams = [
        file_stream(spark, f"{args.inbox}/{table}", table) for table in job.inputs
    ]
    job.start(*streams, every=None if args.drain else args.every).awaitTermination()


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelindex", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    source_help = "folder of the input tables, each as <name>.parquet"
    database_help = (
        f"the live database; log in by {' and '.join(LOGIN_VARIABLES.values())}"
    )
    slices_help = "parallel reads per database table"

    def add_search_index_options(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--filter-index",
            help="folder of a filter index to keep in step with the documents",
        )
        command.add_argument(
            "--text-index",
            help="folder of an inverted index to keep in step with the documents",
        )
        command.add_argument(
            "--stop-words",
            help="folder with its table stop_words; by default the source",
        )

    def add_catalogue_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help=source_help)
        source_group.add_argument("--jdbc-url", help=database_help)
        command.add_argument(
            "--slices", type=int, default=Database.slices, help=slices_help
        )
        add_search_index_options(command)
        command.set_defaults(action=action)
        return command

    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--source", required=True, help=source_help)
    run.add_argument("--output", help="folder for the tables that the job writes")
    run.add_argument(
        "--text-index",
        help="for searches: folder of an inverted index that term_postings wrote",
    )
    run.add_argument(
        "--filter-index",
        help="for filters: folder of the tables that filter_index wrote",
    )
    run.add_argument(
        "--add-fields",
        help="for migrate_index_schema: names and types, such as 'year int, tags string'",
    )
    run.add_argument(
        "--endpoint",
        help="for bulk_load: base URL of the search engine; without it, a dry run",
    )
    run.add_argument(
        "--result",
        help="new folder for the result; without it the first rows are shown",
    )
    run.set_defaults(action=_run_job)

    sync = add_catalogue_command(
        "sync", _run_sync, "poll the catalogue and keep an index current"
    )
    sync.add_argument("--index", required=True, help="folder of the document table")
    sync.add_argument("--state", required=True, help="folder of the marks")
    sync.add_argument(
        "--endpoint", help="base URL of a search engine that is also sent the documents"
    )
    sync.add_argument(
        "--full-load", action="store_true", help="rebuild every document first"
    )
    sync.add_argument(
        "--cycles", type=int, help="stop after this many; by default never"
    )
    sync.add_argument(
        "--pause",
        type=_parse_seconds,
        default=PAUSE,
        help="seconds between cycles (default 30)",
    )
    sync.add_argument(
        "--look-back",
        type=_parse_seconds,
        default=timedelta(0),
        help="seconds to reread before a mark",
    )

    follow = add_catalogue_command(
        "follow", _run_follow, "stream the catalogue's own edits into an index"
    )
    follow.add_argument(
        "--output",
        required=True,
        help="folder of the index, its cursors and the checkpoint",
    )
    follow.add_argument(
        "--seed-from", help="folder with the movie_index and sync_marks to start from"
    )
    follow.add_argument(
        "--every",
        type=_parse_seconds,
        default=TRIGGER_INTERVAL,
        help="seconds per batch (default 30)",
    )
    follow.add_argument(
        "--endpoint", help="base URL of a search engine that is also sent the documents"
    )
    follow.add_argument(
        "--drain", action="store_true", help="stop once the present edits are done"
    )

    reconcile = add_catalogue_command(
        "reconcile", _run_reconcile, "repair an index after deletions and link edits"
    )
    reconcile.add_argument(
        "--index", required=True, help="folder of the document table"
    )
    reconcile.add_argument(
        "--state", required=True, help="folder for each run's repairs and report"
    )

    stream = commands.add_parser(
        "stream", help="run a streaming job on arriving Parquet files"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("--source", help=source_help)
    stream.add_argument("--jdbc-url", help=f"index: rebuild from {database_help}")
    stream.add_argument("--slices", type=int, default=Database.slices, help=slices_help)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each streamed table"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every",
        type=_parse_seconds,
        default=TRIGGER_INTERVAL,
        help="seconds per batch (default 30)",
    )
    stream.add_argument(
        "--seed",
        action="store_true",
        help="index, ingest: start from the source's movie_index",
    )
    stream.add_argument(
        "--endpoint",
        help="index: base URL of a search engine that is also sent the documents",
    )
    stream.add_argument(
        "--skip-repeats",
        action="store_true",
        help="index: ignore notices resent within an hour",
    )
    stream.add_argument(
        "--mirror",
        action="store_true",
        help="index: look rows up in a keyed copy of plain files",
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop when the present files are done"
    )
    add_search_index_options(stream)
    stream.set_defaults(action=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream":
        index_only = [
            "endpoint",
            "jdbc_url",
            "mirror",
            "skip_repeats",
            "text_index",
            "filter_index",
        ]
        for option, streams in (
            dict.fromkeys(index_only, ("index",)) | {"seed": ("index", "ingest")}
        ).items():
            if getattr(args, option) and args.stream not in streams:
                parser.error(
                    f"--{option.replace('_', '-')} doesn't apply to the {args.stream} stream"
                )
        reads_tables = args.seed or not (
            args.jdbc_url or args.stream in _STANDALONE_STREAMS
        )
        if reads_tables and not args.source:
            parser.error("this stream needs --source")
        if args.mirror and args.jdbc_url:
            parser.error(
                "--mirror doesn't apply to a database, which looks rows up itself"
            )
    if (
        "stop_words" in args
        and args.text_index
        and not (args.stop_words or args.source)
    ):
        parser.error("--text-index needs --stop-words or --source")
    if args.command == "run" and args.endpoint and args.job != "bulk_load":
        parser.error("--endpoint only applies to bulk_load")
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelindex").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
